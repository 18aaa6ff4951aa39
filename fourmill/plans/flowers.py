"""Nearest-neighbour search and classification on ``flowers`` and high-dimensional ``embeddings``.

A flower is valid if it has exactly four features, all finite. A null or empty species is treated
as unlabelled.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fourmill.functions.numeric import all_finite
from fourmill.jobs.catalog import FLOWER_FEATURES
from fourmill.operators import voting
from fourmill.operators.vectors import (
    classify,
    density,
    models,
    prototypes,
    repair,
    scaling,
)
from fourmill.operators.vectors.descent import approximate_neighbours
from fourmill.plans.outputs import open_output_store, output_path, publish_tables
from fourmill.sources.store import Dataset
from fourmill.sources.tables import SCHEMAS, read_table
from fourmill.streaming.replay import replay
from fourmill.streaming.samples import PREDICTIONS, classify_arrivals

WIDTH = len(FLOWER_FEATURES)
EMBEDDING_WIDTH = 64

REJECTED_FLOWERS = Dataset("rejected", SCHEMAS["flowers"])

_FLOWER_COLUMN_NAMES = {
    "id": "flower_id",
    "label": "species",
    "row_count": "flower_count",
}


def _read_all_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "flowers", spread=True).toDF(
        "id", "features", "label"
    )


def _read_valid_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_all_flowers(spark, data_dir).where(all_finite("features", WIDTH))


def _read_scaled_flowers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.minmax_scale(_read_valid_flowers(spark, data_dir))


def _rename_flower_columns(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(_FLOWER_COLUMN_NAMES)


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum of each feature, as used for min-max scaling."""
    return _rename_flower_columns(
        scaling.feature_bounds(_read_valid_flowers(spark, data_dir))
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each feature, for use as bounds that are robust to outliers."""
    return _rename_flower_columns(
        scaling.feature_quantiles(
            _read_valid_flowers(spark, data_dir), [1, 5, 25, 50, 75, 95, 99]
        )
    )


def scale_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale valid flowers to four decimal places and quarantine invalid rows."""
    invalid_flowers = _rename_flower_columns(
        _read_all_flowers(spark, data_dir).where(~all_finite("features", WIDTH))
    )
    publish_tables(
        open_output_store(spark, output_dir), {REJECTED_FLOWERS: invalid_flowers}
    )
    return _read_scaled_flowers(spark, data_dir).selectExpr(
        "id AS flower_id",
        *(f"features[{i}] AS {name}" for i, name in enumerate(FLOWER_FEATURES)),
        "nullif(label, '') AS species",
        "nullif(label, '') IS NOT NULL AS labelled",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 nearest labelled neighbours of each unlabelled flower, with distances."""
    neighbours = classify.labelled_neighbours(_read_scaled_flowers(spark, data_dir))
    return _rename_flower_columns(
        neighbours.select("id", "place", "neighbour_id", "label", "distance")
    )


def knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each unlabelled flower's species by a vote of its 15 nearest labelled neighbours."""
    return _rename_flower_columns(
        classify.knn_classify(_read_valid_flowers(spark, data_dir))
    )


def approx_knn_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each unlabelled flower, stopping the search early once the vote is decided."""
    return _rename_flower_columns(
        classify.knn_classify(_read_valid_flowers(spark, data_dir), exact=False).drop(
            "votes"
        )
    )


def neighbour_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vote counts for each prediction, for inspecting ties and narrow margins."""
    neighbours = classify.labelled_neighbours(_read_scaled_flowers(spark, data_dir))
    votes = voting.mark_winners(
        voting.count_votes(neighbours, ["id"], "label"), ["id"], "label"
    )
    return _rename_flower_columns(votes.withColumn("votes", expr("int(votes)")))


def knn_weighted_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return species probabilities for each unlabelled flower using distance-weighted k-NN."""
    neighbours = classify.labelled_neighbours(_read_scaled_flowers(spark, data_dir))
    return _rename_flower_columns(voting.weighted_vote(neighbours, ["id"], "label"))


def radius_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict species from labelled neighbours within radius 0.05, or null if there are none."""
    predictions = classify.radius_classify(
        _read_scaled_flowers(spark, data_dir), radius=0.05
    )
    return predictions.toDF("flower_id", "species", "votes", "neighbour_count")


def knn_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate k-NN accuracy for every odd k up to 25 using five-fold cross-validation."""
    return classify.cross_validate(
        _read_scaled_flowers(spark, data_dir), ks=range(1, 26, 2)
    )


def knn_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix for leave-one-out k-NN classification."""
    confusion = classify.confusion_matrix(_read_scaled_flowers(spark, data_dir))
    return confusion.toDF("species", "predicted", "flower_count", "share")


def knn_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flower by distance to its 15 nearest neighbours to detect measurement errors."""
    return _rename_flower_columns(
        repair.outlier_scores(_read_scaled_flowers(spark, data_dir))
    )


def knn_fill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing feature from the 15 nearest flowers with complete features."""
    return _rename_flower_columns(
        repair.impute_features(_read_all_flowers(spark, data_dir), WIDTH)
    )


def flower_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k=3), seeded from the most frequent species, for comparison with the labels."""
    return _rename_flower_columns(
        models.cluster_from_labels(_read_scaled_flowers(spark, data_dir), WIDTH)
    )


def density_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find density-based clusters of any shape and number, treating isolated flowers as noise."""
    return _rename_flower_columns(
        density.density_clusters(_read_scaled_flowers(spark, data_dir))
    )


def species_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a prototype model, then classify unlabelled flowers and a 20% holdout set."""
    flowers = _read_valid_flowers(spark, data_dir).withColumn(
        "label", expr("nullif(label, '')")
    )
    is_training = expr("label IS NOT NULL AND id % 5 != 0")
    model_dir = output_path(spark, output_dir)
    prototypes.train_prototypes(
        flowers.where(is_training), scaling.Bounds.of(flowers), model_dir
    )
    predictions = prototypes.predict_by_prototypes(
        flowers.where(~is_training), model_dir
    )
    return predictions.selectExpr(
        "id AS flower_id", "predicted", "predicted = label AS correct"
    )


def stream_classify_flowers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the flowers as a stream and classify unlabelled rows as they arrive."""
    flowers = _read_all_flowers(spark, data_dir)
    job = partial(classify_arrivals, labelled=flowers, width=WIDTH)
    return _rename_flower_columns(
        replay(flowers, job, output_path(spark, output_dir)).read(PREDICTIONS)
    )


def approx_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 15 approximate nearest neighbours per embedding without comparing all pairs."""
    vectors = (
        read_table(spark, data_dir, "embeddings", spread=True)
        .selectExpr("vec_id AS id", "cast(embedding AS array<double>) AS features")
        .where(all_finite("features", EMBEDDING_WIDTH))
    )
    return approximate_neighbours(vectors).withColumnRenamed("id", "vec_id")
