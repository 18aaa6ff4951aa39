"""Nearest-prototype classifier: a compact approximation of k-NN classification.

A bounded sample is relabelled in Spark by a k-NN vote over the full training set, which corrects
label noise (Wilson's editing). Prototypes are then added where examples are misclassified or have
a low margin (based on Hart's condensing). They concentrate along decision boundaries, regardless
of how many clusters each label has, and their number is capped.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from fourmill.operators.arrays import to_matrix
from fourmill.operators.sampling import hash_sample
from fourmill.operators.skew import materialize_and_measure
from fourmill.operators.vectors.blocks import Block, distances
from fourmill.operators.vectors.classify import index_labelled
from fourmill.operators.vectors.scaling import Bounds, minmax_scale
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import checkpoint
from fourmill.sources.store import Dataset, Store
from fourmill.sources.tables import create_local_df

register_module_by_value(__name__)

PROTOTYPES = Dataset("prototypes", "id bigint, label string, features array<double>")
BOUNDS = Dataset("bounds", "lows array<double>, highs array<double>")

_SCALING_DECIMALS = 11

# An example has a low margin if its second-nearest prototype has a different label and the ratio
# of the nearest to the second-nearest distance exceeds this value.
_MARGIN = 0.8

# Prototypes are added until at most this fraction of the examples is misclassified or low-margin.
_ERROR_TOLERANCE = 0.01


def train_prototypes(
    labelled: DataFrame,
    bounds: Bounds,
    model_dir: str,
    k: int = 15,
    max_examples: int = 100_000,
    max_prototypes: int = 16_384,
) -> None:
    """Save at most ``max_prototypes`` rows of ``id, features, label``, scaled to ``bounds``.

    Prototypes are selected from a sample of at most ``max_examples`` rows. Each is relabelled with
    the most frequent label among its ``k`` nearest neighbours in the full table. Ties favour its
    original label.
    """
    spark = labelled.sparkSession
    scaled = materialize_and_measure(
        minmax_scale(labelled, bounds=bounds, digits=_SCALING_DECIMALS)
    )
    examples_df = hash_sample(scaled, max_examples, "id").selectExpr(
        "id", "features", "label AS own"
    )
    examples_df = checkpoint(examples_df)
    relabelled_df = (
        index_labelled(scaled.frame, k, len(bounds.lows))
        .search(examples_df)
        .groupBy("id", "own", "label")
        .count()
        .groupBy("id")
        .agg(expr("max(struct(count, label = own, label)).label AS label"))
        .join(examples_df.select("id", "features"), "id")
    )
    table = relabelled_df.toArrow().sort_by("id").combine_chunks()
    if table.num_rows:
        labels = table["label"].chunk(0).dictionary_encode().indices.to_numpy()
        table = table.take(
            select_prototypes(to_matrix(table["features"]), labels, max_prototypes)
        )
    with Store(spark, model_dir).change() as transaction:
        transaction.replace(
            PROTOTYPES, spark.createDataFrame(table, relabelled_df.schema)
        )
        transaction.replace(
            BOUNDS, create_local_df(spark, [(bounds.lows, bounds.highs)], BOUNDS.schema)
        )


def predict_by_prototypes(samples_df: DataFrame, model_dir: str) -> DataFrame:
    """Replace ``features`` with the ``predicted`` label. Return no rows if the model is empty."""
    spark = samples_df.sparkSession
    model_store = Store(spark, model_dir)
    prototypes = model_store.read(PROTOTYPES).toArrow().sort_by("id")
    if not prototypes.num_rows:
        return (
            samples_df.drop("features")
            .withColumn("predicted", expr("string(NULL)"))
            .limit(0)
        )
    block = Block(to_matrix(prototypes["features"]))
    labels = prototypes["label"].combine_chunks()

    @arrow_udf("string")
    def predict_label(features: pa.Array) -> pa.Array:
        return labels.take(
            block.nearest(to_matrix(features), np.full(len(features), np.inf), 1)[1]
        )

    bounds = Bounds(*map(tuple, model_store.read(BOUNDS).first()))
    scaled_df = minmax_scale(samples_df, bounds=bounds, digits=_SCALING_DECIMALS)
    return scaled_df.withColumn("predicted", predict_label("features")).drop("features")


def select_prototypes(
    points: np.ndarray, labels: np.ndarray, max_prototypes: int
) -> np.ndarray:
    """Return the indices of up to ``max_prototypes`` points that classify nearly all points by 1-NN.

    Each iteration groups misclassified and low-margin points by nearest prototype and label, then
    adds the point closest to each group's centroid as a new prototype, largest groups first.
    """
    points, rows, counts = np.unique(
        points, axis=0, return_index=True, return_counts=True
    )
    labels, selected = labels[rows], np.empty(0, int)
    assignments = np.zeros(len(points), int)
    error_rows = np.arange(len(points))
    while (
        counts[error_rows].sum() > _ERROR_TOLERANCE * counts.sum()
        and len(selected) < max_prototypes
    ):
        groups = assignments[error_rows] * (int(labels.max()) + 1) + labels[error_rows]
        new_prototypes = error_rows[
            _nearest_to_centroids(points[error_rows], groups, counts[error_rows])
        ]
        selected = np.append(selected, new_prototypes)[:max_prototypes]
        _, nearest, dists = Block(points[selected], 2).nearest(
            points, np.full(len(points), np.inf), 2
        )
        nearest = selected[nearest.reshape(len(points), -1)]
        dists = dists.reshape(len(points), -1)
        mismatch = labels[nearest] != labels[:, None]
        low_margin = mismatch[:, -1] & (dists[:, 0] > _MARGIN * dists[:, -1])
        assignments = nearest[:, 0]
        error_rows = np.setdiff1d(np.flatnonzero(mismatch[:, 0] | low_margin), selected)
    return rows[selected]


def _nearest_to_centroids(
    points: np.ndarray, groups: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the row index nearest to each group's centroid, by descending group weight."""
    _, groups, sizes = np.unique(groups, return_inverse=True, return_counts=True)
    centroids = np.zeros((len(sizes), points.shape[1]))
    np.add.at(centroids, groups, points / sizes[groups, None])
    nearest = np.lexsort((distances(points, centroids[groups]), groups))[
        np.cumsum(sizes) - sizes
    ]
    return nearest[np.argsort(-np.bincount(groups, weights), kind="stable")]
