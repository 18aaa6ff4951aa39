"""Nearest-neighbour classification and evaluation.

Samples are DataFrames with ``id``, ``features`` and ``label``, where a null label means unlabelled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, expr, size
from pyspark.sql.types import StringType

from fourmill.functions.numeric import all_finite
from fourmill.operators.ranking import nearest_k_per_group
from fourmill.operators.vectors.blocks import MAX_PRUNABLE_WIDTH
from fourmill.operators.vectors.grid import GridIndex
from fourmill.operators.vectors.neighbours import NeighbourIndex, count_within_radius
from fourmill.operators.vectors.scaling import Bounds, minmax_scale
from fourmill.operators.voting import count_votes, majority_vote


def split_by_label(samples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split samples into labelled and unlabelled, dropping ``label`` from the latter.

    A null or empty label counts as unlabelled.
    """
    is_string_label = isinstance(samples.schema["label"].dataType, StringType)
    has_label = expr(
        "label IS NOT NULL AND label != ''" if is_string_label else "label IS NOT NULL"
    )
    return samples.where(has_label), samples.where(~has_label).drop("label")


def index_labelled(
    labelled: DataFrame, k: int, width: int = 0
) -> NeighbourIndex | GridIndex:
    """Build an index of labelled samples that breaks ties by smaller id, then smaller label.

    ``width`` is the number of feature dimensions and, if given, determines the index type.
    """
    points = labelled.selectExpr("id AS neighbour_id", "label", "features")
    index_cls = GridIndex if width > MAX_PRUNABLE_WIDTH else NeighbourIndex
    return index_cls(points, k, ["neighbour_id", "label"])


def labelled_neighbours(samples: DataFrame, k: int = 15) -> DataFrame:
    """Find the ``k`` nearest labelled neighbours of each unlabelled sample.

    Output columns: ``id, neighbour_id, label, distance, place``.
    """
    labelled, unlabelled = split_by_label(samples)
    return index_labelled(labelled, k).search(unlabelled.select("id", "features"))


def predict_majority_label(
    neighbours: DataFrame, group_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Return each sample's most frequent neighbour ``label``, breaking ties by greatest label."""
    return majority_vote(
        count_votes(neighbours, group_cols, "label"), group_cols, "label"
    )


def knn_classify(
    samples: DataFrame, k: int = 15, digits: int = 4, exact: bool = True
) -> DataFrame:
    """Classify each unlabelled sample by majority vote of its ``k`` nearest labelled neighbours.

    Features must be finite and are first min-max scaled over all samples. Unlabelled rows that
    share an id pool their neighbours and get a single prediction. If ``exact`` is false, the search
    for a row may stop early once its label is certain, and ``votes`` is an estimate.
    Output columns: ``id, label, votes``.
    """
    is_valid = all_finite("features") & (size("features") > 0)
    validated = samples.where(
        assert_true(is_valid, "features must be finite numbers").isNull()
    )
    bounds = Bounds.of(validated)
    scaled = minmax_scale(samples, bounds=bounds, digits=digits)
    labelled, unlabelled = split_by_label(scaled.select("id", "features", "label"))
    index = index_labelled(labelled, k, len(bounds.lows))
    early_stopping = not exact and isinstance(index, NeighbourIndex)
    neighbours = (
        index.search(unlabelled, "label")
        if early_stopping
        else index.search(unlabelled)
    )
    top_k = nearest_k_per_group(neighbours, ["id"], "distance", index.tiebreak, k)
    return predict_majority_label(top_k).selectExpr(
        "id", "label", "int(votes) AS votes"
    )


def radius_classify(samples: DataFrame, radius: float) -> DataFrame:
    """Classify each unlabelled sample by majority vote of the labelled samples within ``radius``.

    A sample with no labelled neighbours within the radius gets a null label and zero votes.
    Output columns: ``id, label, votes, total_votes``.
    """
    labelled, unlabelled = split_by_label(samples)
    predictions = majority_vote(
        count_within_radius(unlabelled, labelled, radius), ["id"], "label"
    )
    return (
        unlabelled.select("id")
        .join(predictions, "id", "left")
        .fillna(0, ["votes", "total_votes"])
    )


def find_nearest_excluding_self(
    samples: DataFrame, k: int, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Find each sample's ``k`` nearest neighbours, excluding the sample itself.

    Each column ``c`` in ``extra_cols`` is output as ``c`` for the neighbour and ``own_c`` for the
    sample.
    """
    points = samples.selectExpr("id AS neighbour_id", "features", *extra_cols)
    queries = samples.selectExpr(
        "id", "features", *(f"{name} AS own_{name}" for name in extra_cols)
    )
    # A sample is among its own k + 1 nearest, unless duplicates with smaller ids fill every rank.
    is_surplus_duplicate = f"place = {k + 1} AND distance = 0 AND neighbour_id < id"
    neighbours = NeighbourIndex(points, k + 1).search(queries)
    return neighbours.where(f"NOT (id = neighbour_id OR {is_surplus_duplicate})").drop(
        "place"
    )


def confusion_matrix(samples: DataFrame, k: int = 15) -> DataFrame:
    """Compute the leave-one-out confusion matrix as ``own_label, label, count, share``."""
    labelled, _ = split_by_label(samples)
    predictions = predict_majority_label(
        find_nearest_excluding_self(labelled, k, ["label"]), ["id", "own_label"]
    )
    share = col("count") / F.sum("count").over(Window.partitionBy("own_label"))
    return predictions.groupBy("own_label", "label").count().withColumn("share", share)


def cross_validate(
    samples: DataFrame, ks: Sequence[int], num_folds: int = 5
) -> DataFrame:
    """Cross-validate each k in ``ks``, returning ``k, tested, correct, best``.

    A sample's fold is its id modulo ``num_folds``. A single search for the largest k, with one
    space per fold, covers all folds and all values of k.
    """
    labelled = split_by_label(samples)[0].withColumn(
        "fold", expr(f"int(pmod(id, {num_folds}))")
    )
    other_folds = f"explode(array_remove(sequence(0, {num_folds - 1}), fold)) AS space"
    points = labelled.selectExpr("id AS neighbour_id", "label", "features", other_folds)
    queries = labelled.selectExpr(
        "id", "label AS own_label", "features", "fold AS space"
    )
    stack_args = ", ".join(f"{k}, hits_{k}" for k in ks)
    return (
        NeighbourIndex(points, max(ks), spaces=num_folds)
        .search(queries)
        .groupBy("id", "own_label", "label")
        .agg(*(expr(f"count_if(place <= {k}) AS votes_{k}") for k in ks))
        .groupBy("id", "own_label")
        .agg(*(expr(f"max(struct(votes_{k}, label)).label AS pick_{k}") for k in ks))
        .selectExpr(
            "count(*) AS tested",
            *(f"count_if(pick_{k} = own_label) hits_{k}" for k in ks),
        )
        .selectExpr("tested", f"stack({len(ks)}, {stack_args}) AS (k, correct)")
        .select("k", "tested", "correct")
        .withColumn("best", expr("row_number() OVER (ORDER BY correct DESC, k) = 1"))
    )
