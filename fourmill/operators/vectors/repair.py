"""Outlier scoring and missing-value imputation using k-nearest neighbours."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_position,
    avg,
    col,
    expr,
    lit,
    posexplode,
    transform,
    when,
)

from fourmill.functions.numeric import all_finite, is_finite
from fourmill.operators.vectors.neighbours import NeighbourIndex
from fourmill.operators.vectors.scaling import Bounds, minmax_scale
from fourmill.sources.scratch import materialize, release

# Number of missingness patterns batched into one search. Donors are indexed once per pattern.
_PATTERNS_AT_ONCE = 256


def outlier_scores(samples_df: DataFrame, k: int = 15) -> DataFrame:
    """Return ``id, mean_distance, max_distance`` over each sample's ``k`` nearest other samples."""
    index = NeighbourIndex(
        samples_df.selectExpr("id AS neighbour_id", "features"), k + 1
    )
    # Skip rank 1: it is the sample itself or a duplicate, at distance 0 either way.
    return (
        index.search(samples_df.select("id", "features"))
        .groupBy("id")
        .agg(
            expr("avg(distance) FILTER (WHERE place > 1) AS mean_distance"),
            expr("max(distance) FILTER (WHERE place > 1) AS max_distance"),
        )
    )


def impute_features(samples_df: DataFrame, width: int, k: int = 15) -> DataFrame:
    """Impute null, NaN and infinite values in unscaled samples, as ``id, feature_no, filled_val``.

    Each value is the feature's mean over the ``k`` nearest complete samples (donors). Distances use
    only the observed features, scaled by the donors' bounds. Samples with a different ``width`` or
    no finite values are skipped.
    """
    samples_df = samples_df.where(f"size(features) = {width}").select("id", "features")
    donors_df = samples_df.where(all_finite("features")).selectExpr(
        "*", "features AS measured"
    )
    observed_flags = transform(
        "features", lambda x: when(is_finite(x), "1").otherwise("0")
    )
    incomplete_df = samples_df.withColumn("pattern", array_join(observed_flags, ""))
    incomplete_df = materialize(
        incomplete_df.where("contains(pattern, '0') AND contains(pattern, '1')")
    )
    bounds = Bounds.of(donors_df)
    imputed_dfs = []
    last_pattern = ""
    while last_pattern is not None:
        pending_df = (
            incomplete_df.select("pattern")
            .where(col("pattern") > last_pattern)
            .distinct()
        )
        patterns = [
            row.pattern for row in pending_df.orderBy("pattern").take(_PATTERNS_AT_ONCE)
        ]
        imputed_dfs.append(
            materialize(
                _impute_for_patterns(incomplete_df, donors_df, bounds, patterns, k)
            )
        )
        last_pattern = patterns[-1] if len(patterns) == _PATTERNS_AT_ONCE else None
    release(incomplete_df)
    return reduce(DataFrame.union, imputed_dfs)


def _impute_for_patterns(
    incomplete_df: DataFrame,
    donors_df: DataFrame,
    bounds: Bounds,
    patterns: list[str],
    k: int,
) -> DataFrame:
    """Impute samples with the given missingness patterns, using one search space per pattern."""
    pattern_array = lit(patterns).cast("array<string>")
    # Set missing features to 0 on both sides so they do not contribute to the distance.
    masked_features = expr(
        "transform(features, (x, i) -> if(substr(pattern, i + 1, 1) = '1', x, 0D))"
    )
    points_df = (
        minmax_scale(donors_df, bounds=bounds)
        .select("*", posexplode(pattern_array).alias("space", "pattern"))
        .select(
            col("id").alias("neighbour_id"),
            masked_features.alias("features"),
            "measured",
            "space",
        )
    )
    incomplete_df = incomplete_df.withColumn(
        "space", array_position(pattern_array, col("pattern")) - 1
    )
    queries_df = minmax_scale(incomplete_df.where("space >= 0"), bounds=bounds)
    return (
        NeighbourIndex(points_df, k, spaces=max(len(patterns), 1))
        .search(queries_df.withColumn("features", masked_features))
        .selectExpr("id", "pattern", "posexplode(measured)")
        .where("substr(pattern, pos + 1, 1) = '0'")
        .groupBy("id", expr("pos + 1 AS feature_no"))
        .agg(avg("col").alias("filled_val"))
    )
