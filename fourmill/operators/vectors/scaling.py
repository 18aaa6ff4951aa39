"""Min-max scaling of feature arrays."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, percentile_approx, posexplode

from fourmill.functions.literals import double_array
from fourmill.functions.numeric import round_fixed_sql


def feature_bounds(df: DataFrame, features_col: str = "features") -> DataFrame:
    """Return ``feature_no, min_val, max_val, row_count`` for each feature, numbered from 1."""
    return (
        _explode_features(df, features_col)
        .groupBy("feature_no")
        .agg(
            expr("min(x) AS min_val"),
            expr("max(x) AS max_val"),
            expr("count(*) row_count"),
        )
    )


def feature_quantiles(
    df: DataFrame,
    percentiles: list[int],
    features_col: str = "features",
    accuracy: int = 2000,
) -> DataFrame:
    """Return approximate percentiles per feature, as ``feature_no, pct, estimate, row_count``.

    The relative rank error is at most 1/``accuracy``.
    """
    estimates = percentile_approx("x", [pct / 100 for pct in percentiles], accuracy)
    return (
        _explode_features(df, features_col)
        .groupBy("feature_no")
        .agg(estimates.alias("estimate"), count("*").alias("row_count"))
        .withColumn("pct", lit(percentiles))
        .selectExpr("feature_no", "inline(arrays_zip(pct, estimate))", "row_count")
    )


def _explode_features(df: DataFrame, features_col: str) -> DataFrame:
    return df.select(posexplode(features_col)).selectExpr(
        "pos + 1 AS feature_no", "col AS x"
    )


@dataclass(frozen=True)
class Bounds:
    """Per-feature minimum and maximum values. Size depends only on the number of features."""

    lows: tuple[float, ...]
    highs: tuple[float, ...]

    @classmethod
    def of(cls, df: DataFrame, features_col: str = "features") -> "Bounds":
        """Compute the bounds in one pass."""
        rows = sorted(feature_bounds(df, features_col).collect())
        if len({row.row_count for row in rows}) > 1:
            raise ValueError(f"the arrays in {features_col} differ in length")
        return cls(
            tuple(row.min_val for row in rows), tuple(row.max_val for row in rows)
        )


def attach_bounds(df: DataFrame, bounds: Bounds) -> DataFrame:
    """Add a ``bounds`` column of [low, high] pairs, using a literal to avoid a join."""
    pairs = double_array(list(zip(bounds.lows, bounds.highs)))
    return df.withColumn("bounds", pairs.cast("array<array<double>>"))


def minmax_scale(
    df: DataFrame,
    features_col: str = "features",
    bounds: Bounds | None = None,
    digits: int = 4,
) -> DataFrame:
    """Scale each feature to (x - low) / (high - low), rounded to ``digits`` decimals.

    A constant feature becomes 0. Bounds are computed from ``df`` unless provided, in which case
    out-of-range values are not clipped.
    """
    ratio_sql = "if(b[0] = b[1], 0D, (x - b[0]) / (b[1] - b[0]))"
    scaled_sql = f"zip_with(`{features_col}`, bounds, (x, b) -> {ratio_sql})"
    scaled_features = expr(
        f"transform({scaled_sql}, share -> {round_fixed_sql('share', digits)})"
    )
    with_bounds_df = attach_bounds(df, bounds or Bounds.of(df, features_col))
    return with_bounds_df.withColumn(features_col, scaled_features).drop("bounds")
