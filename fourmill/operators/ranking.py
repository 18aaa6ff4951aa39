"""Select the top k rows per group, with explicit tie-breaking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    collect_list,
    desc,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def first_k_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep the first ``k`` rows of each group, with their 1-based rank in ``place``.

    No task receives an entire group. Up to its window group limit threshold, Spark limits each
    partition to ``k`` rows per group before the shuffle; above it, an extra window does the same.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")

    def rank_and_limit(input_df: DataFrame, *keys: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("place", rank).where(f"place <= {k}")

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = rank_and_limit(
            df.withColumn("_part", spark_partition_id()), *group_cols, "_part"
        ).drop("_part")
    return rank_and_limit(df, *group_cols)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], score: str, tiebreak: str, k: int = 10
) -> DataFrame:
    """Return the ``k`` highest-scoring rows per group, breaking ties by ascending ``tiebreak``."""
    return first_k_per_group(df, group_cols, [desc(score), tiebreak], k)


def nearest_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    distance: str,
    tiebreak: Sequence[str],
    k: int = 15,
) -> DataFrame:
    """Return the ``k`` nearest rows per group, breaking ties by ascending ``tiebreak``."""
    return first_k_per_group(df, group_cols, [distance, *tiebreak], k)


def collect_ranked(
    ranked_df: DataFrame, group_cols: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Collect each group's values (at most k) into the array ``output_col``, in rank order."""
    sorted_structs = sort_array(collect_list(struct("place", value)))
    return ranked_df.groupBy(*group_cols).agg(sorted_structs[value].alias(output_col))
