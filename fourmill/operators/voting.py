"""Majority and distance-weighted voting over neighbour labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, struct, when


def count_votes(df: DataFrame, key_cols: Sequence[str], label_col: str) -> DataFrame:
    """Count the rows per key and label, as ``votes``."""
    return df.groupBy(*key_cols, label_col).agg(count("*").alias("votes"))


def majority_vote(
    votes_df: DataFrame, key_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return the winning label for each key, with its ``votes`` and the key's ``total_votes``.

    Ties are broken in favour of the greatest label.
    """
    winners_df = votes_df.groupBy(*key_cols).agg(
        F.max(struct("votes", label_col)).alias("_winner"),
        F.sum("votes").alias("total_votes"),
    )
    return winners_df.select(
        *key_cols, f"_winner.{label_col}", "_winner.votes", "total_votes"
    )


def mark_winners(
    votes_df: DataFrame, key_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Add a ``winner`` flag marking the one row per key that ``majority_vote`` would choose."""
    rank_window = Window.partitionBy(*key_cols).orderBy(desc("votes"), desc(label_col))
    return votes_df.withColumn("winner", row_number().over(rank_window) == 1)


def weighted_vote(
    neighbours_df: DataFrame, key_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return each label's ``probability`` per key, weighting neighbours by inverse ``distance``.

    If a key has neighbours at distance 0, only those count. Labels with zero weight are omitted.
    """
    key_window = Window.partitionBy(*key_cols)
    has_exact_match = F.min("distance").over(key_window) == 0
    weight = when(has_exact_match, expr("double(distance = 0)")).otherwise(
        expr("try_divide(1D, distance)")
    )
    return (
        neighbours_df.withColumn("weight", weight)
        .where("weight > 0")
        .groupBy(*key_cols, label_col)
        .agg(F.sum("weight").alias("weight"))
        .withColumn("probability", col("weight") / F.sum("weight").over(key_window))
        .drop("weight")
    )
