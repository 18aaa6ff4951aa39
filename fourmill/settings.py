"""Size thresholds used to select physical execution strategies.

Each is read from the Spark session, so it can be tuned per cluster with ``--conf``. None of them
changes the result of an exact operator.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class PositiveIntSetting:
    """A positive integer session setting with a default."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if it is unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Maximum measured size of a lookup table that can be broadcast.
BROADCAST_BYTES = PositiveIntSetting("spark.fourmill.broadcastBytes", 32 << 20)

# Keys with more rows than this are treated as skewed and split across tasks.
ROWS_PER_TASK = PositiveIntSetting("spark.fourmill.rowsPerTask", 200_000)

# Target maximum number of points per cell in a nearest-neighbour search.
POINTS_PER_CELL = PositiveIntSetting("spark.fourmill.pointsPerCell", 50_000)

# Groups with more members than this are split into blocks when counting co-occurrences.
MEMBERS_PER_BLOCK = PositiveIntSetting("spark.fourmill.membersPerBlock", 1_000)

# Stop word lists longer than this are joined instead of being inlined in the query.
INLINE_STOP_WORDS = PositiveIntSetting("spark.fourmill.inlineStopWords", 5_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_partitions(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimate_partitions(
    spark: SparkSession, total_work: int, work_per_partition: int
) -> int:
    """Estimate the partition count for a workload, capped at ``get_max_partitions``."""
    return max(1, min(get_max_partitions(spark), -(-total_work // work_per_partition)))


def estimate_aggregation_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partition count needed for each task to aggregate narrow rows in memory.

    Spark sizes partitions by compressed bytes, which are a poor predictor of hash table size.
    """
    rows_per_task = ROWS_PER_TASK.of(spark)
    parallelism = min(
        spark.sparkContext.defaultParallelism, 4 * row_count // rows_per_task
    )
    return max(1, parallelism, -(-row_count // (5 * rows_per_task)))


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
