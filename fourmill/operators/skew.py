"""Skew-aware joins that broadcast small lookups and salt hot keys."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DateType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from fourmill.settings import BROADCAST_BYTES, ROWS_PER_TASK, get_shuffle_partitions
from fourmill.sources.scratch import (
    cached,
    checkpoint,
    checkpoint_with_metrics,
    materialize,
)

# Up to this many hot keys are broadcast regardless of the broadcast threshold, because salting is
# itself the fallback for exceeding that threshold.
HOT_KEY_LIMIT = 1_000

# In hot key detection, the expected number of sampled rows for a key that exactly fills one task.
_SAMPLES_PER_TASK = 200

_FILE_BYTES = 16 << 20
_ROW_OVERHEAD_BYTES = 16
_EXACT_TYPES = (StringType, IntegralType, DateType, TimestampType)


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame with its row count and estimated in-memory size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size_bytes <= BROADCAST_BYTES.of(self.frame.sparkSession)

    def pick(self, *columns: str, **renames: str) -> "Measured":
        """Select columns, renaming those passed as ``new="old"``."""
        aliases = (col(old).alias(new) for new, old in renames.items())
        return replace(self, frame=self.frame.select(*columns, *aliases))

    def where(self, condition: Column | str) -> "Measured":
        """Filter rows. The row count and size remain valid as upper bounds."""
        return replace(self, frame=self.frame.where(condition))

    def needed_by(self, facts: DataFrame, key: str) -> "Measured":
        """Prune a large lookup to the keys in ``facts``, if a broadcast semi-join can do so."""
        if self.fits_broadcast:
            return self
        keys = materialize_and_measure(facts.select(key).distinct())
        if not keys.fits_broadcast:
            return self
        return replace(
            self, frame=self.frame.join(broadcast(keys.frame), key, "left_semi")
        )


def materialize_and_measure(
    df: DataFrame, store: Callable[[DataFrame], DataFrame] = checkpoint
) -> Measured:
    """Materialize a DataFrame and compute its row count and size in the same pass."""
    materialized_df, metrics = checkpoint_with_metrics(
        df, store, rows=expr("count(*)"), size=_total_bytes(df)
    )
    return Measured(materialized_df, metrics["rows"], metrics["size"])


def compact(df: DataFrame) -> Measured:
    """Cache and measure a DataFrame, then ``materialize`` it in as few files as its size requires.

    A selective filter may leave a few rows in each of thousands of partitions. That many small
    files would cost more to create, list and open than the rows cost to compute.
    """
    with cached(df):
        row_count, size_bytes = df.agg(expr("count(*)"), _total_bytes(df)).collect()[0]
        return Measured(
            materialize(df.coalesce(1 + size_bytes // _FILE_BYTES)),
            row_count,
            size_bytes,
        )


def _total_bytes(df: DataFrame) -> Column:
    row_size = " + ".join(map(_size_in_bytes, df.schema))
    return expr(f"coalesce(sum({_ROW_OVERHEAD_BYTES}L + {row_size}), 0)")


def _size_in_bytes(field: StructField, within: str = "") -> str:
    field_path = f"{within}`{field.name}`"
    data_type = field.dataType
    if isinstance(data_type, (StringType, BinaryType)):
        size_expr = f"octet_length({field_path})"
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        size_expr = f"8L * array_size({field_path})"
    elif isinstance(data_type, StructType):
        size_expr = " + ".join(
            _size_in_bytes(subfield, f"{field_path}.") for subfield in data_type
        )
    elif isinstance(data_type, (ArrayType, MapType)):
        size_expr = f"octet_length(to_json({field_path}))"
    else:
        size_expr = "0"
    return f"8 + coalesce({size_expr}, 0)"


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, and the number of shards each needs."""

    key: str
    shards: Measured

    @classmethod
    def find(cls, df: DataFrame, key: str) -> "HotKeys | None":
        """Detect hot keys from a sample of ``df``. Return None if there are none."""
        rows_per_task = ROWS_PER_TASK.of(df.sparkSession)
        fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
        shards = materialize_and_measure(
            df.select(col(key).alias("_hot"))
            .sample(fraction, seed=0)
            .groupBy("_hot")
            .agg(ceil(count("*") / (rows_per_task * fraction)).alias("_shards"))
            .where("_shards > 1")
        )
        return cls(key, shards) if shards.rows else None

    def shard_count(self) -> int:
        """Return the total number of shards across all hot keys."""
        return self.shards.frame.agg(F.sum("_shards")).first()[0]

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with a hot key and all other rows."""
        sharded_df = self.with_shards(df)
        return tuple(
            sharded_df.where(f"_shards {condition}").drop("_shards")
            for condition in ("> 1", "= 1")
        )

    def salt(self, df: DataFrame) -> DataFrame:
        """Add ``_salt`` to distribute each hot key's rows across its shards."""
        salt = pmod(_deterministic_salt(df), "_shards")
        return self.with_shards(df).withColumn("_salt", salt).drop("_shards")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once for every possible ``_salt`` value of its key."""
        salts = expr("explode(sequence(0L, _shards - 1))")
        return self.with_shards(df).withColumn("_salt", salts).drop("_shards")

    def with_shards(self, df: DataFrame) -> DataFrame:
        """Add ``_shards``, the shard count for the row's key, which is 1 unless the key is hot."""
        # Null keys never match, but an outer join would still shuffle them all to one task.
        join_condition = col(self.key).eqNullSafe(col("_hot"))
        if self.shards.fits_broadcast or self.shards.rows <= HOT_KEY_LIMIT:
            hot_keys_df = broadcast(self.shards.frame)
        else:
            # Salt this join too, so that looking up the hot keys is not itself skewed.
            num_replicas = get_shuffle_partitions(df.sparkSession)
            hot_keys_df = self.shards.frame.selectExpr(
                "*", f"explode(sequence(0, {num_replicas - 1})) AS _copy"
            )
            df = df.withColumn(
                "_tried", pmod(_deterministic_salt(df), lit(num_replicas))
            )
            join_condition &= col("_tried") == col("_copy")
        return (
            df.join(hot_keys_df, join_condition, "left")
            .drop("_hot", "_copy", "_tried")
            .fillna({"_shards": 1})
        )


def _deterministic_salt(df: DataFrame) -> Column:
    """Return a per-row salt that is stable across task retries.

    It hashes the partition ID and the columns with exact types. It avoids row order and doubles,
    whose least significant digits may depend on that order.
    """
    exact_cols = (
        field.name for field in df.schema if isinstance(field.dataType, _EXACT_TYPES)
    )
    return xxhash64(
        *(f"`{name.replace('`', '``')}`" for name in exact_cols), spark_partition_id()
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame | Measured, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose join key may be skewed, to a lookup table with few rows per key.

    The lookup is broadcast if its measured size allows. Otherwise both sides are shuffled, with
    the hot keys of ``facts`` salted. ``how`` is inner, left, left_semi or left_anti.
    """
    measured = (
        lookup if isinstance(lookup, Measured) else materialize_and_measure(lookup)
    )
    return join_lookups(facts, {key: measured}, how)


def join_lookups(
    facts: DataFrame,
    lookups: Mapping[str, Measured],
    how: str = "inner",
    costly: bool = False,
) -> DataFrame:
    """Apply ``join_lookup`` on several join keys of ``facts``, such as both endpoints of an edge.

    Hot key detection needs an extra scan of ``facts``. Set ``costly`` if it is expensive to
    recompute: it is then checkpointed first, but only when a lookup is too large to broadcast.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    if costly and not all(lookup.fits_broadcast for lookup in lookups.values()):
        facts = checkpoint(facts)
    joined = facts
    for key, lookup in lookups.items():
        if lookup.fits_broadcast:
            joined = joined.join(broadcast(lookup.frame), key, how)
        elif hot_keys := HotKeys.find(facts, key):
            replicated_lookup = hot_keys.replicate(lookup.frame).hint("merge")
            joined = (
                hot_keys.salt(joined)
                .join(replicated_lookup, [key, "_salt"], how)
                .drop("_salt")
            )
        else:
            joined = joined.join(lookup.frame.hint("merge"), key, how)
    return joined
