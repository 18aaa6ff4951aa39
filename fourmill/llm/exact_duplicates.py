"""Exact duplicate detection that narrows candidates by length, prefix hash, then full-text hash."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    expr,
    left,
    lit,
    octet_length,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from fourmill.llm.corpus import deduplicate_by_id
from fourmill.operators.skew import compact, join_lookup
from fourmill.sources.scratch import release

# Maximum number of 64-bit words (one per row) in the prefilter bitmap. Bounds the broadcast size.
_SIEVE_WORDS = 1 << 20


def group_exact_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Group identical texts and mark the one with the largest id as kept.

    A text is unique if no other text shares its length, or both its length and the hash of its
    first ``prefix_chars`` characters. Only the remaining candidates are fully hashed with SHA-256.
    Text is never shuffled: the second scan is filtered by a bounded bitmap of the candidate keys.
    A saturated bitmap causes extra hashing but does not change the result.

    Returns ``doc_id, keep_id, group_size, kept``. Null is treated as an empty string, texts are
    never truncated, and empty input returns no rows. Rows with a null id and extra columns are
    ignored, and rows are deduplicated by id.
    """
    docs = deduplicate_by_id(docs, "text").withColumn("text", coalesce("text", lit("")))
    prefix_hash = xxhash64(left("text", lit(prefix_chars)))
    docs = docs.withColumns({"length": octet_length("text"), "prefix": prefix_hash})
    doc_keys = compact(docs.drop("text")).frame
    same_length = join_lookup(
        doc_keys,
        compact(_find_duplicate_keys(doc_keys, "length")),
        "length",
        "left_semi",
    )
    same_prefix = _find_duplicate_keys(same_length, "length", "prefix")
    candidates = _prefilter_by_key(docs, same_prefix, xxhash64("length", "prefix"))
    digests = compact(
        candidates.selectExpr("doc_id", "unhex(sha2(text, 256)) AS digest")
    ).frame
    groups = digests.groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    duplicates = join_lookup(digests, compact(groups.where("group_size > 1")), "digest")
    result = doc_keys.join(duplicates, "doc_id", "left").selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1L) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
    )
    result = compact(result).frame
    release(doc_keys, digests)
    return result


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().where("count > 1").drop("count")


def _prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: Column) -> DataFrame:
    """Filter ``df`` to rows whose 64-bit key occurs in ``keys_df``, allowing false positives."""
    word = pmod(key, lit(_SIEVE_WORDS)).alias("word")
    bit = shiftrightunsigned(key, 58).cast("int").alias("bit")
    bits = (
        keys_df.select(word, bit).groupBy("word").agg(expr("bit_or(1L << bit) AS bits"))
    )
    return (
        df.select("*", word, bit)
        .join(broadcast(bits), "word")
        .where("bit_get(bits, bit) = 1")
    )
