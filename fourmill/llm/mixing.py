"""Mix sources to target weights with hash-based sampling, using only DataFrame functions.

Each document gets a sampling hash of its ID (``ticket``). A source meets its target with as many
full passes as fit, plus one extra copy of each document whose hash is below a threshold. That
threshold comes from histograms of word counts by hash, so documents are never sorted, ranked or
collected by source.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fourmill.llm.corpus import WORD, deduplicate_by_id
from fourmill.operators.numbering import add_row_numbers
from fourmill.operators.skew import compact, join_lookup
from fourmill.sources.scratch import release

_SAMPLE_HASH_BITS = 60
_BITS_PER_LEVEL = 10

# Null-safe join key for the source column.
_SOURCE_KEY = "coalesce('=' || source, '') AS key"


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigned round-robin in source code point order, nulls last."""
    sources = compact(docs.select("source").distinct()).frame
    with_sort_key = sources.selectExpr("source", "coalesce('0' || source, '1') AS name")
    numbered = add_row_numbers(with_sort_key, "name", "place", first=0).frame
    release(sources)
    index = (col("place") % len(weights)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, weights))), index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float] = (1.0,),
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to sample for one or more budgets.

    A budget is a multiple of the corpus word count, allocated across sources by ``weights``
    (``source, weight``). Each source is capped at ``max_copies`` times its word count, and the
    excess is redistributed. Documents are never split, so a source deviates from its target by at
    most half a document. Samples are nested: a larger budget yields a superset of a smaller one.

    Returns ``doc_id, source, size, budget, source_size, target, copies, taken`` per document and
    budget, with sizes in words. Null is treated as its own source. Sources without a positive
    weight are not sampled, and multiple weights for a source are summed. Null or blank texts have
    size 0 and are not sampled. Texts are never truncated, and empty input returns no rows. Rows
    with a null ID and extra columns are ignored, and rows are deduplicated by ID.
    """
    if max_copies < 1 or not budgets or min(budgets) < 0:
        raise ValueError(
            "there must be a budget, none negative, and room for at least one copy"
        )
    size = (
        coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("bigint").alias("size")
    )
    sample_hash = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id"), 64 - _SAMPLE_HASH_BITS
    )
    docs = deduplicate_by_id(docs, "text", "source").withColumn("ticket", sample_hash)
    doc_sizes = compact(
        docs.select("doc_id", "source", expr(_SOURCE_KEY), size, "ticket")
    ).frame
    source_stats = compact(_compute_source_stats(doc_sizes, weights, max_copies)).frame
    targets = _compute_targets(source_stats, sorted(set(map(float, budgets))))
    boundaries, threshold = _find_sampling_cutoffs(doc_sizes, targets)
    thresholds = boundaries.select("key", "budget", threshold.alias("threshold"))
    sampling_rules = compact(targets.join(thresholds, ["key", "budget"], "left"))
    release(source_stats, boundaries)
    copies_sql = "IF(size = 0, 0, passes + IF(ticket < threshold, 1, 0))"
    return join_lookup(doc_sizes, sampling_rules, "key").selectExpr(
        *("doc_id", "source", "size", "budget", "source_size", "target"),
        f"CAST({copies_sql} AS int) AS copies",
        f"size * {copies_sql} AS taken",
    )


def _compute_source_stats(
    doc_sizes: DataFrame, weights: DataFrame, max_copies: int
) -> DataFrame:
    """Return each source's word count, weight and ``capacity`` (maximum words it can supply)."""
    weights = weights.groupBy(expr(_SOURCE_KEY)).agg(F.sum("weight").alias("weight"))
    return (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "key", "left")
        .withColumn(
            "weight", expr("IF(weight > 0 AND NOT isnan(weight), double(weight), 0)")
        )
        .withColumn("capacity", expr("IF(weight > 0, source_size, 0)") * max_copies)
    )


def _compute_targets(source_stats: DataFrame, budgets: Sequence[float]) -> DataFrame:
    """Return the target word count and number of full ``passes`` per source and budget."""
    levels = (
        struct(
            lit(budget).alias("budget"),
            lit(_solve_words_per_weight(source_stats, budget)).alias("level"),
        )
        for budget in budgets
    )
    return (
        source_stats.select("*", inline(array(*levels)))
        .withColumn(
            "target", expr("IF(weight > 0, least(capacity, weight * level), 0)")
        )
        .withColumn("passes", expr("floor(target) DIV greatest(source_size, 1)"))
        .select("key", "budget", "source_size", "target", "passes")
    )


def _solve_words_per_weight(source_stats: DataFrame, budget: float) -> float:
    """Compute the words per unit weight for sources below capacity, using water-filling.

    Each iteration is a single aggregation, so this scales to as many sources as documents. It
    redistributes the budget left by capped sources, which halves either the unallocated words or
    the uncapped weight.
    """
    words_per_weight, prev_capped = 0.0, -1
    while True:
        is_capped = col("capacity") <= col("weight") * words_per_weight
        num_capped, total_words, capped_words, uncapped_weight = source_stats.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, col("capacity")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if uncapped_weight is None:
            return math.inf
        if num_capped <= prev_capped:
            return words_per_weight
        words_per_weight = (budget * total_words - capped_words) / uncapped_weight
        prev_capped = num_capped


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, targets: DataFrame
) -> tuple[DataFrame, Column]:
    """Return each source's boundary bucket and the hash threshold that best meets its target.

    Each level refines the bucket where the cumulative word count crossed the remaining target,
    summing words by the next bits of the hash, until every boundary bucket has one document.
    """
    remainder_sql = "target - passes * source_size AS need"
    boundaries = compact(
        targets.selectExpr("key", "budget", "0L AS bucket", remainder_sql)
    )
    running_total = F.sum("words").over(
        Window.partitionBy("key", "budget").orderBy("bucket")
    )
    for shift in range(_SAMPLE_HASH_BITS - _BITS_PER_LEVEL, -1, -_BITS_PER_LEVEL):
        prev_boundaries = boundaries.frame
        boundaries = compact(
            join_lookup(doc_sizes.where("size > 0"), boundaries, "key")
            .where(shiftright("ticket", shift + _BITS_PER_LEVEL) == col("bucket"))
            .groupBy(
                "key", "budget", "need", shiftright("ticket", shift).alias("bucket")
            )
            .agg(F.sum("size").alias("words"), count("*").alias("documents"))
            .withColumn("need", col("need") - (running_total - col("words")))
            .where("need >= 0 AND need < words")
        )
        release(prev_boundaries)
        if boundaries.frame.where("documents > 1").isEmpty():
            break
    return boundaries.frame, shiftleft(
        expr("bucket + IF(2 * need >= words, 1, 0)"), shift
    )
