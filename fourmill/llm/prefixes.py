"""Exact prefix filtering: build keys from rare shingles so that any two similar texts share a key.

Shingles that occur in exactly the same texts are grouped into a passage, and passages are ordered
by document frequency. A key identifies the rarest passages that a matching pair could share. Any
passage skipped before or between those is assumed absent from the other text, so only a few keys
per text can still reach the similarity threshold.

In templated text with a small vocabulary, each passage occurs in a constant fraction of all texts.
Hot keys are therefore extended, one passage at a time, as long as that lowers the estimated cost.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import reduce
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, floor, least

from fourmill.llm.corpus import map_texts
from fourmill.llm.tokens import Ragged
from fourmill.operators.skew import Measured, compact, join_lookup
from fourmill.sources.scratch import release

if TYPE_CHECKING:
    from fourmill.llm.linking import Similarity

# Approximate cost, in pair comparisons, of evaluating a candidate key, ranking a shingle and
# assigning a text to a comparison group.
PAIRS_PER_KEY = 5
PAIRS_PER_SHINGLE = 10
PAIRS_PER_SEAT = 40

_Materializer = Callable[[DataFrame], Measured]


def build_prefix_keys(texts: DataFrame, similarity: "Similarity") -> DataFrame:
    """Return a materialized ``band, id, size, early`` table, one row per key of each ``id, text``.

    Any two texts that reach the threshold share a key for which at least one is ``early``, meaning
    it would reach the threshold even if the other text had skipped the same number of shingles.
    """

    def shingle_batch(batch: pa.RecordBatch) -> list:
        values, offsets = similarity.shingle_sets(batch["text"])
        return [batch["id"], Ragged(values.view(np.int64), offsets).to_arrow()]

    with ExitStack() as stack:

        def materialize(df: DataFrame) -> Measured:
            table = compact(df)
            stack.callback(release, table.frame)
            return table

        shingle_sets = materialize(
            map_texts(
                texts.select("id", "text"),
                shingle_batch,
                "id bigint, set array<bigint>",
            )
        )
        keys_by_length = _generate_keys_by_length(shingle_sets, similarity, materialize)
        key_dfs = (
            keys.select("band", "id", "size", "early") for keys in keys_by_length
        )
        return compact(reduce(lambda acc, df: acc.union(df), key_dfs)).frame


def estimate_comparison_cost(keys: DataFrame) -> float:
    """Estimate the cost, in pair comparisons, of comparing the texts that share each key."""
    return _sum_costs(_compute_key_costs(keys))


def _generate_keys_by_length(
    shingle_sets: Measured, similarity: "Similarity", store: _Materializer
) -> Iterator[DataFrame]:
    """Yield the keys that are not extended further, for each key length starting at one passage."""
    passages = _find_shared_passages(shingle_sets.frame, store)
    if similarity.longest_key > 1:
        passages = store(passages).frame
    initial_key_exprs = ("passage AS band", "weight AS matched", "rest AS most")
    keys = _filter_viable_keys(
        passages.selectExpr("id", "size", "rank", *initial_key_exprs), similarity
    )
    for _ in range(1, similarity.longest_key):
        hot_keys = store(
            _compute_key_costs(keys).where(
                f"tries > 0 AND cost > {PAIRS_PER_KEY} * tries"
            )
        )
        if _is_low_cost(_sum_costs(hot_keys.frame), shingle_sets.rows):
            break
        parent_keys = join_lookup(keys, hot_keys.pick("band", before="cost"), "band")
        extended_keys = store(
            _filter_viable_keys(_extend_keys(parent_keys, passages), similarity)
        ).frame
        extended_costs = (
            _compute_key_costs(extended_keys, "parent", "before")
            .groupBy("parent", "before")
            .sum("cost")
        )
        keys_to_split = store(
            extended_costs.where("`sum(cost)` < before").select("parent")
        )
        yield join_lookup(keys, keys_to_split.pick(band="parent"), "band", "left_anti")
        keys = join_lookup(extended_keys, keys_to_split, "parent", "left_semi").drop(
            "parent", "before"
        )
    yield keys


def _is_low_cost(cost: float, texts: int) -> bool:
    return cost <= PAIRS_PER_SHINGLE * texts


def _find_shared_passages(shingle_sets: DataFrame, store: _Materializer) -> DataFrame:
    """Return each text's shared passages, with their shingle count as ``weight``.

    ``rank`` orders a text's passages from most to least frequent, and ``rest`` is the running total
    of ``weight`` in that order.
    """
    shingles = shingle_sets.selectExpr(
        "id", "bigint(size(set)) AS size", "explode(set) AS shingle"
    )
    agg_exprs = expr("count(*) AS users"), expr("bit_xor(xxhash64(id)) AS passage")
    shared_shingles = store(
        shingles.groupBy("shingle").agg(*agg_exprs).where("users > 1")
    )
    frequency_window = "OVER (PARTITION BY id ORDER BY users DESC, passage)"
    return (
        join_lookup(shingles, shared_shingles, "shingle")
        .repartition("id")
        .groupBy("id", "size", "users", "passage")
        .agg(count("*").alias("weight"))
        .selectExpr(
            "*",
            f"bigint(row_number() {frequency_window}) AS rank",
            f"sum(weight) {frequency_window} AS rest",
        )
        .drop("users")
    )


def _filter_viable_keys(keys: DataFrame, similarity: "Similarity") -> DataFrame:
    """Keep the keys whose maximum possible shingle overlap, ``most``, reaches the threshold.

    ``tries`` bounds the number of extensions, since each skipped passage reduces the overlap by at
    least one shingle.
    """
    slack = col("most") - floor(col("size") * similarity.threshold)
    return keys.where(similarity.reaches(col("most"), col("size"))).withColumns(
        {
            "early": similarity.reaches(col("most"), expr("2 * size - most")),
            "tries": least("rank", slack + 1),
        }
    )


def _extend_keys(keys: DataFrame, passages: DataFrame) -> DataFrame:
    """Extend each key with every candidate for the next shared passage. Rank 0 means no passage."""
    return (
        keys.withColumn("rank", expr("explode(sequence(rank - tries, rank - 1))"))
        .join(passages.drop("size"), ["id", "rank"], "left")
        .selectExpr(
            *(
                "id",
                "size",
                "rank",
                "before",
                "band AS parent",
                "xxhash64(band, passage) AS band",
            ),
            *(
                "matched + coalesce(weight, 0) AS matched",
                "matched + coalesce(rest, 0) AS most",
            ),
        )
    )


def _compute_key_costs(keys: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Compute each key's comparison ``cost``, and its total ``tries`` if that column is present."""
    cost_sql = f"(count_if(early) + {PAIRS_PER_SEAT}D) * count(*)"
    agg_exprs = [expr(f"if(any(early) AND count(*) > 1, {cost_sql}, 0) AS cost")]
    agg_exprs += [expr("sum(tries) AS tries")] * ("tries" in keys.columns)
    return keys.groupBy("band", *extra_group_cols).agg(*agg_exprs)


def _sum_costs(costs: DataFrame) -> float:
    return costs.agg(F.sum("cost")).first()[0] or 0
