"""Exact top-k joins on shared words that read only the postings which could still win.

Words are ordered by rarity, and a pair is the business of the rarest word that it shares. All else
that it shares comes later in both texts, which bounds its score from above. The postings of a word
are cut into blocks with similar bounds. Each query reads its most promising blocks first, in waves
of growing size, and drops every block that cannot beat its k-th best score so far.

Within a block, bitmaps of the later words bound each pair once more, inside the join. Only the
pairs that pass are shuffled and scored.
"""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fourmill.operators.ranking import first_k_per_group
from fourmill.operators.skew import join_lookup, materialize_and_measure
from fourmill.sources.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    materialize,
    release,
)

log = logging.getLogger(__name__)

# A block is read in shards of about this many postings, so that no join key is large on both sides.
SHARD_SIZE = 128

# The postings that a query reads at first, and how many times more with each further wave.
FIRST_WAVE_SIZE = 2 * SHARD_SIZE
WAVE_GROWTH_FACTOR = 8

# A bitmap is this many 64-bit columns.
_BITMAP_LANES = 8

# The place of a ``word`` in a bitmap.
WORD_BIT_EXPRS = (
    f"pmod(xxhash64(word), {_BITMAP_LANES}) AS lane",
    "shiftleft(1L, hash(word)) AS bit",
)


@dataclass(frozen=True)
class Scoring:
    """A score with its upper bounds, as SQL over the columns of a query's word and a posting.

    ``block_bound`` sees the aggregates ``summary`` of a block in place of a posting. ``score`` adds
    the exact score to ``query, id``. Scores that are equal, to ``digits`` decimals if that is
    given, go to the smaller id.
    """

    score: Callable[[DataFrame], DataFrame]
    pair_bound: str
    block_bound: str
    summary: Sequence[str]
    digits: int | None = None

    @property
    def rank(self) -> str:
        """The score as it is compared."""
        return "score" if self.digits is None else f"round(score, {self.digits})"

    def could_win(self, bound: str, first_id: str) -> str:
        """Whether a bound leaves hope against a query's k-th best, ``bar`` and ``bar_id``."""
        above, level = f"{bound} > bar", f"{bound} >= bar"
        if self.digits is not None:
            above = f"{above} + 0.49e-{self.digits}D"
            level = f"{level} - 0.51e-{self.digits}D"
        return f"bar IS NULL OR if({first_id} < bar_id, {level}, {above})"


def bitmap_exprs(name: str, window: str, bit: str = "bit") -> list[str]:
    """Columns that gather the bits of ``WORD_BIT`` over a window frame."""
    return [
        f"bit_or(if(lane = {n}, {bit}, 0L)) OVER ({window}) {name}_{n}"
        for n in range(_BITMAP_LANES)
    ]


def bitmap_difference_sql(own: str, other: str) -> str:
    """The bits of one bitmap that another lacks. Each stands for a word that is not shared."""
    return f"({' + '.join(f'bit_count({own}_{n} & ~{other}_{n})' for n in range(_BITMAP_LANES))})"


def best_first_search(
    found: DataFrame,
    asked: DataFrame,
    postings: DataFrame,
    scoring: Scoring,
    k: int,
    work: Counter | None = None,
) -> DataFrame:
    """``query, id, score, place``: the ``k`` best of the pairs ``found`` and those on shared lists.

    ``asked`` has a row per ``query`` and ``list`` to search. ``postings`` has one per ``id`` and
    ``list``, and a ``level`` that names its block. ``work`` is given the number of waves, of pairs
    that were bounded and of pairs that were scored.
    """
    work = Counter() if work is None else work

    def first_k(pairs: DataFrame) -> DataFrame:
        pairs = (
            pairs.repartition("query")
            .groupBy("query", "id")
            .agg(expr("max(score) AS score"))
        )
        order = [expr(scoring.rank).desc(), "id"]
        return materialize(first_k_per_group(pairs, ["query"], order, k))

    postings = checkpoint(postings.withColumn("block", expr("list || ' ' || level")))
    sizes = (
        "count(*) AS size",
        f"ceil(count(*) / {SHARD_SIZE}) AS shards",
        "min(id) AS first_id",
    )
    figures = map(expr, [*sizes, *scoring.summary])
    blocks = materialize_and_measure(postings.groupBy("list", "block").agg(*figures))
    shards = materialize_and_measure(
        join_lookup(postings, blocks.pick("block", "shards"), "block")
        .withColumn("shard", expr("block || ' ' || pmod(xxhash64(id), shards)"))
        .drop("list", "level", "block", "shards")
    )
    visits = join_lookup(checkpoint(asked), blocks, "list")
    visits = visits.selectExpr("*", f"{scoring.block_bound} AS bound", "0L AS done")
    best, spent = first_k(found), []
    for wave in count():
        plan, planned = checkpoint_with_metrics(
            _plan_wave(visits, best.where(f"place = {k}"), scoring, wave),
            materialize,
            pairs=expr("coalesce(ceil(sum((until - done) * size / shards)), 0)"),
            waiting=expr("count_if(until < shards)"),
        )
        release(*spent)
        spent = [plan]
        if planned["pairs"]:
            numbers = expr("explode(sequence(done, until - 1))")
            reads = plan.where("until > done").withColumn("shard", numbers)
            reads = reads.withColumn("shard", expr("block || ' ' || shard"))
            hopeful = scoring.could_win(scoring.pair_bound, "id")
            met = join_lookup(reads, shards.needed_by(reads, "shard"), "shard")
            pairs = met.where(hopeful).select("query", "id")
            pairs = materialize_and_measure(pairs.distinct(), materialize)
            spent += [best, pairs.frame]
            best = first_k(scoring.score(pairs.frame).unionByName(best.drop("place")))
            work.update(waves=1, bounded=planned["pairs"], scored=pairs.rows)
        if not planned["waiting"]:
            break
        visits = plan.where("until < shards").withColumn("done", col("until"))
        visits = visits.drop("until", "bar", "bar_id")
    release(*spent)
    log.info("searched best first: %s", dict(work))
    return best


def _plan_wave(
    visits: DataFrame, last: DataFrame, scoring: Scoring, wave: int
) -> DataFrame:
    """The visits that could still win, and ``until`` which shard each is read in this wave."""
    bars = last.selectExpr("query", f"{scoring.rank} AS bar", "id AS bar_id")
    unread = "(size - size * done DIV shards)"
    ahead = (
        f"sum({unread}) OVER (PARTITION BY query ORDER BY bound DESC, block) - {unread}"
    )
    affordable = f"ceil(({FIRST_WAVE_SIZE * WAVE_GROWTH_FACTOR**wave} - ({ahead})) / {SHARD_SIZE})"
    return (
        visits.repartition("query")
        .join(bars, "query", "left")
        .where(scoring.could_win("bound", "first_id"))
        .withColumn("until", expr(f"least(shards, done + greatest({affordable}, 0))"))
    )
