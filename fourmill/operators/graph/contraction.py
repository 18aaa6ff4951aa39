"""Chain contraction for directed graphs, so that algorithms do not need one pass per edge.

Each pass contracts an independent set of low-degree pages, joining every incoming edge of such a
page with every outgoing edge to form shortcuts. This preserves all distances between the remaining
pages and removes a constant fraction of every chain, ring or ladder. Results computed on the
remaining core are then propagated back to the contracted pages in reverse pass order.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fourmill.operators.graph.model import join_ends
from fourmill.operators.skew import Measured, join_lookup, materialize_and_measure
from fourmill.settings import get_shuffle_partitions
from fourmill.sources.scratch import materialize, release

# Limits the shortcuts added per contracted page, and the edges shuffled to one task for that page.
_LOW_DEGREE_CONDITION = "ins * outs <= 36 AND ins + outs <= 64"

# If a pass finds fewer pages than this, no long chains remain.
_MIN_PAGES_TO_CONTRACT = 4


@dataclass(frozen=True)
class Contraction:
    """The ``core`` graph (``src, dst, length``) and the edges of the pages contracted per pass."""

    core: Measured
    passes: list[DataFrame]

    @classmethod
    def of(cls, edges: DataFrame) -> "Contraction":
        """Contract a graph of distinct ``src, dst`` edges. Pages with self-loops stay in the core."""
        core = materialize_and_measure(
            edges.selectExpr("src", "dst", "1 AS length"), materialize
        )
        passes = []
        for seed in count():
            contracted_pages = _find_low_degree_independent_set(core.frame, seed)
            if contracted_pages.rows < _MIN_PAGES_TO_CONTRACT:
                return cls(core, passes)
            flagged_edges = materialize(
                join_ends(core.frame, contracted_pages, how="left")
            )
            in_edges = flagged_edges.where("dst_gone").selectExpr(
                "dst AS id", "src", "length"
            )
            out_edges = flagged_edges.where("src_gone").selectExpr(
                "src AS id", "dst", "length AS onward"
            )
            shortcuts = in_edges.join(out_edges, "id").where("src != dst")
            edges = (
                flagged_edges.where("src_gone IS NULL AND dst_gone IS NULL")
                .select("src", "dst", "length")
                .union(shortcuts.selectExpr("src", "dst", "length + onward"))
                .groupBy("src", "dst")
                .agg(F.min("length").alias("length"))
            )
            release(core.frame)
            core = materialize_and_measure(edges, materialize)
            incident_edges = in_edges.selectExpr("*", "true").union(
                out_edges.selectExpr("*", "false")
            )
            passes.append(
                materialize(incident_edges.toDF("page", "id", "length", "incoming"))
            )
            release(flagged_edges)

    def expand(
        self, core_results: DataFrame, infer_results: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Extend ``core_results`` (keyed by ``id``) to all pages and release the contraction's data.

        ``infer_results`` receives each edge of a contracted ``page`` with its ``length``, its
        ``incoming`` flag, and the ``id`` and result, if any, of the other endpoint. It returns the
        results for the contracted pages. The contraction cannot be reused afterwards.
        """
        results = materialize_and_measure(core_results, materialize)
        num_partitions = get_shuffle_partitions(core_results.sparkSession)
        for incident_edges in reversed(self.passes):
            inferred = infer_results(join_lookup(incident_edges, results, "id", "left"))
            previous = results
            results = materialize_and_measure(
                results.frame.union(inferred).coalesce(num_partitions), materialize
            )
            release(previous.frame, incident_edges)
        release(self.core.frame)
        return results.frame


def _find_low_degree_independent_set(edges: DataFrame, seed: int) -> Measured:
    """Return ``id, gone`` for low-degree pages that hash lower than all low-degree neighbours."""
    candidates = materialize_and_measure(
        edges.selectExpr(
            "src = dst AS pinned", "posexplode(array(dst, src)) AS (outgoing, id)"
        )
        .groupBy("id")
        .agg(
            *map(
                expr,
                ("sum(1 - outgoing) ins", "sum(outgoing) outs", "any(pinned) pinned"),
            )
        )
        .where(f"{_LOW_DEGREE_CONDITION} AND NOT pinned")
        .selectExpr("id", f"xxhash64({seed}, id) AS lot")
    )
    excluded = join_ends(edges, candidates).selectExpr(
        "if(src_lot > dst_lot, src, dst) AS id"
    )
    return materialize_and_measure(
        candidates.frame.join(excluded, "id", "left_anti").selectExpr(
            "id", "true AS gone"
        )
    )
