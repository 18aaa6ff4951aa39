"""Cluster near-duplicate documents using SetSketch LSH, verified against full shingle sets."""

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fourmill.llm.corpus import deduplicate_by_id
from fourmill.llm.linking import (
    Similarity,
    describe,
    find_shared_bands,
    cluster_similar_texts,
)
from fourmill.llm.set_sketch import JointEstimate, sketch
from fourmill.llm.tokens import Ragged, Words, shingles
from fourmill.operators.skew import compact, join_lookup
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import release

register_module_by_value(__name__)

# Reject a pair without exact verification only if its estimated similarity is below the threshold
# and the likelihood ratio between the two exceeds e^18.
_REJECTION_LOG_ODDS = 18.0


@dataclass(frozen=True)
class WordSimilarity(Similarity):
    """Similarity over shingles of ``width`` words, split on ASCII whitespace with A-Z lowercased.

    With the default bands, the false negative rate at the threshold is 1 in 80 million.
    """

    threshold: float = 0.75
    width: int = 5
    bands: int = 48
    rows: int = 4
    longest_key: int = field(default=8, kw_only=True)

    has_rare_shingles = True

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        return shingles(
            Words.split(pc.ascii_lower(texts)).hashes(), self.width
        ).distinct()

    def summarise(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sets = self.shingle_sets(texts)
        return sets.lengths, sketch(sets, self.bands * self.rows)

    def screen(self, sets: Ragged) -> Callable[[np.ndarray], np.ndarray]:
        registers = sketch(sets, self.bands * self.rows)
        sizes = sets.lengths

        def filter_candidates(pairs: np.ndarray) -> np.ndarray:
            joint = JointEstimate(
                registers[pairs[:, 0]], registers[pairs[:, 1]], sizes[pairs]
            )
            estimate = joint.most_likely()
            hypotheses = np.column_stack(
                [estimate, np.maximum(estimate, self.threshold)]
            )
            max_loglik, threshold_loglik = joint.log_likelihood(hypotheses).T
            return pairs[max_loglik - threshold_loglik <= _REJECTION_LOG_ODDS]

        return filter_candidates


def group_near_duplicates(
    docs: DataFrame, similarity: Similarity = WordSimilarity()
) -> DataFrame:
    """Cluster documents whose similarity meets the threshold and flag one to keep per cluster.

    Returns ``doc_id, n_shingles, component_id, kept``. Each connected component is identified by
    its smallest document ID, and that document is kept, even among identical texts. A text shorter
    than the shingle width forms one shingle. Null or blank texts have no shingles and never match.
    Texts are never truncated, and empty input returns no rows. Rows with a null ID and extra
    columns are ignored, and rows are deduplicated by ID.
    """
    docs = deduplicate_by_id(docs, "text").withColumnRenamed("doc_id", "id")
    sketches = compact(describe(docs, similarity))
    candidate_ids = compact(find_shared_bands(sketches, similarity).select("id"))
    candidates = compact(join_lookup(docs, candidate_ids, "id")).frame
    groups = sketches.frame.join(
        cluster_similar_texts(candidates, similarity), "id", "left"
    ).selectExpr(
        "id AS doc_id",
        "size AS n_shingles",
        "coalesce(component, id) AS component_id",
        "coalesce(component, id) = id AS kept",
    )
    groups = compact(groups).frame
    release(sketches.frame, candidate_ids.frame, candidates)
    return groups
