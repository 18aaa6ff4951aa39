"""A toxicity classifier trained with counterfactual logit pairing to reduce identity-term bias."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from fourmill.llm.corpus import sample_labelled_documents, map_texts, make_text_udf
from fourmill.llm.paired_logistic import (
    TOLERANCE,
    PairedLogistic,
    LossGradients,
    sigmoid,
)
from fourmill.llm.tokens import Ragged, Words, mix64
from fourmill.operators.skew import compact
from fourmill.settings import get_max_partitions
from fourmill.shipping import register_module_by_value
from fourmill.sources.scratch import release

register_module_by_value(__name__)

# Groups of interchangeable identity terms. Each ends in a neutral term, so the model learns to
# score a text the same whether or not it mentions an identity.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "sikh", "atheist", "local"),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
        "neighbours",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "arab",
        "latino",
        "mexican",
        "chinese",
        "other",
    ),
    ("gay", "lesbian", "bisexual", "transgender", "queer", "straight", "married"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "tall"),
    ("women", "men", "immigrants", "refugees", "people"),
    ("woman", "man", "immigrant", "refugee", "person"),
)

# Each word's prefix is an additional stem feature, which lets inflected forms share a weight.
_STEM_CHARS = 5

# Maximum number of features added to the active set in the first iteration. Doubles each iteration.
_FIRST_INTAKE = 1024

_POSTING_LIST_COLUMNS = ("holders", "lost", "gained")


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression weights for binary word and stem features, sorted by feature hash."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is toxic (label 1).

        Null and empty texts score the same as texts with no known words. The score depends only
        on the row's own text, so identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            indices = _lookup_feature_indices(_features(texts), self.vocabulary)
            logits = np.bincount(indices.rows, self.weights[indices.values], len(texts))
            return pa.array(sigmoid(logits + self.bias))

        return make_text_udf(score_batch, "double")(text)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    shrinkage: float = 0.1,
    max_labelled: int = 20_000,
) -> ToxicityModel:
    """Train on at most ``max_labelled`` documents listed in ``labels`` (``doc_id, label``).

    Each text is paired with a counterfactual that has its identity terms swapped. The objective is
    the logistic loss, plus ``pairing`` times the squared logit difference of each pair, plus an
    elastic net penalty of strength ``shrinkage`` (see ``paired_logistic``). Weights are
    non-negative, so adding benign text cannot lower a score. A feature's penalty grows with the
    number of non-toxic texts that contain it.

    Training uses an active-set method over all words and stems. Spark computes each feature's
    gradient, and features that would reduce the loss are added to the fit on the driver. This
    repeats until no such features remain.

    Null labels, labels other than 0 and 1, and labels with no matching document are ignored. If a
    document has several labels, the maximum is used. With no toxic examples, every text scores 0.
    """
    examples = compact(sample_labelled_documents(docs, labels, max_labelled)).frame
    label_table = examples.select("doc_id", "label").toArrow().sort_by("doc_id")
    ids, targets = (column.to_numpy() for column in label_table.columns)
    if len(np.unique(targets)) < 2:
        release(examples)
        return ToxicityModel(
            np.empty(0, np.uint64), np.empty(0), np.inf if any(targets) else -np.inf
        )
    features = _build_feature_table(examples, ids, _Swap(identity_terms))
    active, weights = features.limit(0).toArrow(), np.empty(0)
    for iteration in count():
        postings = (
            Ragged.from_arrow(active[name].combine_chunks())
            for name in _POSTING_LIST_COLUMNS
        )
        problem = PairedLogistic(
            targets, *postings, active["cost"].to_numpy(), pairing, shrinkage
        )
        weights, bias = problem.minimise(
            np.pad(weights, (0, len(active) - len(weights)))
        )
        hashes = active["feature"].to_numpy()
        candidates = _select_candidate_features(
            features, hashes, problem.pulls(weights, bias), shrinkage, iteration
        )
        if not len(candidates):
            break
        active = pa.concat_tables([active, candidates])
    release(examples, features)
    vocabulary = hashes.view(np.uint64)[weights > 0]
    weights = weights[weights > 0]
    return ToxicityModel(np.sort(vocabulary), weights[np.argsort(vocabulary)], bias)


def _features(texts: pa.Array) -> Ragged:
    """Return interleaved word and stem hashes per text. The two are equal for short words."""
    words = Words.folded(texts).with_characters_apart()
    stems = words._replace(
        ends=np.minimum(words.ends, words.starts + _STEM_CHARS)
    ).hashes()
    return Ragged(
        np.column_stack([words.hashes().values, stems.values]).ravel(),
        2 * stems.offsets,
    )


def _lookup_feature_indices(features: Ragged, vocabulary: np.ndarray) -> Ragged:
    """Return the distinct vocabulary indices of each text's features."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[vocabulary.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter[features.values.astype(np.uint16)])
    indices = np.searchsorted(vocabulary, features.values[candidates])
    is_match = vocabulary.take(indices, mode="clip") == features.values[candidates]
    return features.pick(
        candidates[is_match], indices[is_match].astype(np.int32)
    ).distinct()


def _build_feature_table(
    examples: DataFrame, ids: np.ndarray, swap: "_Swap"
) -> DataFrame:
    """Build an inverted index from each feature to its training examples.

    The posting lists hold the examples that contain the feature, those whose counterfactual
    removes it and those whose counterfactual adds it. Features that occur only in non-toxic texts
    and are unaffected by swaps can never get a positive weight, so they are dropped.
    """

    def encode(batch: pa.RecordBatch) -> list:
        original = _features(batch["text"])
        batch_ids = batch["doc_id"].to_numpy()
        feature_sets = (
            features.distinct() for features in (original, swap(original, batch_ids))
        )
        columns = (
            Ragged(values.view(np.int64), offsets).to_arrow()
            for values, offsets in feature_sets
        )
        return [
            np.searchsorted(ids, batch_ids).astype(np.int32),
            batch["label"],
            *columns,
        ]

    schema = "row int, label double, original array<bigint>, twin array<bigint>"
    kinds_expr = (
        "array(original, array_except(original, twin), array_except(twin, original))"
    )
    posting_list_expr = (
        "sort_array(collect_list(if(kind = {}, row, NULL))) AS {}".format
    )
    stat_exprs = [
        "sqrt(1 + count_if(kind = 0 AND label = 0)) AS cost",
        "max(kind + label) > 0 usable",
    ]
    return compact(
        map_texts(
            examples.repartition(get_max_partitions(examples.sparkSession)),
            encode,
            schema,
        )
        .selectExpr("row", "label", f"posexplode({kinds_expr}) AS (kind, features)")
        .selectExpr("row", "label", "kind", "explode(features) AS feature")
        .groupBy("feature")
        .agg(
            *map(
                expr,
                [*map(posting_list_expr, range(3), _POSTING_LIST_COLUMNS), *stat_exprs],
            )
        )
        .where("usable")
        .drop("usable")
    ).frame


def _select_candidate_features(
    features: DataFrame,
    active_hashes: np.ndarray,
    loss_gradients: LossGradients,
    shrinkage: float,
    iteration: int,
) -> pa.Table:
    """Select the inactive features with the most negative gradients."""

    @arrow_udf("double")
    def compute_gradient(
        feature: pa.Array, postings: pa.Array, removed: pa.Array, added: pa.Array
    ) -> pa.Array:
        gradients = loss_gradients.on(
            *map(Ragged.from_arrow, (postings, removed, added))
        )
        return pa.array(gradients, mask=np.isin(feature.to_numpy(), active_hashes))

    gradient = compute_gradient.asNondeterministic()(
        "feature", *_POSTING_LIST_COLUMNS
    ) + shrinkage * col("cost")
    candidates = features.withColumn("gradient", gradient).where(
        col("gradient") < -TOLERANCE
    )
    top_candidates = candidates.orderBy("gradient", "feature").limit(
        _FIRST_INTAKE << iteration
    )
    return top_candidates.drop("gradient").toArrow()


class _Swap:
    """Replaces each identity term with another from its group, chosen by document ID hash."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        terms = [term for group in identity_terms for term in group]
        features = _features(pa.array(terms, pa.string()))
        sizes = np.array([len(group) for group in identity_terms], int)
        if (features.lengths != 2).any() or (sizes < 2).any():
            raise ValueError(
                "identity terms must be single words, in lists of at least two"
            )
        self._features = features.values.reshape(-1, 2)
        self._first = np.repeat(np.cumsum(sizes) - sizes, sizes)
        self._size = np.repeat(sizes, sizes)

    def __call__(self, features: Ragged, ids: np.ndarray) -> Ragged:
        words = features.values.reshape(-1, 2).copy()
        matches = np.flatnonzero(np.isin(words[:, 0], self._features[:, 0]))
        hash_order = np.argsort(self._features[:, 0])
        term_idx = hash_order[
            np.searchsorted(self._features[:, 0], words[matches, 0], sorter=hash_order)
        ]
        start = self._first[term_idx]
        size = self._size[term_idx]
        id_hash = (mix64(ids.view(np.uint64)) >> 32).view(np.int64)[
            features.rows[2 * matches]
        ]
        words[matches] = self._features[
            start + (term_idx - start + 1 + id_hash % (size - 1)) % size
        ]
        return Ragged(words.ravel(), features.offsets)
