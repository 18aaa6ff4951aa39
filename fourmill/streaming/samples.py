"""Streaming k-nearest-neighbour classification."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fourmill.functions.numeric import all_finite
from fourmill.operators.vectors.classify import (
    predict_majority_label,
    index_labelled,
    split_by_label,
)
from fourmill.operators.vectors.scaling import Bounds, minmax_scale
from fourmill.sources.store import Change, Dataset
from fourmill.streaming.sink import build_store_writer

PREDICTIONS = Dataset("predictions", "id bigint, label string, votes int")
REJECTED_SAMPLES = Dataset(
    "rejected", "id bigint, features array<double>, label string"
)


def classify_arrivals(
    samples: DataFrame, output_dir: str, labelled: DataFrame, width: int, k: int = 15
) -> DataStreamWriter:
    """Append a prediction to ``PREDICTIONS`` for each unlabelled sample in a stream.

    The static ``labelled`` samples define the scaling bounds and are indexed once. Streamed
    samples are never added to the index, so arrival order does not matter. Samples without
    exactly ``width`` finite features are written to ``REJECTED_SAMPLES``.
    """
    is_valid = all_finite("features", width)
    labelled, _ = split_by_label(labelled.where(is_valid))
    bounds = Bounds.of(labelled)
    index = index_labelled(minmax_scale(labelled, bounds=bounds), k)

    def process_batch(txn: Change, batch_df: DataFrame) -> None:
        _, unlabelled_df = split_by_label(batch_df.where(is_valid))
        predictions_df = predict_majority_label(
            index.search(minmax_scale(unlabelled_df, bounds=bounds))
        )
        txn.add(
            {PREDICTIONS: predictions_df, REJECTED_SAMPLES: batch_df.where(~is_valid)}
        )

    return build_store_writer(samples, output_dir, process_batch)
