"""Exactly-once processing of the batches in a feed."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from fourmill.sources.store import Change, Store

log = logging.getLogger(__name__)


def apply_new_batches(
    store: Store, feed: DataFrame, apply_batch: Callable[[Change, DataFrame, int], None]
) -> None:
    """Call ``apply_batch(change, batch_df, batch_no)`` for each new batch, in ascending order.

    A batch's writes and its completion marker are committed atomically. After an interruption,
    processing resumes at the first uncommitted batch. Replayed batches are skipped.
    """
    available_batches = {
        row.batch_no for row in feed.select("batch_no").distinct().collect()
    }
    for batch_no in sorted(
        available_batches.difference(store.notes.get("deliveries", []))
    ):
        with store.change() as change:
            apply_batch(change, feed.where(f"batch_no = {batch_no}"), batch_no)
            change.notes.setdefault("deliveries", []).append(batch_no)
        log.info("applied delivery %d to %s", batch_no, store.path)
