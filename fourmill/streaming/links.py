"""Running totals of streamed links."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from fourmill.operators.graph.reverse import filter_valid_links
from fourmill.sources.store import Change, Dataset
from fourmill.sources.tables import SCHEMAS
from fourmill.streaming.sink import build_store_writer


def _aggregate_inlink_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("dst").agg(
        expr("sum(link_count) AS link_count"),
        expr("sum(source_count) AS source_count"),
        expr("max(last_seen) AS last_seen"),
    )


def _aggregate_daily_totals(rows: DataFrame) -> DataFrame:
    sum_cols = ("timely_links", "late_links", "timely_targets")
    return rows.groupBy("crawl_day").agg(
        *(expr(f"sum({col}) AS {col}") for col in sum_cols)
    )


INLINK_TOTALS = Dataset(
    "inlink_totals",
    "dst string, link_count bigint, source_count bigint, last_seen timestamp",
    _aggregate_inlink_totals,
)
DAILY_TOTALS = Dataset(
    "daily_totals",
    "crawl_day date, timely_links bigint, late_links bigint, timely_targets bigint",
    _aggregate_daily_totals,
)
DAILY_TARGETS = Dataset("daily_targets", "crawl_day date, dst string")
LATE_LINKS = Dataset("late_links", SCHEMAS["links"])


def track_inlinks(links: DataFrame, output_dir: str) -> DataStreamWriter:
    """Maintain each page's in-link count, exact distinct source count and last crawl time.

    Results are written to ``INLINK_TOTALS``. The streaming state is the set of ``(dst, src)``
    pairs seen so far. It is partitioned by pair, so pages with many sources do not cause skew.
    """
    links = filter_valid_links(links)
    link_counts_df = links.selectExpr(
        "dst", "1L AS link_count", "0L AS source_count", "crawled_at AS last_seen"
    )
    source_counts_df = (
        links.select("dst", "src").distinct().selectExpr("dst", "0L", "1L", "NULL")
    )
    return build_store_writer(
        link_counts_df.union(source_counts_df),
        output_dir,
        lambda txn, rows: txn.add({INLINK_TOTALS: rows}),
    )


def track_daily_links(
    links: DataFrame, output_dir: str, allowed_delay: timedelta = timedelta(hours=48)
) -> DataStreamWriter:
    """Maintain link counts per UTC crawl day in ``DAILY_TOTALS`` and late rows in ``LATE_LINKS``.

    A row is late if it was crawled more than ``allowed_delay`` before the latest row of all
    earlier source batches. Source batches must arrive in ``batch_no`` order, but need not align
    with micro-batches. Spark's built-in watermark is unsuitable because it drops late rows and
    delays output for the most recent days.
    """
    valid_df = filter_valid_links(links).where("crawled_at IS NOT NULL")
    utc_day = expr("date_from_unix_date(int(floor(unix_seconds(crawled_at) / 86400)))")

    def process_batch(txn: Change, batch_df: DataFrame) -> None:
        watermarks = _advance_watermarks(txn, batch_df, allowed_delay)
        flagged_df = batch_df.withColumn("late", _is_late(watermarks))
        existing_df = txn.read(DAILY_TARGETS)
        if watermarks and None not in watermarks.values():
            # On-time rows cannot precede the earliest watermark, so skip the files for older days.
            oldest_day = timedelta(microseconds=min(watermarks.values())).days
            existing_df = existing_df.where(
                f"crawl_day >= date_from_unix_date({oldest_day})"
            )
        targets_df = flagged_df.where("NOT late").select("crawl_day", "dst").distinct()
        new_targets_df = targets_df.join(existing_df, targets_df.columns, "left_anti")
        counts_df = flagged_df.selectExpr(
            "crawl_day",
            "bigint(NOT late) AS timely_links",
            "bigint(late) AS late_links",
            "0L AS timely_targets",
        ).union(new_targets_df.selectExpr("crawl_day", "0L", "0L", "1L"))
        late_df = flagged_df.where("late")
        txn.add(
            {
                DAILY_TOTALS: counts_df,
                DAILY_TARGETS: new_targets_df,
                LATE_LINKS: late_df,
            }
        )

    return build_store_writer(
        valid_df.withColumn("crawl_day", utc_day), output_dir, process_batch
    )


def _advance_watermarks(
    txn: Change, df: DataFrame, delay: timedelta
) -> dict[int, int | None]:
    """Record each source batch's max event time and return its watermark in epoch microseconds."""
    latest_by_batch = dict(txn.notes.get("newest_by_delivery", []))
    max_event_times = (
        df.groupBy("batch_no").agg(expr("max(unix_micros(crawled_at))")).collect()
    )
    watermarks = {}
    for batch_no, micros in sorted(max_event_times):
        latest_by_batch[batch_no] = max(micros, latest_by_batch.get(batch_no, micros))
        prior_times = [
            time for number, time in latest_by_batch.items() if number < batch_no
        ]
        watermarks[batch_no] = (
            max(prior_times) - delay // timedelta(microseconds=1)
            if prior_times
            else None
        )
    txn.notes["newest_by_delivery"] = sorted(latest_by_batch.items())
    return watermarks


def _is_late(watermarks: dict[int, int | None]) -> Column:
    predicates = [
        f"batch_no = {batch_no} AND unix_micros(crawled_at) < {watermark}"
        for batch_no, watermark in watermarks.items()
        if watermark is not None
    ]
    return expr(" OR ".join(predicates) or "false")
