"""Incremental ingestion of text files from a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fourmill.jobs.catalog import Load
from fourmill.jobs.runner import (
    MALFORMED,
    RESULT,
    select_accepted_rows,
    select_malformed_lines,
)
from fourmill.sources.scratch import materialize, release
from fourmill.sources.store import Change, Dataset
from fourmill.streaming.sink import build_store_writer


def load_new_files(
    spark: SparkSession, job: Load, input_dir: str, output_dir: str
) -> DataStreamWriter:
    """Append each file of ``input_dir`` to the job's table once, and its malformed lines beside it.

    Unlike ``run_job``, this never reads a loaded file again, so it suits a folder that only grows.
    """
    table = Dataset(RESULT, job.schema)

    def process_batch(txn: Change, batch_df: DataFrame) -> None:
        df = materialize(job.prepare(job.line_format.sort_out(job.lines(batch_df))))
        txn.add(
            {table: select_accepted_rows(df), MALFORMED: select_malformed_lines(df)}
        )
        release(df)

    stream_df = spark.readStream.text(input_dir).select("value", "_metadata")
    return build_store_writer(stream_df, output_dir, process_batch)
