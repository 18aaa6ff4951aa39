"""Idempotent runner for file-based jobs, which can be interrupted and resumed at any point."""

import logging
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from fourmill.jobs.catalog import JOBS, Job, Load
from fourmill.sources.lines import Inputs, fingerprint_inputs, scan_text
from fourmill.sources.scratch import materialize, release
from fourmill.sources.store import Change, Dataset, Store

log = logging.getLogger(__name__)

RESULT = "result"
MALFORMED = Dataset("malformed", "file_name string, line_text string, reason string")


class MalformedInput(ValueError):
    """Raised when a job in strict mode cannot parse a line."""


@dataclass(frozen=True)
class JobReport:
    """Line counts for a completed job. ``lines_read`` includes skipped lines."""

    job_name: str
    finished_in_run: int
    lines_read: int
    lines_malformed: int
    lines_written: int


def run_job(
    spark: SparkSession,
    job: Job | str,
    inputs: Inputs,
    output_dir: str,
    strict: bool = False,
    run_no: int = 1,
    before_publish: Callable[[JobReport], None] | None = None,
) -> JobReport:
    """Run a job and publish its result and its malformed lines together in ``output_dir``.

    If the folder already holds this job's output for the same input files, nothing is done; for
    other files or parameters, the new output supersedes the old. With ``strict``, a malformed
    line raises ``MalformedInput`` before anything is written. ``before_publish`` sees the counts
    of the written files and can veto them by raising.
    """
    job = _resolve_job(job)
    store = Store(spark, output_dir)
    fingerprint = {
        "job": job.signature(spark),
        "inputs": fingerprint_inputs(spark, inputs),
    }
    if store.notes.get("work") == fingerprint:
        report = JobReport(**store.notes["report"])
        if not (strict and report.lines_malformed):
            log.info("%s is up to date in %s", job.name, output_dir)
            return report

    with store.change() as change:
        counts = _write_outputs(
            job, job.lines(scan_text(spark, inputs)), change, strict
        )
        report = JobReport(job.name, run_no, *counts)
        if before_publish:
            before_publish(report)
        change.notes.update(work=fingerprint, report=asdict(report))
    log.info("published %s", report)
    return report


def run_jobs(
    spark: SparkSession,
    jobs: Iterable[tuple[Job | str, Inputs]],
    output_dir: str,
    strict: bool = False,
    before_publish: Callable[[JobReport], None] | None = None,
) -> list[JobReport]:
    """Run (job, inputs) pairs in order, writing each to ``<output_dir>/<job name>``.

    Rerunning after an interruption resumes from the first incomplete job and leaves completed
    outputs untouched. Runs are numbered, and each report records the run that completed its job.
    """
    resolved_jobs = [(_resolve_job(job), inputs) for job, inputs in jobs]
    if len({job.name for job, _ in resolved_jobs}) < len(resolved_jobs):
        raise ValueError("a job can be named only once in a run")
    store = Store(spark, output_dir)
    with store.change() as change:
        change.notes["jobs"] = [job.name for job, _ in resolved_jobs]
    return [
        run_job(
            spark,
            job,
            inputs,
            f"{store.path}/{job.name}",
            strict,
            store.version,
            before_publish,
        )
        for job, inputs in resolved_jobs
    ]


def read_result(spark: SparkSession, job: Job | str, output_dir: str) -> DataFrame:
    """Read a job's published output."""
    folders = Store(spark, output_dir).folders(RESULT)
    if not folders:
        raise FileNotFoundError(f"no finished output in {output_dir}")
    return _resolve_job(job).read(spark, folders)


def _resolve_job(job: Job | str) -> Job:
    if isinstance(job, Job):
        return job
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; choose from {', '.join(JOBS)}")
    return JOBS[job]()


def select_accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows from the output of ``LineFormat.sort_out``."""
    return parsed_df.where("rejected IS NULL").drop("rejected")


def select_malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines in the ``MALFORMED`` schema."""
    return parsed_df.where("rejected IS NOT NULL").select("file_name", "rejected.*")


def _write_outputs(
    job: Job, lines: DataFrame, change: Change, strict: bool
) -> tuple[int, int, int]:
    """Write the outputs in one input scan and return the (read, malformed, written) line counts.

    A non-strict load writes its table directly, with malformed lines in a separate directory.
    Other jobs, and strict loads since they may abort, first materialize their rows to scratch.
    """
    read_metrics = Observation()
    parse_metrics = Observation()
    parsed_df = job.prepare(
        job.line_format.sort_out(lines.observe(read_metrics, expr("count(*) AS n")))
    )
    parsed_df = parsed_df.observe(
        parse_metrics, expr("count(*) AS n"), expr("count(rejected) AS rejected")
    )
    if isinstance(job, Load) and not strict:
        with change.replace_files_where(
            RESULT, parsed_df, "rejected IS NULL"
        ) as rejected_df:
            change.replace(MALFORMED, select_malformed_lines(rejected_df))
        n_malformed = parse_metrics.get["rejected"]
        return read_metrics.get["n"], n_malformed, parse_metrics.get["n"] - n_malformed
    parsed_df = materialize(parsed_df)
    try:
        if strict and parse_metrics.get["rejected"]:
            bad_row = select_malformed_lines(parsed_df).first()
            raise MalformedInput(
                f"{bad_row.file_name}: {bad_row.reason}: {bad_row.line_text!r}"
            )
        change.replace(MALFORMED, select_malformed_lines(parsed_df))
        n_written = job.write(
            select_accepted_rows(parsed_df), change.replace_files(RESULT)
        )
    finally:
        release(parsed_df)
    return read_metrics.get["n"], parse_metrics.get["rejected"], n_written
