"""Plans that run the file-based jobs on the text files archived in the ``*_lines`` tables."""

from pyspark.sql import DataFrame, SparkSession

from fourmill.jobs import catalog
from fourmill.jobs.audit import audit_lines
from fourmill.jobs.runner import read_result, run_job
from fourmill.operators.text.keywords import resolve_stop_words
from fourmill.plans.outputs import output_path
from fourmill.sources.formats import (
    FLOWER_FORMAT,
    LINK_FORMAT,
    MATRIX_FORMAT,
    MOVIE_FORMAT,
)
from fourmill.sources.lines import Archive
from fourmill.sources.tables import read_table

ARCHIVES = {
    "movie_lines": MOVIE_FORMAT,
    "link_lines": LINK_FORMAT,
    "flower_lines": FLOWER_FORMAT,
    "matrix_lines": MATRIX_FORMAT,
}


def _run_job(
    spark: SparkSession, job: catalog.Job, archive: str, output_dir: str | None
) -> DataFrame:
    output_dir = output_path(spark, output_dir)
    run_job(spark, job, Archive(archive), output_dir)
    return read_result(spark, job, output_dir)


def genre_keywords_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read movie CSV files and write the 10 most frequent title keywords per genre."""
    stop_words = resolve_stop_words(spark, read_table(spark, data_dir, "stop_words"))
    job = catalog.GenreKeywords(stop_words=stop_words)
    result = _run_job(spark, job, f"{data_dir}/movie_lines.parquet", output_dir)
    return result.selectExpr("genre", "array_join(keywords, ' ') AS keywords")


def reverse_links_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read edge lists and write the list of source pages for each target page."""
    result = _run_job(
        spark, catalog.ReverseLinks(), f"{data_dir}/link_lines.parquet", output_dir
    )
    return result.selectExpr(
        "dst",
        "array_join(sources, ' ') AS sources",
        "bigint(size(sources)) AS source_count",
    )


def classify_flowers_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read measurement files and write k-NN (k=15) species predictions for unlabelled flowers."""
    return _run_job(
        spark, catalog.ClassifyFlowers(), f"{data_dir}/flower_lines.parquet", output_dir
    )


def frobenius_norm_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read one large matrix from text files and write its Frobenius norm."""
    return _run_job(
        spark, catalog.FrobeniusNorm(), f"{data_dir}/matrix_lines.parquet", output_dir
    )


def load_movie_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load movie CSV files into a typed table, handling commas and stray quotes in titles."""
    return _run_job(
        spark, catalog.LoadMovies(), f"{data_dir}/movie_lines.parquet", output_dir
    )


def load_link_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load edge lists into a table of links, skipping comment lines."""
    return _run_job(
        spark, catalog.LoadLinks(), f"{data_dir}/link_lines.parquet", output_dir
    )


def load_flower_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load measurement CSV files into a typed table, with null for unknown species."""
    return _run_job(
        spark, catalog.LoadFlowers(), f"{data_dir}/flower_lines.parquet", output_dir
    )


def load_matrix_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load matrix text files into a table with one row per file, line and column."""
    return _run_job(
        spark, catalog.LoadMatrix(), f"{data_dir}/matrix_lines.parquet", output_dir
    )


def audit_input_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count every input file's accepted, skipped and malformed lines, and store the malformed."""
    inputs = {
        name: (read_table(spark, data_dir, name), fmt) for name, fmt in ARCHIVES.items()
    }
    return audit_lines(inputs, output_path(spark, output_dir))
