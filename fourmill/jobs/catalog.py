"""File job definitions: the computation and output format of each job."""

import hashlib
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from fourmill.functions.fields import suffix_label
from fourmill.functions.numeric import norm_from_squares, row_sum_squares
from fourmill.operators.graph.reverse import reverse_graph_by_size
from fourmill.operators.matrix.norms import explode_cells
from fourmill.operators.text.keywords import StopWords, resolve_stop_words, top_keywords
from fourmill.operators.vectors.classify import knn_classify
from fourmill.settings import ROWS_PER_TASK
from fourmill.sources.formats import (
    FLOWER_FORMAT,
    LINK_FORMAT,
    MATRIX_FORMAT,
    MOVIE_FORMAT,
    LineFormat,
)
from fourmill.sources.key_value import append_key_lists, read_key_value, write_key_value
from fourmill.sources.lines import as_lines, as_numbered_lines
from fourmill.sources.scratch import checkpoint

FLOWER_FEATURES = ("sepal_length", "sepal_width", "petal_length", "petal_width")


class Job(ABC):
    """Base class for jobs that process the valid lines of one input format."""

    name: ClassVar[str]
    line_format: ClassVar[LineFormat]

    def lines(self, text: DataFrame) -> DataFrame:
        """Convert a raw text scan of the input files to line records."""
        return as_lines(text)

    def signature(self, spark: SparkSession) -> str:
        """Return a fingerprint that two jobs share if and only if their computations match."""
        return repr(self)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply row-level transformations in the same pass that reads the input.

        Malformed lines are passed in as rows with null fields; each must produce exactly one row.
        """
        return df

    @abstractmethod
    def write(self, df: DataFrame, folder: str) -> int:
        """Write the result for the staged rows to a new folder and return the output row count."""

    @abstractmethod
    def read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        """Read the output of ``write``."""


@dataclass(frozen=True)
class GenreKeywords(Job):
    """Write the top title keywords per genre as lines like ``"Drama:"  ["night","train"]``."""

    name = "genre_keywords_job"
    line_format = MOVIE_FORMAT

    k: int = 10
    stop_words: StopWords = None

    def signature(self, spark: SparkSession) -> str:
        words = resolve_stop_words(spark, self.stop_words)
        if isinstance(words, DataFrame):
            digest = words.distinct().selectExpr("bit_xor(xxhash64(word))").first()[0]
        else:
            digest = hashlib.sha256(repr(sorted(words)).encode()).hexdigest()
        return f"GenreKeywords(k={self.k}, stop_words={digest})"

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.drop("movie_id")

    def write(self, df: DataFrame, folder: str) -> int:
        keywords_df = top_keywords(df, "title", "genres", self.k, self.stop_words)
        return write_key_value(keywords_df, folder, suffix_label("tag"), "keywords")

    def read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        pairs = read_key_value(spark, folders, "string", "array<string>")
        return pairs.selectExpr(
            "left(key, length(key) - 1) AS genre", "value AS keywords"
        )


@dataclass(frozen=True)
class ReverseLinks(Job):
    """Write the source pages for each link target as lines like ``"3"  ["1","10","2"]``.

    Adjacency lists stay in bounded-size chunks until written, so there is no limit on line length.
    """

    name = "reverse_links_job"
    line_format = LINK_FORMAT

    def write(self, df: DataFrame, folder: str) -> int:
        regular_df, skewed_df = reverse_graph_by_size(
            df, ROWS_PER_TASK.of(df.sparkSession)
        )
        line_count = write_key_value(regular_df, folder, "dst", "sources")
        if skewed_df is not None:
            line_count += append_key_lists(
                checkpoint(skewed_df), folder, "dst", "sources"
            )
        return line_count

    def read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return read_key_value(spark, folders, "string", "array<string>").toDF(
            "dst", "sources"
        )


@dataclass(frozen=True)
class ClassifyFlowers(Job):
    """Write each unlabelled flower's predicted species as lines like ``[5]  "some species"``."""

    name = "classify_flowers_job"
    line_format = FLOWER_FORMAT

    k: int = 15

    def write(self, df: DataFrame, folder: str) -> int:
        return write_key_value(knn_classify(df, self.k), folder, array("id"), "label")

    def read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        pairs = read_key_value(spark, folders, "array<bigint>", "string")
        return pairs.selectExpr("key[0] AS flower_id", "value AS species")


@dataclass(frozen=True)
class FrobeniusNorm(Job):
    """Write the Frobenius norm of one matrix as a line like ``13.0  null``."""

    name = "frobenius_norm_job"
    line_format = MATRIX_FORMAT

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.withColumn("squares", row_sum_squares("vals")).drop("vals")

    def write(self, df: DataFrame, folder: str) -> int:
        norm_df = df.agg(norm_from_squares(F.sum("squares")).alias("norm"))
        return write_key_value(norm_df.where("norm IS NOT NULL"), folder, "norm")

    def read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return read_key_value(spark, folders, "double", "string").selectExpr(
            "key AS norm"
        )


class Load(Job):
    """Base class for jobs that load parsed lines into a Parquet table."""

    schema: ClassVar[str]

    def write(self, df: DataFrame, folder: str) -> int:
        df.write.parquet(folder)
        return self.read(df.sparkSession, [folder]).count()

    def read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*folders)


@dataclass(frozen=True)
class LoadMovies(Load):
    """Load movie CSV files into a table."""

    name = "load_movie_files"
    line_format = MOVIE_FORMAT
    schema = "file_name string, movie_id bigint, title string, genres string"


@dataclass(frozen=True)
class LoadLinks(Load):
    """Load edge lists into a table."""

    name = "load_link_files"
    line_format = LINK_FORMAT
    schema = "file_name string, src string, dst string"


@dataclass(frozen=True)
class LoadFlowers(Load):
    """Load flower measurement CSV files into a table, with null for unknown species."""

    name = "load_flower_files"
    line_format = FLOWER_FORMAT
    schema = (
        "file_name string, flower_id bigint, sepal_length double, sepal_width double, "
        "petal_length double, petal_width double, species string"
    )

    def prepare(self, df: DataFrame) -> DataFrame:
        feature_exprs = (
            f"features[{i}] AS {name}" for i, name in enumerate(FLOWER_FEATURES)
        )
        select_exprs = ("id AS flower_id", *feature_exprs, "label AS species")
        return df.selectExpr("file_name", *select_exprs, "rejected")


@dataclass(frozen=True)
class LoadMatrix(Load):
    """Load matrix text files into a table of cells keyed by file, line and column."""

    name = "load_matrix_files"
    line_format = MATRIX_FORMAT
    schema = "file_name string, line_no bigint, col_no int, val double"

    def lines(self, text: DataFrame) -> DataFrame:
        return as_numbered_lines(text)

    def prepare(self, df: DataFrame) -> DataFrame:
        return explode_cells(df.withColumn("vals", expr("coalesce(vals, array(NULL))")))


JOBS: dict[str, type[Job]] = {
    job.name: job
    for job in (
        GenreKeywords,
        ReverseLinks,
        ClassifyFlowers,
        FrobeniusNorm,
        LoadMovies,
        LoadLinks,
        LoadFlowers,
        LoadMatrix,
    )
}
