"""Validation and parsing for the four line-based input formats.

Headers and comments are skipped, and the remaining lines are either malformed or valid. The
readers, loaders, jobs and audit all share these rules.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    format_string,
    get,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from fourmill.functions.fields import (
    DECIMAL,
    ID,
    parse_doubles,
    parse_id,
    split_fields,
    split_outer_fields,
    unquote,
)
from fourmill.functions.numeric import all_finite
from fourmill.sources.lines import Paths, drop_header_lines, read_lines


@dataclass(frozen=True)
class LineFormat:
    """Rules for skipping, validating and parsing lines in a ``line_text`` column."""

    skip_pattern: str | None
    fault: Callable[[Column], Column]
    fields: Callable[[Column], dict[str, Column]]

    def check(self, lines: DataFrame) -> DataFrame:
        """Add a ``skipped`` flag and a ``reason`` that is null unless the line is malformed."""
        is_skipped = (
            col("line_text").rlike(self.skip_pattern)
            if self.skip_pattern
            else lit(False)
        )
        return lines.withColumns(
            {"skipped": is_skipped, "reason": when(~is_skipped, self._reason)}
        )

    def sort_out(self, lines: DataFrame) -> DataFrame:
        """Drop skipped lines and replace ``line_text`` with parsed fields and ``rejected``.

        Malformed lines have null fields and a ``rejected`` struct of ``line_text`` and ``reason``.
        """
        if self.skip_pattern:
            lines = drop_header_lines(lines, self.skip_pattern)
        is_valid = isnull("reason")
        fields = self.fields(col("line_text"))
        columns = {name: when(is_valid, field) for name, field in fields.items()}
        columns["rejected"] = when(~is_valid, struct("line_text", "reason"))
        validated_lines = lines.withColumn("reason", self._reason)
        return validated_lines.withColumns(columns).drop("line_text", "reason")

    def parse(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Replace ``line_text`` with parsed fields, dropping skipped and malformed lines.

        With ``strict``, a malformed line fails the query instead.
        """
        if self.skip_pattern:
            lines = drop_header_lines(lines, self.skip_pattern)
        is_valid = self._reason.isNull()
        if strict:
            message = format_string(
                "malformed line (%s): %s", self._reason, "line_text"
            )
            is_valid = assert_true(is_valid, message).isNull()
        return (
            lines.where(is_valid)
            .withColumns(self.fields(col("line_text")))
            .drop("line_text")
        )

    @cached_property
    def _reason(self) -> Column:
        return self.fault(col("line_text"))


def _validate_movie_line(line: Column) -> Column:
    return when(~line.rlike(r"\A[^,]*+,[^,]*+,"), "fewer than two commas")


def _parse_movie_line(line: Column) -> dict[str, Column]:
    # Titles contain commas and unescaped quotes, which a CSV reader would parse incorrectly.
    movie_id, title, genres = split_outer_fields(line)
    return {"movie_id": parse_id(movie_id), "title": unquote(title), "genres": genres}


def _validate_link_line(line: Column) -> Column:
    return when(~line.rlike(r"(?U)\A\s*+\S++\s++\S"), "a source without a target")


def _parse_link_line(line: Column) -> dict[str, Column]:
    tokens = split_fields(line)
    return {"src": get(tokens, 0), "dst": get(tokens, 1)}


def _validate_matrix_line(line: Column) -> Column:
    non_numeric_pattern = rf"(?U)(?:\A|\s)(?!{DECIMAL}(?!\S))\S"
    # Only a three-digit exponent or a very long number can overflow, so most lines skip the cast.
    may_overflow = line.rlike(r"[eE]\+?[0-9]{3}|(?<![0-9])[0-9]{200}")
    return when(line.rlike(non_numeric_pattern), "a cell is not a number").when(
        may_overflow & ~all_finite(_parse_matrix_line(line)["vals"]),
        "a cell is too large",
    )


def _parse_matrix_line(line: Column) -> dict[str, Column]:
    return {"vals": parse_doubles(split_fields(line))}


def build_sample_format(n_features: int = 4) -> LineFormat:
    """Build the ``id,features...,label`` format. Skip ``Id`` headers; empty labels become null."""

    def parse_line(line: Column) -> dict[str, Column]:
        fields = split_fields(line, ",")
        return {
            "id": get(fields, 0).try_cast("bigint"),
            "features": parse_doubles(F.slice(fields, 2, n_features)),
            "label": nullif(get(fields, n_features + 1), lit("")),
        }

    def validate_line(line: Column) -> Column:
        numeric_fields_pattern = rf"\A{ID}(?:, *+{DECIMAL} *+){{{n_features}}},"
        return (
            when(~line.rlike(rf"\A(?:[^,]*+,){{{n_features + 1}}}"), "too few fields")
            .when(~line.rlike(rf"\A{ID},"), "the id is not 1 to 18 digits")
            .when(~line.rlike(numeric_fields_pattern), "a feature is not a number")
            .when(~all_finite(parse_line(line)["features"]), "a feature is too large")
        )

    return LineFormat(r"\AId(?:,|\z)", validate_line, parse_line)


MOVIE_FORMAT = LineFormat(r"\A(?![0-9])", _validate_movie_line, _parse_movie_line)
LINK_FORMAT = LineFormat(r"(?U)\A\s*+(?:#|\z)", _validate_link_line, _parse_link_line)
FLOWER_FORMAT = build_sample_format(4)
MATRIX_FORMAT = LineFormat(None, _validate_matrix_line, _parse_matrix_line)


def read_tagged_text(
    spark: SparkSession, paths: Paths, strict: bool = True
) -> DataFrame:
    """Movie CSV files as ``file_name, movie_id, title, genres``."""
    return MOVIE_FORMAT.parse(read_lines(spark, paths), strict)


def read_edge_list(spark: SparkSession, paths: Paths, strict: bool = True) -> DataFrame:
    """Read edge lists as ``file_name, src, dst`` with string ids, skipping ``#`` comments."""
    return LINK_FORMAT.parse(read_lines(spark, paths), strict)


def read_samples(
    spark: SparkSession, paths: Paths, n_features: int = 4, strict: bool = True
) -> DataFrame:
    """Read measurement CSV files as ``file_name, id, features, label``."""
    return build_sample_format(n_features).parse(read_lines(spark, paths), strict)


def read_matrix(spark: SparkSession, paths: Paths, strict: bool = True) -> DataFrame:
    """Read matrix text files as ``file_name, vals``, one row per line."""
    return MATRIX_FORMAT.parse(read_lines(spark, paths), strict)
