"""Text normalization and tokenization for keyword extraction."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from fourmill.functions.literals import not_in

# Typographic and CJK marks that are removed along with ASCII digits and punctuation.
NOISE_PUNCTUATION = "‘’“”…★、。《》【】！，？"

# Quotation marks that are emitted as separate tokens.
STANDALONE_QUOTES = "«»„"

# Contractions that are split into two tokens after the third letter.
CONTRACTIONS = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")

# The ranges cover all ASCII digits and punctuation except the backslash.
_NOISE = rf"[!-@\[\]-`{{-~{NOISE_PUNCTUATION}]+"
_WORD_CHAR = rf"[^\p{{IsWhite_Space}}{STANDALONE_QUOTES}]"
_CONTRACTION_PREFIX = rf"(?=(?i:{'|'.join(CONTRACTIONS)})(?!{_WORD_CHAR}))..."
_TOKEN = rf"{_CONTRACTION_PREFIX}|{_WORD_CHAR}++|[{STANDALONE_QUOTES}]"


def strip_noise(text: Column | str) -> Column:
    """Remove digits and punctuation without adding spaces: ``Sky-Vem's`` becomes ``SkyVems``."""
    return regexp_replace(text, _NOISE, "")


def tokenize(text: Column | str) -> Column:
    """Split on Unicode whitespace, around standalone quotation marks and within contractions."""
    return regexp_extract_all(text, lit(_TOKEN), 0)


def lowercase_tokens(tokens: Column | str) -> Column:
    """Lowercase an array of tokens using locale-independent Unicode rules."""
    return transform(tokens, lambda token: lower(token))


def remove_stopwords(column: str, stop_words: Collection[str]) -> Column:
    """Remove stop words from a token array column, preserving order and duplicates."""
    return expr(f"filter(`{column}`, token -> {not_in('token', stop_words)})")


def words(text: Column | str) -> Column:
    """Return cleaned, lowercase tokens, including stop words, or null for null input."""
    return tokenize(lower(strip_noise(text)))


def release_year(title: Column | str) -> Column:
    """Extract the year from a suffix like ``(1999)``, ignoring trailing spaces; null if absent."""
    return regexp_extract(title, r"\(([0-9]{4})\) *\z", 1).try_cast("int")
