"""Row filters and projections of the cleaning pipelines.

All of these are narrow transformations (no shuffle).  Filters are written as
plain column predicates so that Catalyst can combine them and push the null
check into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.config import MAX_TOKENS, MIN_TOKENS, TOKENS_PER_WORD, TRAINING_MIN_CHARS
from corpusmill.functions.text import (
    estimate_tokens,
    in_token_range,
    is_blank,
    min_chars_after_strip,
    normalize_text,
)


def project_records(
    df: DataFrame,
    id_col: str = "id",
    text_col: str = "text",
    created_col: str = "created",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Reduce source rows to the interchange shape ``id, text, created`` (all strings).

    Columns named in ``keep`` (an order column such as ``seq``) are kept in front.
    Nothing is trimmed or parsed, and null stays null.
    """
    return df.select(
        *[F.col(c) for c in keep],
        F.col(id_col).cast("string").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.col(created_col).cast("string").alias("created"),
    )


def drop_null_text(df: DataFrame, col: str = "text") -> DataFrame:
    """Drop rows whose text is null; empty and white-space text stay."""
    return df.filter(F.col(col).isNotNull())


def drop_blank_text(df: DataFrame, col: str = "text", whitespace: str = "space") -> DataFrame:
    """Drop rows whose text is null, empty or white space only.

    With ``whitespace="space"`` only U+0020 counts, so ``"\\n\\t"`` survives; with
    ``"unicode"`` every white-space character counts.
    """
    return df.filter(~is_blank(col, whitespace))


def normalize_column(df: DataFrame, col: str = "text", whitespace: str = "space") -> DataFrame:
    """Replace the text by its trimmed form."""
    return df.withColumn(col, normalize_text(col, whitespace))


def with_token_estimate(
    df: DataFrame,
    col: str = "text",
    whitespace: str = "space",
    factor: str = TOKENS_PER_WORD,
    out: str = "total_tokens",
    normalize: bool = True,
) -> DataFrame:
    """Add the word-count based token estimate."""
    return df.withColumn(out, estimate_tokens(col, whitespace, factor, normalize))


def filter_token_range(
    df: DataFrame, col: str = "total_tokens", lo: int = MIN_TOKENS, hi: int = MAX_TOKENS
) -> DataFrame:
    """Keep rows with ``lo <= tokens <= hi``; long rows are dropped, not cut."""
    return df.filter(in_token_range(col, lo, hi))


def filter_min_chars(df: DataFrame, col: str = "text", more_than: int = TRAINING_MIN_CHARS) -> DataFrame:
    """Keep rows whose text, stripped of white space at both ends, has more than ``more_than`` code points.

    The returned text is not stripped.
    """
    return df.filter(min_chars_after_strip(col, more_than))


def select_output(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Pick and order the output columns."""
    return df.select(*columns)
