"""Removal of lines that many documents share, such as menus, notices and licence lines.

Only hashes of lines travel.  They are range-partitioned by hash and document with
the position as last sort key, so a line that occurs everywhere spreads over as many
tasks as it needs.  A pass over that order keeps a line's first occurrence in each
document; what it leaves is counted by hash.  The result is a compressed bitmap of
the lines to keep for each document, as runs of kept lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.session import checkpointed

MIN_CHARS = 40
MIN_DOCUMENTS = 5
BLANKS = " \t\n\x0b\f\r"


def _version() -> Column:
    return F.xxhash64("text").alias("version")


def line_key(line: Column) -> Column:
    """What makes two lines equal: blanks at both ends dropped, A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.btrim(line, F.lit(BLANKS)), upper, upper.lower())


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Bitmaps of the documents that lose lines: ``doc_id``, ``version``, ``n_lines``, ``n_dropped`` and ``keep``.

    ``keep`` lists the runs of lines that stay, as (first line, number of lines).
    Lines whose key has at least ``min_chars`` code points and occurs in at least
    ``min_documents`` documents stay only in the document with the largest
    ``doc_id``.  Rows that repeat a ``doc_id`` count as one document, and ``version``, a
    hash of the text, tells their texts apart; a row without an id, or without text,
    loses nothing.
    """
    lines = docs.filter("doc_id is not null").select("doc_id", _version(), F.split("text", "\n", -1).alias("lines"))
    lines = lines.select(
        "doc_id", "version", F.size("lines").alias("n_lines"), F.posexplode("lines").alias("position", "line")
    )
    lines = lines.withColumn("key", line_key(F.col("line"))).filter(F.char_length("key") >= min_chars)
    # Two 64-bit hashes with different seeds: no two lines of a corpus share both.
    hashes = checkpointed(
        lines.select(
            F.xxhash64("key").alias("hash"),
            F.xxhash64(F.lit(1), "key").alias("check"),
            "doc_id",
            "version",
            "position",
            "n_lines",
        ),
        "line-hashes",
    )
    key = ["hash", "check"]
    ordered = hashes.select(*key, "doc_id", "position").repartitionByRange(*key, "doc_id")
    occurrence = F.row_number().over(Window.partitionBy(*key, "doc_id").orderBy("position"))
    firsts = ordered.withColumn("occurrence", occurrence).filter("occurrence = 1")
    repeated = (
        firsts.groupBy(*key)
        .agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc"))
        .filter(F.col("documents") >= min_documents)
    )
    dropped = hashes.join(repeated, key).filter(F.col("doc_id") < F.col("last_doc"))
    positions = dropped.groupBy("doc_id", "version").agg(
        F.max("n_lines").alias("n_lines"), F.sort_array(F.collect_set("position")).alias("dropped")
    )
    runs = F.zip_with(
        F.concat(F.array(F.lit(-1)), "dropped"),
        F.concat("dropped", F.array("n_lines")),
        lambda before, after: F.struct((before + 1).alias("first"), (after - before - 1).alias("n")),
    )
    kept = F.filter(runs, lambda r: r["n"] > 0)
    return positions.select("doc_id", "version", "n_lines", F.size("dropped").alias("n_dropped"), kept.alias("keep"))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` without the lines that ``bitmaps`` drop, and the count of those lines as ``n_dropped``."""
    lines = F.split("text", "\n", -1)
    kept = F.array_join(F.flatten(F.transform("__keep", lambda r: F.slice(lines, r["first"] + 1, r["n"]))), "\n")
    text = F.when(F.col("__keep").isNull(), F.col("text")).otherwise(kept)
    own = [c for c in docs.columns if c != "n_dropped"]
    found = bitmaps.select(
        "doc_id", F.col("version").alias("__version"), F.col("keep").alias("__keep"), F.col("n_dropped").alias("__dropped")
    )
    joined = docs.select(*own, _version().alias("__version")).join(
        found.hint("shuffle_hash"), ["doc_id", "__version"], "left"
    )
    return joined.select(
        *[text.alias(c) if c == "text" else F.col(c) for c in own],
        F.coalesce("__dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` with shared lines removed from their texts, and ``n_dropped``.  See :func:`keep_bitmaps`."""
    return apply_bitmaps(docs, keep_bitmaps(docs, min_chars, min_documents))
