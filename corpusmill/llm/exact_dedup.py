"""Exact deduplication of texts by skew-safe combining.

Equal texts are merged in three steps, each of which compares the full text and not
only its digest:

1. within every task that reads documents,
2. within *salts*: the copies of one text are dealt over ``salts`` groups, so that
   no task has to take all copies of a frequent text,
3. across salts, where at most ``salts`` rows per text are left.

Documents then look up the row that stays by digest alone.  Only where different
texts share a digest does the lookup compare texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.session import checkpointed

SALTS = 32


def sha256_text(text: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the UTF-8 text."""
    return F.sha2(text.cast("binary"), 256)


def combine_copies(docs: DataFrame, salts: int = SALTS, digest=sha256_text) -> DataFrame:
    """One row per distinct text: ``digest``, ``text``, ``keep_id`` (the largest ``doc_id``) and ``group_size``."""
    keyed = docs.select(digest(F.col("text")).alias("digest"), "text", "doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
    salted = keyed.groupBy("digest", "salt", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("n"))
    return salted.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("n").alias("group_size"))


def find_exact_copies(docs: DataFrame, salts: int = SALTS, digest=sha256_text) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) with the document that stands for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.  Texts are
    equal if identical; null counts as empty.  Of equal texts the largest ``doc_id``
    is kept; if a row is repeated with that id, all its repeats are marked as kept,
    as they cannot be told apart.  Rows without an id never stand for others that
    have one.  Other columns are ignored; no documents give no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    groups = combine_copies(docs, salts, digest)
    # The text is stored only for digests that several texts share.
    clash = groups.groupBy("digest").agg(
        F.count("*").alias("texts"), F.max("keep_id").alias("keep_id"), F.max("group_size").alias("group_size")
    )
    winners = checkpointed(clash, "winners")
    found = docs.select("doc_id", digest(F.col("text")).alias("digest")).join(
        winners.filter("texts = 1").drop("texts"), "digest"
    )
    shared = winners.filter("texts > 1").select("digest")
    if not shared.isEmpty():
        apart = docs.withColumn("digest", digest(F.col("text"))).join(shared, "digest", "left_semi")
        found = found.unionByName(apart.join(combine_copies(apart, salts, digest), ["digest", "text"]).drop("text"))
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return found.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "digest")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text no row with a larger ``doc_id`` repeats, with all their columns."""
    dropped = find_exact_copies(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
