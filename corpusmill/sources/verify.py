"""Comparing a stored export with the corpus it came from.

Records are compared as a multiset, so neither order nor the cut into files matters.  Each
record has a 128-bit digest that tells null from empty.  Sums of digests do not depend on
order and add up across tasks, so both sides are first reduced to one checksum for each of
some thousand groups of digests.  Only groups whose checksums differ are looked at record by
record; where an export is faultless, no text crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUPS = 1 << 14
DIGEST = ["_a", "_b"]


def _digests(fields: tuple[str, ...]) -> list[Column]:
    """Two independent 64-bit hashes; a null changes them, unlike in a plain hash of the values."""
    told_apart = [x for f in fields for x in (F.col(f), F.col(f).isNull())]
    return [F.xxhash64(F.lit(seed), *told_apart).alias(name) for seed, name in enumerate(DIGEST)]


def record_checksums(records: DataFrame, fields: tuple[str, ...] = ("id", "text", "created"), groups: int = GROUPS) -> DataFrame:
    """``group, records, checksum``: tables with the same records have the same rows, whatever their order.

    Checksums of parts of a table add up to those of the whole.
    """
    a, b = _digests(fields)
    hashed = records.select(a, b).withColumn("group", F.pmod("_a", F.lit(groups)).cast("int"))
    total = F.sum(F.col("_b").cast("decimal(20,0)"))
    return hashed.groupBy("group").agg(F.count(F.lit(1)).alias("records"), total.alias("checksum"))


def unequal_records(
    corpus: DataFrame, stored: DataFrame, fields: tuple[str, ...] = ("id", "text", "created"), groups: int = GROUPS
) -> DataFrame:
    """Every distinct record that ``corpus`` and ``stored`` hold unequally often, with both numbers.

    A lost record has fewer ``stored_records`` than ``corpus_records``, a repeated one more;
    a changed one appears as it was and as it is.  Values are compared exactly, and null only
    equals null.
    """
    sides = {"corpus_records": corpus, "stored_records": stored}
    sums = [record_checksums(df, fields, groups) for df in sides.values()]
    both = sums[0].exceptAll(sums[1]).union(sums[1].exceptAll(sums[0]))
    differing = F.broadcast(both.select("group").distinct())  # at most ``groups`` rows
    tagged = None
    for name, df in sides.items():
        rows = df.select(*fields, *_digests(fields), *[F.lit(int(name == s)).cast("long").alias(s) for s in sides])
        tagged = rows if tagged is None else tagged.union(rows)
    suspects = tagged.withColumn("group", F.pmod("_a", F.lit(groups)).cast("int")).join(differing, "group", "left_semi")
    numbers = [F.sum(s).alias(s) for s in sides]
    unequal = suspects.groupBy(*DIGEST).agg(*numbers).filter("corpus_records != stored_records").select(*DIGEST)
    return suspects.join(unequal, DIGEST, "left_semi").groupBy(*fields).agg(*numbers)
