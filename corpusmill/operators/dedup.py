"""Deduplication by key.

Both strategies are single hash-partitioned aggregations with a map-side
partial step, so a hot key (one id repeated across a third of the corpus) is
collapsed inside each input task before the shuffle instead of being sorted in
one reducer.  Keeping the row with the lowest order value (``min_by``) also
makes the survivor deterministic: a task retried after an executor loss picks
the same row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _order_value(order_by) -> F.Column:
    cols = _as_list(order_by)
    return F.col(cols[0]) if len(cols) == 1 else F.struct(*[F.col(c) for c in cols])


def dedup_keep_first(df: DataFrame, keys=("id",), order_by="seq") -> DataFrame:
    """Keep the first row per key in ``order_by`` order, returned whole.

    Null keys form one group.  The order columns should identify a row; with ties
    any one of the tied rows survives.
    """
    keys = _as_list(keys)
    payload = [c for c in df.columns if c not in keys]
    if not payload:
        return df.select(*keys).distinct()
    first = F.min_by(F.struct(*[F.col(c) for c in payload]), _order_value(order_by)).alias("_row")
    return df.groupBy(*keys).agg(first).select(*[F.col(c) for c in keys], "_row.*").select(*df.columns)


def dedup_by_key(df: DataFrame, keys=("id",), order_by=None) -> DataFrame:
    """Keep one row per key; null keys form one group.

    Which row survives is not specified.  With ``order_by`` the lowest row is
    taken, which is one valid outcome and stable across reruns; without it Spark's
    ``dropDuplicates`` decides.
    """
    if order_by is not None:
        return dedup_keep_first(df, keys, order_by)
    return df.dropDuplicates(_as_list(keys))


def duplicate_id_audit(
    df: DataFrame, key: str = "id", text: str = "text", source: str = "source", order_by: str = "seq"
) -> DataFrame:
    """Keys held by at least two rows, with how many rows, texts and sources share them.

    Texts are compared through their SHA-256 digest, so the shuffle moves 32 bytes
    per row instead of whole documents; equal texts always share a digest.
    """
    digest = F.when(F.col(text).isNotNull(), F.unhex(F.sha2(F.col(text), 256)))
    return (
        df.select(F.col(key), digest.alias("_digest"), F.col(source), F.col(order_by))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("_digest").alias("distinct_texts"),
            F.count_distinct(source).alias("distinct_sources"),
            F.min(order_by).alias("first_seq"),
            F.max(order_by).alias("last_seq"),
        )
        .filter(F.col("rows") >= 2)
    )
