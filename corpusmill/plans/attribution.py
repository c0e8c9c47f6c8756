"""Whom to credit for the prepared training records.

The records themselves carry neither page nor licence.  Their origins are the posts with the
same id and the same trimmed text; texts are compared by digest, so none crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.config import CLUSTER, Profile
from corpusmill.functions.text import estimate_tokens, in_token_range, is_blank, normalize_text

CREDIT = ["source", "url", "license"]


def credits(posts: DataFrame, profile: Profile = CLUSTER) -> DataFrame:
    """Each distinct community, page and licence behind each training record, with its number of posts.

    A record comes from the first non-blank post of its id; all posts that share id and text
    with it are its origins, whatever their community.  Null ids are one group.
    """
    text = normalize_text("text", profile.whitespace)
    tokens = estimate_tokens(text, profile.whitespace, profile.factor, normalize=False)
    kept = in_token_range(tokens, profile.min_tokens, profile.max_tokens)
    rows = posts.filter(~is_blank("text", profile.whitespace)).select(
        "seq", "id", F.unhex(F.sha2(text, 256)).alias("_text"), kept.alias("_kept"), "source", "metadata.url", "metadata.license"
    )
    first = F.min_by(F.struct("_text", "_kept"), "seq").alias("_first")
    records = rows.groupBy("id").agg(first).filter("_first._kept").select(F.col("id").alias("_id"), F.col("_first._text").alias("_of"))
    origins = rows.filter("_kept").groupBy("id", "_text", *CREDIT).agg(F.count(F.lit(1)).alias("posts"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_of"))
    return origins.join(records, same).select("id", *CREDIT, "posts")


def write_credits(credited: DataFrame, out: str) -> None:
    """Store credits under ``<out>/complete=true``, those of records without any page or any licence under ``complete=false``."""
    complete = (F.count("url") > 0) & (F.count("license") > 0)
    known = credited.groupBy(F.col("id").alias("_id")).agg(complete.alias("complete"))
    marked = credited.join(known, F.col("id").eqNullSafe(F.col("_id")))
    marked.drop("_id").write.partitionBy("complete").parquet(out)
