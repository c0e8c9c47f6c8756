"""Dataset-card figures that each delivery of posts brings up to date.

Per community, the stored profile holds counts, extremes and sums, and two sketches: one of
the distinct ids and one of the token estimates.  All of them merge, so a delivery is reduced
to one row per community and added to the profile before it; earlier posts are never read
again, and the profile's size does not depend on their number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.config import CLUSTER, Profile
from corpusmill.functions.text import estimate_tokens, is_blank

#: Standard errors of about 0.8% for distinct ids and 0.4% for the rank of the median.
ID_SKETCH = 14
TOKEN_SKETCH = 800

PROFILE_SCHEMA = (
    "source string, records bigint, non_blank bigint, min_tokens int, max_tokens int, token_sum bigint, ids binary, tokens binary"
)


def _merged() -> list:
    sums = [F.sum(c).alias(c) for c in ("records", "non_blank")]
    extremes = [F.min("min_tokens").alias("min_tokens"), F.max("max_tokens").alias("max_tokens")]
    sketches = [F.hll_union_agg("ids").alias("ids"), F.kll_merge_agg_bigint("tokens", TOKEN_SKETCH).alias("tokens")]
    return [*sums, *extremes, F.sum("token_sum").alias("token_sum"), *sketches]


def profile_posts(posts: DataFrame, profile: Profile = CLUSTER) -> DataFrame:
    """One row per community of ``posts`` in the layout that is stored; null ids are not counted."""
    blank = is_blank("text", profile.whitespace)
    tokens = F.when(~blank, estimate_tokens("text", profile.whitespace, profile.factor))
    rows = posts.select("source", "id", tokens.alias("t"))
    return rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("records"),
        F.count("t").alias("non_blank"),
        F.min("t").alias("min_tokens"),
        F.max("t").alias("max_tokens"),
        F.sum("t").alias("token_sum"),
        F.hll_sketch_agg("id", ID_SKETCH).alias("ids"),
        F.kll_sketch_agg_bigint(F.col("t").cast("long"), TOKEN_SKETCH).alias("tokens"),
    )


def stored_months(spark: SparkSession, root: str) -> DataFrame:
    """The stored profiles of all months so far."""
    return spark.read.schema(f"{PROFILE_SCHEMA}, month date").parquet(root)


def add_delivery(posts: DataFrame, root: str, month: dt.date, profile: Profile = CLUSTER) -> None:
    """Add the posts of ``month`` to the profile of the month before it.

    Months must be delivered in order; the latest may be delivered again and then replaces
    its earlier attempt.
    """
    spark = posts.sparkSession
    spark.createDataFrame([], PROFILE_SCHEMA).write.mode("ignore").parquet(f"{root}/month={month}")
    earlier = stored_months(spark, root).filter(F.col("month") < F.lit(month))
    before = earlier.agg(F.max("month")).first()[0]
    known = earlier.filter(F.col("month") == F.lit(before)).drop("month")
    merged = profile_posts(posts, profile).unionByName(known).groupBy("source").agg(*_merged())
    merged.write.mode("overwrite").parquet(f"{root}/month={month}")


def profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Figures per month and community, and for all communities together (``source`` null)."""
    months = stored_months(spark, root)
    everything = months.groupBy("month").agg(F.lit(None).cast("string").alias("source"), *_merged())
    rows = months.unionByName(everything)
    some = F.col("non_blank") > 0
    return rows.select(
        "month",
        "source",
        "records",
        "non_blank",
        F.hll_sketch_estimate("ids").alias("distinct_ids"),
        "min_tokens",
        "max_tokens",
        F.when(some, F.col("token_sum") / F.col("non_blank")).alias("avg_tokens"),
        F.when(some, F.kll_sketch_get_quantile_bigint("tokens", F.lit(0.5))).cast("int").alias("median_tokens"),
    )
