"""A published set of training records that later deliveries of posts keep up to date.

The set lies in buckets by the hash of (source, id).  Each bucket's records are a folder of
their own, and a manifest names the folder that is valid for each bucket.  ``<root>/log`` has
one row per update; the latest names the manifest.  An update writes the buckets in which it
changes something to new folders, then a manifest that takes the other buckets over as they
are, and its log row last.  So readers see a complete set at any time, a small delivery
rewrites little, one sent twice rewrites nothing, and one that fails changes nothing.
Earlier folders stay for readers that still use them.  Run one update at a time.

Of each (source, id) the row with the highest ``seq`` counts, whatever the delivery it came
in.  The set remembers posts that fail the length filter without their text, so that an
older version of a withdrawn post does not come back.  Sending a delivery twice, or cutting
the stream of posts differently, therefore gives the same set.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.config import CLUSTER, Profile
from corpusmill.functions.text import estimate_tokens, format_prompt, in_token_range, is_blank, normalize_text, split_by_key_hash
from corpusmill.session import checkpointed

STATE_SCHEMA = "source string, id string, seq bigint, total_tokens int, text string"
LOG_SCHEMA = "version bigint, manifest string, buckets int, rewritten int, added bigint, replaced bigint, withdrawn bigint"
MANIFEST_SCHEMA = "bucket int, folder string"

#: The first delivery decides the number of buckets: it leaves them a sixteenth full.
MIN_BUCKETS = 16
MAX_BUCKETS = 1 << 16
POSTS_PER_BUCKET = 1_000_000
DELIVERIES = 16


def update_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per update: ``version``, ``manifest``, ``buckets`` in all and ``rewritten``, and records ``added``, ``replaced`` and ``withdrawn``."""
    return spark.read.schema(LOG_SCHEMA).json(f"{root}/log")


def _manifest(spark: SparkSession, root: str) -> tuple[dict | None, dict[int, str]]:
    """The latest update's row of the log, and the folder of each bucket that holds posts (at most ``MAX_BUCKETS``)."""
    latest = update_log(spark, root).orderBy(F.desc("version")).first()
    if latest is None:
        return None, {}
    rows = spark.read.schema(MANIFEST_SCHEMA).json(f"{root}/{latest['manifest']}").collect()
    return latest.asDict(), {r["bucket"]: r["folder"] for r in rows}


def _state(spark: SparkSession, root: str, folders: Iterable[str]) -> DataFrame:
    """What is known of every (source, id) in the buckets that lie in ``folders``."""
    paths = [f"{root}/{f}" for f in folders]
    return spark.read.schema(STATE_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], STATE_SCHEMA)


def _same_post(a: DataFrame, b: DataFrame) -> Column:
    return a["source"].eqNullSafe(b["source"]) & a["id"].eqNullSafe(b["id"])


def _latest_posts(posts: DataFrame, profile: Profile) -> DataFrame:
    """The non-blank post with the highest ``seq`` per (source, id); its text only if the length filter keeps it."""
    text = normalize_text("text", profile.whitespace)
    tokens = estimate_tokens(text, profile.whitespace, profile.factor, normalize=False)
    rows = posts.filter(~is_blank("text", profile.whitespace)).select("source", "id", "seq", tokens.alias("total_tokens"), text.alias("text"))
    kept = F.when(in_token_range("total_tokens", profile.min_tokens, profile.max_tokens), F.col("text"))
    latest = F.max_by(F.struct("seq", "total_tokens", kept.alias("text")), "seq").alias("post")
    return rows.groupBy("source", "id").agg(latest).select("source", "id", "post.*")


def _buckets(rows: DataFrame) -> list[int]:
    return sorted(r["bucket"] for r in rows.select("bucket").distinct().collect())


def publish_delivery(posts: DataFrame, root: str, profile: Profile = CLUSTER, buckets: int | None = None) -> dict:
    """Bring the set under ``root`` up to date with ``posts``; returns the update's row of the log.

    Reads only the buckets that the delivery has posts for, and writes only those in which a
    post is new or newer.  ``buckets`` is used when the set is first published and then stays;
    by default the size of that delivery decides.
    """
    spark = posts.sparkSession
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").json(f"{root}/log")
    latest, folders = _manifest(spark, root)
    new = checkpointed(_latest_posts(posts, profile), "delivery")
    if latest:
        buckets = latest["buckets"]
    elif buckets is None:
        buckets = min(MAX_BUCKETS, max(MIN_BUCKETS, new.count() * DELIVERIES // POSTS_PER_BUCKET))
    new = new.withColumn("bucket", F.pmod(F.xxhash64("source", "id"), F.lit(buckets)).cast("int"))
    touched = _state(spark, root, [folders[b] for b in _buckets(new) if b in folders])
    known = touched.select("source", "id", F.col("seq").alias("known_seq"), F.col("text").isNotNull().alias("was_published"))
    joined = new.join(known, _same_post(new, known), "left").filter("known_seq is null or seq > known_seq")
    was = F.coalesce("was_published", F.lit(False))
    changes = checkpointed(joined.select(*[new[c] for c in new.columns], was.alias("was_published")), "changes")
    is_published = F.col("text").isNotNull()
    counts = changes.agg(
        F.count_if(is_published & ~F.col("was_published")).alias("added"),
        F.count_if(is_published & F.col("was_published")).alias("replaced"),
        F.count_if(~is_published & F.col("was_published")).alias("withdrawn"),
    ).first()
    changed = _buckets(changes)
    if changed:
        state = _state(spark, root, [folders[b] for b in changed if b in folders])
        kept = state.join(changes, _same_post(state, changes), "left_anti")
        kept = kept.withColumn("bucket", F.pmod(F.xxhash64("source", "id"), F.lit(buckets)).cast("int"))
        folder = f"records-{uuid.uuid4().hex}"
        whole = kept.unionByName(changes.drop("was_published")).repartition("bucket")
        whole.write.partitionBy("bucket").parquet(f"{root}/{folder}")
        folders |= {b: f"{folder}/bucket={b}" for b in changed}
    manifest = f"manifest-{uuid.uuid4().hex}"
    spark.createDataFrame(sorted(folders.items()), MANIFEST_SCHEMA).coalesce(1).write.json(f"{root}/{manifest}")
    version = latest["version"] + 1 if latest else 1
    row = {"version": version, "manifest": manifest, "buckets": buckets, "rewritten": len(changed), **counts.asDict()}
    spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/log")
    return row


def published_records(spark: SparkSession, root: str, profile: Profile = CLUSTER) -> DataFrame:
    """The set after the latest update: templated records with a split fixed by their id."""
    state = _state(spark, root, _manifest(spark, root)[1].values())
    return state.filter("text is not null").select(
        "source",
        "id",
        "seq",
        "text",
        format_prompt("text").alias("formatted_text"),
        "total_tokens",
        split_by_key_hash("id", profile.seed, profile.weights).alias("split"),
    )


def monthly_deliveries(posts: DataFrame, fetched_at: str = "fetched_at") -> Iterator[DataFrame]:
    """``posts`` by calendar month (UTC) of ``fetched_at``, in order; each month is a range that the reader can skip to."""
    for _, delivery in posts_by_month(posts, fetched_at):
        yield delivery


def posts_by_month(posts: DataFrame, fetched_at: str = "fetched_at") -> Iterator[tuple[dt.date | None, DataFrame]]:
    """The first day of each month, or None for posts without a time, and the month's posts."""
    utc = F.to_utc_timestamp(fetched_at, F.current_timezone())
    for year, month in posts.select(F.year(utc), F.month(utc)).distinct().orderBy(F.year(utc), F.month(utc)).collect():
        if year is None:
            yield None, posts.filter(F.col(fetched_at).isNull())
            continue
        start = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
        end = dt.datetime(year + month // 12, month % 12 + 1, 1, tzinfo=dt.timezone.utc)
        yield start.date(), posts.filter((F.col(fetched_at) >= F.lit(start)) & (F.col(fetched_at) < F.lit(end)))
