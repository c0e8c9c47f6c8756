"""Structured Streaming jobs over posts arriving as files.

Each job reads new Parquet files in bounded increments (``maxBytesPerTrigger``),
keeps its progress in a checkpoint folder and writes through an exactly-once
sink, so a stop and restart at any point neither loses nor repeats output.
``availableNow`` drains what has arrived and stops; the same code runs as a
long-lived query with a processing-time trigger.

Dedup remembers every id ever seen, like a set that never forgets, in bucketed
tables (see :mod:`corpusmill.streaming.seen`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.config import CLUSTER, LOCAL, Profile
from corpusmill.functions.text import (
    estimate_tokens,
    format_prompt,
    in_token_range,
    is_blank,
    normalize_text,
    split_by_key_hash,
)
from corpusmill.streaming.seen import unseen_rows

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("created", T.StringType()),
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField("url", T.StringType()),
                    T.StructField("score", T.LongType()),
                    T.StructField("tags", T.ArrayType(T.StringType())),
                    T.StructField("license", T.StringType()),
                ]
            ),
        ),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

RECORD_SCHEMA = "seq bigint, id string, text string, created string"
CLEAN_SCHEMA = "id string, text string, total_tokens int, formatted_text string, split string"


def posts_stream(
    spark: SparkSession,
    folder: str,
    glob: str = "*.parquet",
    max_bytes_per_trigger: int = 1 << 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Posts files arriving in ``folder`` as a stream with the explicit posts schema.

    Each increment takes new files up to about ``max_bytes_per_trigger`` bytes
    (at least one file), or ``max_files_per_trigger`` files when that is given.
    """
    reader = spark.readStream.schema(POSTS_SCHEMA).option("pathGlobFilter", glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.parquet(folder)


def _run(writer, available_now: bool = True, stop_after_batches: int | None = None):
    """Start a query; drain available input, or stop after some batches (to test restarts)."""
    if stop_after_batches is None:
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
        query.awaitTermination()
        return query
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while True:
            progress = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
            if len(progress) >= stop_after_batches or query.exception() is not None:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()
    return query


def ingest_stream(
    stream: DataFrame, out: str, checkpoint: str, progress: str | None = None, stop_after_batches: int | None = None
) -> list[dict]:
    """Copy records to JSON Lines under ``out``, each increment in a folder of its own.

    A repeated increment replaces its earlier attempt, so every record is stored and
    counted once, across restarts too.  Counts are kept under ``progress`` (by default
    beside the checkpoint).  Returns the running record count after each increment so far.
    """
    spark = stream.sparkSession
    progress = progress or f"{checkpoint}/counts"

    def store(batch: DataFrame, epoch: int) -> None:
        seen = Observation()
        counted = batch.observe(seen, F.count(F.lit(1)).alias("rows"))
        counted.write.mode("overwrite").option("ignoreNullFields", "false").json(f"{out}/batch={epoch}")
        rows = spark.range(1).select(F.lit(seen.get["rows"]).cast("long").alias("rows"))
        rows.write.mode("overwrite").json(f"{progress}/batch={epoch}")

    # An empty stream has no increment, but its folders can be read all the same.
    spark.createDataFrame([], RECORD_SCHEMA).write.mode("ignore").json(f"{out}/batch=-1")
    spark.createDataFrame([], "rows long").write.mode("ignore").json(f"{progress}/batch=-1")
    writer = stream.select("seq", "id", "text", "created").writeStream.foreachBatch(store)
    _run(writer.option("checkpointLocation", checkpoint), stop_after_batches=stop_after_batches)
    counts = spark.read.schema("rows long, batch long").json(progress).filter("rows > 0")
    report, running = [], 0
    for row in counts.orderBy("batch").toLocalIterator():
        running += row["rows"]
        report.append({"batch": row["batch"], "rows": row["rows"], "running": running})
    return report


def clean_stream(
    stream: DataFrame, dedup_horizon: str, profile: Profile = LOCAL, key: str = "id", text: str = "text", event_time: str = "fetched_at"
) -> DataFrame:
    """Cleaning as a streaming plan that remembers an id for ``dedup_horizon`` (such as ``"10 days"``) after its ``event_time``.

    That bounds what is remembered, but lets a copy that arrives later through again.  To
    remember every id, use :func:`clean_increments`.
    """
    non_blank = stream.select(key, text, event_time).filter(~is_blank(text, profile.whitespace))
    first = non_blank.withWatermark(event_time, dedup_horizon).dropDuplicatesWithinWatermark([key])
    return _training_records(first, profile, key, text)


def _training_records(first: DataFrame, profile: Profile, key: str, text: str) -> DataFrame:
    """Trimmed, filtered by length, templated and split."""
    ws = profile.whitespace
    trimmed = first.select(key, normalize_text(text, ws).alias(text))
    tokens = trimmed.withColumn("total_tokens", estimate_tokens(text, ws, profile.factor, normalize=False))
    kept = tokens.filter(in_token_range("total_tokens", profile.min_tokens, profile.max_tokens))
    split = split_by_key_hash(key, profile.seed, profile.weights).alias("split")
    return kept.select(key, text, "total_tokens", format_prompt(text).alias("formatted_text"), split)


def write_clean_stream(cleaned: DataFrame, out: str, checkpoint: str, stop_after_batches: int | None = None):
    """Write cleaned records to a JSON folder sink partitioned by split."""
    writer = (
        cleaned.writeStream.format("json")
        .partitionBy("split")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _run(writer, stop_after_batches=stop_after_batches)


def clean_increments(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    profile: Profile = LOCAL,
    key: str = "id",
    text: str = "text",
    order_by: str = "seq",
    stop_after_batches: int | None = None,
) -> None:
    """Clean a stream: blank removal, dedup over the whole stream, trim, length filter, template, split.

    Of each id the first non-blank row of the earliest increment that holds it counts; later
    copies are dropped, across restarts too.  Rows that repeat an id are merged where they
    are read, so an id that a third of all rows share costs one row per task.  Records go to
    ``<out>/split=<name>/batch=<n>/``; a repeated increment replaces its earlier attempt.
    The ids seen are kept beside the checkpoint.
    """
    stream.sparkSession.createDataFrame([], CLEAN_SCHEMA).write.mode("ignore").partitionBy("split").json(out)

    def store(batch: DataFrame, epoch: int) -> None:
        non_blank = batch.select(order_by, key, text).filter(~is_blank(text, profile.whitespace))
        with unseen_rows(non_blank, epoch, f"{checkpoint}/seen", key, order_by) as first:
            records = _training_records(first, profile, key, text).withColumn("batch", F.lit(epoch))
            writer = records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            writer.partitionBy("split", "batch").json(out)

    _run(stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), stop_after_batches=stop_after_batches)


STAGES = ["01_total_raw", "02_after_null_removal", "03_after_deduplication", "04_after_length_filter"]


def count_increments(
    stream: DataFrame,
    out: str,
    profile: Profile = CLUSTER,
    key: str = "id",
    text: str = "text",
    order_by: str = "seq",
    stop_after_batches: int | None = None,
) -> None:
    """Count the rows of each cleaning stage while posts stream through, per increment.

    Counts go to ``<out>/progress/batch=<n>``; a repeated increment replaces its earlier
    attempt and is never counted twice.
    """
    spark, ws = stream.sparkSession, profile.whitespace
    schema = ", ".join(f"{s} long" for s in STAGES)
    spark.createDataFrame([], schema).write.mode("ignore").json(f"{out}/progress/batch=-1")

    def store(batch: DataFrame, epoch: int) -> None:
        kept = in_token_range(estimate_tokens(text, ws, profile.factor), profile.min_tokens, profile.max_tokens)
        rows = batch.select(order_by, key, is_blank(text, ws).alias("_blank"), kept.alias("_kept"))
        raw, non_blank = rows.agg(F.count(F.lit(1)), F.count_if(~F.col("_blank"))).first()
        with unseen_rows(rows.filter(~F.col("_blank")), epoch, f"{out}/checkpoint/seen", key, order_by) as first:
            counts = first.agg(F.lit(raw), F.lit(non_blank), F.count(F.lit(1)), F.count_if("_kept")).toDF(*STAGES)
            counts.write.mode("overwrite").json(f"{out}/progress/batch={epoch}")

    _run(stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{out}/checkpoint"), stop_after_batches=stop_after_batches)


def funnel_progress(spark: SparkSession, out: str) -> DataFrame:
    """Running stage counts after each increment (one row per increment, so few rows)."""
    schema = ", ".join(f"{s} long" for s in STAGES)
    counts = spark.read.schema(f"{schema}, batch long").json(f"{out}/progress").filter("batch >= 0")
    so_far = Window.orderBy("batch")
    return counts.select("batch", *[F.sum(s).over(so_far).alias(s) for s in STAGES])


def funnel_final(spark: SparkSession, out: str) -> DataFrame:
    """The four stage counts after the latest increment, as (metric, value) rows."""
    latest = funnel_progress(spark, out).agg(*[F.coalesce(F.max(s), F.lit(0)).alias(s) for s in STAGES])
    return latest.unpivot([], STAGES, "metric", "value")


ARRIVAL_SCHEMA = "day date, source string, records long, blank long, bytes long"


def count_arrivals(stream: DataFrame, out: str, profile: Profile = CLUSTER, stop_after_batches: int | None = None) -> None:
    """Count posts, unusable texts and bytes per fetch day (UTC) and community while posts stream in.

    Each increment's counts go to ``<out>/counts/batch=<n>``; one that runs again replaces
    them.  A post counts on the day it was fetched, however late it arrives.  After each
    increment :func:`arrivals` gives the totals so far.
    """
    stream.sparkSession.createDataFrame([], ARRIVAL_SCHEMA).write.mode("ignore").json(f"{out}/counts/batch=-1")
    day = F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone())).alias("day")

    def store(batch: DataFrame, epoch: int) -> None:
        counts = batch.groupBy(day, "source").agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(is_blank("text", profile.whitespace)).alias("blank"),
            F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes"),
        )
        counts.write.mode("overwrite").json(f"{out}/counts/batch={epoch}")

    _run(stream.writeStream.foreachBatch(store).option("checkpointLocation", f"{out}/checkpoint"), stop_after_batches=stop_after_batches)


def arrivals(spark: SparkSession, out: str) -> DataFrame:
    """What :func:`count_arrivals` has counted so far, one row per day and community."""
    counts = spark.read.schema(ARRIVAL_SCHEMA).json(f"{out}/counts")
    return counts.groupBy("day", "source").agg(*[F.sum(c).alias(c) for c in ("records", "blank", "bytes")])


# Jobs over a data set folder ---------------------------------------------------------------


def _posts_location(spark: SparkSession, root: str) -> tuple[str, str]:
    """Folder and file pattern to stream ``<root>/posts.parquet`` from, be it one file or a folder of parts."""
    path = f"{root.rstrip('/')}/posts.parquet"
    listed = spark.read.format("binaryFile").load(path).select("path").limit(2).collect()
    if len(listed) == 1 and listed[0]["path"].rstrip("/").endswith("/posts.parquet"):
        return root, "posts.parquet"
    return path, "*.parquet"


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return posts_stream(spark, *_posts_location(spark, root))


def stream_ingest(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Drain the posts stream of ``root`` into ``<out>/data``; returns the stored records.

    The record count of each increment goes to ``<out>/progress``.  Called again with the
    same ``out``, it takes only what has arrived since.
    """
    ingest_stream(_posts(spark, root), f"{out}/data", f"{out}/checkpoint", f"{out}/progress")
    return spark.read.schema(RECORD_SCHEMA).json(f"{out}/data").drop("batch")


def stream_clean(spark: SparkSession, root: str, out: str, profile: Profile = LOCAL) -> DataFrame:
    """Clean the posts stream of ``root`` by the white-space rules of ``profile``; returns the stored records."""
    clean_increments(_posts(spark, root), f"{out}/data", f"{out}/checkpoint", profile)
    return spark.read.schema(CLEAN_SCHEMA).json(f"{out}/data").select(
        "id", "text", "total_tokens", "formatted_text", "split"
    )


def stream_funnel(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Stage counts over the whole posts stream of ``root`` (cluster rules)."""
    count_increments(_posts(spark, root), out, CLUSTER)
    return funnel_final(spark, out)


def stream_arrivals(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Posts, unusable texts and bytes per fetch day and community of the posts stream of ``root``."""
    count_arrivals(_posts(spark, root), out)
    return arrivals(spark, out)
