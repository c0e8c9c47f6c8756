"""Exporting a corpus of JSON Lines files in several runs, each going on where the last one stopped.

``<out>/index`` tells for every file how many records it holds and the position of its first.
It is made once; a later run finds in it the files that hold what is still missing, and reads
no others.  A run stores its records in a folder of its own and adds a row to ``<out>/log``
when they are complete, so one that fails is simply run again.  The export counts as published
once ``<out>/published`` holds its totals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.functions.text import is_blank
from corpusmill.operators.order import with_prefix_sums
from corpusmill.sources.jsonl import number_records, scan_records
from corpusmill.sources.sinks import write_jsonl, write_stats

INDEX_SCHEMA = "file string, records bigint, first_pos bigint"
LOG_SCHEMA = "run int, folder string, first_pos bigint, end_pos bigint"
STORED_SCHEMA = "pos bigint, file string, id string, text string, created string"


def index_files(spark: SparkSession, folder: str) -> DataFrame:
    """Records of each JSON Lines file under ``folder`` and the position of its first (blank lines are no records)."""
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    records = lines.select(F.col("_metadata.file_path").alias("file"), (~is_blank("value", "unicode")).cast("long").alias("n"))
    return with_prefix_sums(records.groupBy("file").agg(F.sum("n").alias("records")), "file", {"first_pos": F.col("records")})


def _log(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).json(f"{out}/log")


def continue_export(spark: SparkSession, folder: str, out: str, limit: int | None = None) -> dict:
    """Store the next ``limit`` records of ``folder`` (by default all that are missing) under ``out``.

    Records are ordered by file path, then by line.  Returns the number of the ``run``, the
    records ``stored`` so far and those in ``total``; when both are equal the export is
    published.  The files must not change between runs.
    """
    spark.createDataFrame([], LOG_SCHEMA).write.mode("ignore").json(f"{out}/log")
    runs = _log(spark, out).agg(F.coalesce(F.max("run"), F.lit(0)), F.coalesce(F.max("end_pos"), F.lit(0))).first()
    run, first = runs[0] + 1, runs[1]
    if run == 1:
        index_files(spark, folder).write.mode("overwrite").parquet(f"{out}/index")
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{out}/index")
    total = index.agg(F.coalesce(F.sum("records"), F.lit(0))).first()[0]
    end = total if limit is None else min(total, first + limit)
    place = f"records-{uuid.uuid4().hex}"
    if first < end:
        wanted = index.filter((F.col("first_pos") < end) & (F.col("first_pos") + F.col("records") > first))
        files = wanted.agg(F.min("file"), F.max("file"), F.min("first_pos")).first()
        lines = scan_records(spark, folder, files[0], files[1])
        placed = number_records(lines).withColumn("pos", F.col("pos") + files[2])
        part = placed.filter((F.col("pos") >= first) & (F.col("pos") < end))
        write_jsonl(part.select("pos", "file", "id", "text", "created"), f"{out}/{place}")
        row = spark.createDataFrame([(run, place, first, end)], LOG_SCHEMA)
        row.coalesce(1).write.mode("append").json(f"{out}/log")
    if end == total:
        write_stats(spark.createDataFrame([(total,)], "records bigint"), f"{out}/published", mode="overwrite")
    return {"run": run, "stored": end, "total": total}


def exported_records(spark: SparkSession, out: str) -> DataFrame:
    """The records of a published export with their position and the run that stored them."""
    spark.read.schema("records bigint").json(f"{out}/published")  # raises an error until the export is complete
    parts = spark.createDataFrame([], f"{STORED_SCHEMA}, run int")
    for row in _log(spark, out).collect():
        parts = parts.union(spark.read.schema(STORED_SCHEMA).json(f"{out}/{row['folder']}").withColumn("run", F.lit(row["run"])))
    return parts
