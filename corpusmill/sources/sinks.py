"""Writers: JSON Lines records, split folders, size-bounded shards, statistics, manifests.

Every writer targets a folder that must not exist yet.  Spark's commit protocol
stages task output and publishes it when the job commits, leaving a
``_SUCCESS`` marker; a failed job is aborted and its staged files removed, so a
reader that requires the marker sees all of an export or none of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.config import SHARD_BYTES
from corpusmill.functions.text import json_line, line_bytes
from corpusmill.operators.order import BYTES_PER_BUCKET
from corpusmill.operators.shards import assign_shards
from corpusmill.session import checkpointed

MIB = 1024 * 1024


def write_jsonl(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One UTF-8 JSON object per line; null fields are written as JSON null."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_ordered_jsonl(df: DataFrame, path: str, order_by: str = "seq", fields=("id", "text", "created")) -> None:
    """JSON Lines in ``order_by`` order: part files follow one another in name order.

    Range partitioning sends each contiguous range of the order key to one task,
    which writes it sorted; part numbers rise with the ranges.
    """
    ordered = df.repartitionByRange(F.col(order_by)).sortWithinPartitions(order_by)
    write_jsonl(ordered.select(*fields), path)


def write_splits(df: DataFrame, root: str, columns, split: str = "split", mode: str = "errorifexists") -> None:
    """Write each split to its own folder ``<root>/split=<name>/`` in one job."""
    df.select(*columns, split).write.mode(mode).partitionBy(split).option("ignoreNullFields", "false").json(root)


def write_stats(stats: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save a small statistics table as one JSON Lines file."""
    stats.coalesce(1).write.mode(mode).option("ignoreNullFields", "false").json(path)


def export_shards(
    df: DataFrame,
    path: str,
    order_by: str = "seq",
    fields=("id", "text", "created"),
    target_bytes: int = SHARD_BYTES,
    **bucket_options,
) -> tuple[DataFrame, dict]:
    """Export records as JSON Lines shards of about ``target_bytes``, in order, all or nothing.

    Returns the shard assignment (``order_by``, ``shard`` and the fields) and a
    report of the records and bytes written.  Fields are strings or numbers.

    Records are turned into JSON once and stored in the work folder with their size;
    everything after that reads the stored lines.  They cross the network once: each
    contiguous bucket of ``order_by`` is a partition, numbered by running size and
    written to ``<path>/shard=<n>/`` in order.  A shard that straddles two buckets is
    held by two files whose names sort in order, so reading a shard's files by name
    and their lines in turn gives the records in order.
    """
    lines = df.select(order_by, json_line(*fields).alias("_line"))
    lines = checkpointed(lines.withColumn("_bytes", line_bytes("_line")), "lines")
    options = {"bucket_weight": F.col("_bytes"), "weight_per_bucket": BYTES_PER_BUCKET, **bucket_options}
    assigned = assign_shards(lines, order_by, "_bytes", target_bytes, ordered_partitions=True, **options)
    written = Observation()
    counted = assigned.observe(written, F.count(F.lit(1)).alias("records"), F.sum("_bytes").alias("bytes"))
    out = counted.sortWithinPartitions("shard", order_by)
    out.select("shard", "_line").write.mode("errorifexists").partitionBy("shard").text(path)
    records, size = (int(written.get.get(k) or 0) for k in ("records", "bytes"))
    record = F.from_json("_line", df.select(*fields).schema, {"maxStringLen": str(2**31 - 1)}).alias("_record")
    shards = assigned.select(order_by, "shard", record).select(order_by, "shard", "_record.*")
    return shards, {"records": records, "bytes": size, "mib": size / MIB}


def output_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Records (lines) and bytes of every data file under ``path``, plus a total row.

    Marker, checksum and hidden files are skipped by the reader.  The total row
    has a null ``file_path``.
    """
    files = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    )
    per_file = files.groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("records"))
    total = per_file.agg(
        F.lit(None).cast("string").alias("file_path"),
        F.coalesce(F.sum("file_size"), F.lit(0)).alias("file_size"),
        F.coalesce(F.sum("records"), F.lit(0)).alias("records"),
    )
    return per_file.union(total).select(
        "file_path", "records", F.col("file_size").alias("bytes"), (F.col("file_size") / F.lit(MIB)).alias("mib")
    )


def preview(df: DataFrame, n: int = 3, width: int = 80, order_by: str = "seq", columns=None) -> DataFrame:
    """The first ``n`` rows in order, each string cut to its first ``width`` code points."""
    columns = list(columns) if columns is not None else df.columns
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    top = df.orderBy(order_by).limit(n)
    return top.select(
        *[
            F.substring(F.col(c), 1, width).alias(c) if isinstance(types[c], T.StringType) else F.col(c)
            for c in columns
        ]
    )


def manifest_totals(spark: SparkSession, path: str) -> dict:
    """Total records, bytes and MiB stored under ``path``, read back from storage."""
    total = output_manifest(spark, path).filter(F.col("file_path").isNull()).first()
    records = int(total["records"] or 0) if total else 0
    size = int(total["bytes"] or 0) if total else 0
    return {"records": records, "bytes": size, "mib": size / MIB}
