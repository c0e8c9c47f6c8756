"""Round trips for writers and streams: what is read back equals what went in."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from corpusmill.config import CLUSTER, LOCAL
from corpusmill.plans import pipelines as pl
from corpusmill.sources import sinks as sk
from corpusmill.sources.tables import read_posts
from corpusmill.streaming import jobs as sj
from tests.conftest import data_set


@pytest.fixture(scope="module")
def posts(spark):
    cached = read_posts(spark, data_set("sf0.01")).cache()
    yield cached
    cached.unpersist()


def test_sharded_export_round_trip(spark, posts, scratch):
    out = f"{scratch}/shards"
    assigned, report = sk.export_shards(posts, out, target_bytes=200_000, rows_per_bucket=60, max_buckets=32)
    shard_dirs = sorted(glob.glob(f"{out}/shard=*"), key=lambda p: int(p.rsplit("=", 1)[1]))
    assert len(shard_dirs) > 3
    assert os.path.exists(f"{out}/_SUCCESS")
    records = []
    for d in shard_dirs:
        lines = []
        for name in sorted(glob.glob(f"{d}/part-*")):
            with open(name, encoding="utf-8") as f:
                lines += f.read().split("\n")[:-1]
        assert sum(len(l.encode()) + 1 for l in lines) < 200_000 + len(lines[-1].encode()) + 1
        records += [json.loads(l) for l in lines]
    expected = [(r["id"], r["text"], r["created"]) for r in posts.orderBy("seq").collect()]
    assert [(r["id"], r["text"], r["created"]) for r in records] == expected
    assert report["records"] == len(expected)
    sizes = sum(os.path.getsize(f) for d in shard_dirs for f in glob.glob(f"{d}/part-*"))
    assert report["bytes"] == sizes
    returned = assigned.orderBy("seq").collect()
    assert [(r["id"], r["text"], r["created"]) for r in returned] == expected


def test_export_refuses_existing_folder(spark, posts, scratch):
    out = f"{scratch}/taken"
    os.makedirs(out)
    with pytest.raises(Exception):
        sk.export_shards(posts.limit(5), out)


def test_sample_export_and_manifest(spark, posts, scratch):
    out = f"{scratch}/sample"
    exported, report = pl.ingest_sample(posts, out, n=300)
    assert exported.count() == 300
    manifest = sk.output_manifest(spark, out).collect()
    total = [r for r in manifest if r["file_path"] is None][0]
    files = [r for r in manifest if r["file_path"] is not None]
    on_disk = sorted(glob.glob(f"{out}/part-*"))
    assert total["records"] == 300 == report["records"]
    assert total["bytes"] == sum(os.path.getsize(p) for p in on_disk) == report["bytes"]
    assert len(files) == len(on_disk)
    lines = []
    for p in on_disk:
        with open(p, encoding="utf-8") as f:
            lines += [json.loads(l) for l in f.read().split("\n")[:-1]]
    first = posts.orderBy("seq").limit(300).collect()
    assert [(d["id"], d["text"], d["created"]) for d in lines] == [(r["id"], r["text"], r["created"]) for r in first]
    assert all(set(d) == {"id", "text", "created"} for d in lines)


def test_run_preprocess_writes_matching_statistics(spark, posts, scratch):
    run = pl.run_preprocess(posts, f"{scratch}/run", CLUSTER, split="random")
    stored = spark.read.json(run["data"])
    per_split = {r["split"]: r["count"] for r in stored.groupBy("split").count().collect()}
    stats = {r["metric"]: r["value"] for r in spark.read.json(run["stats"]).collect()}
    assert stats["05_train_samples"] == per_split["train"]
    assert stats["06_val_samples"] == per_split["val"]
    assert stats["07_test_samples"] == per_split["test"]
    assert stats["04_after_length_filter"] == stored.count()
    visible = sorted(n for n in os.listdir(run["data"]) if not n.startswith("."))
    assert visible == ["_SUCCESS", "split=test", "split=train", "split=val"]


def _posts_folder(spark, posts, folder, parts):
    """Write posts as several files so a stream reads them in increments."""
    ordered = posts.orderBy("seq").collect()
    size = (len(ordered) + parts - 1) // parts
    for i in range(parts):
        chunk = ordered[i * size : (i + 1) * size]
        spark.createDataFrame(chunk, posts.schema).coalesce(1).write.parquet(f"{folder}/part{i:02d}")
        for f in glob.glob(f"{folder}/part{i:02d}/*.parquet"):
            os.rename(f, f"{folder}/posts-{i:02d}.parquet")


def test_stream_ingest_survives_restart(spark, posts, scratch):
    src = f"{scratch}/src"
    _posts_folder(spark, posts, src, 4)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    first = sj.ingest_stream(sj.posts_stream(spark, src, "posts-*.parquet", max_files_per_trigger=1), out, ck, stop_after_batches=2)
    assert first and first[-1]["running"] < posts.count()
    second = sj.ingest_stream(sj.posts_stream(spark, src, "posts-*.parquet", max_files_per_trigger=1), out, ck)
    stored = spark.read.schema(sj.RECORD_SCHEMA).json(out)
    assert stored.count() == posts.count()
    assert stored.select("seq").distinct().count() == posts.count()
    assert second[-1]["running"] == posts.count()
    assert [r["batch"] for r in second] == sorted({r["batch"] for r in second})


def test_stream_ingest_resumes_its_own_output(spark, posts, scratch):
    posts.write.parquet(f"{scratch}/in/posts.parquet")
    for _ in range(2):
        assert sj.stream_ingest(spark, f"{scratch}/in", f"{scratch}/out").count() == posts.count()


def test_stream_clean_drops_ids_seen_before_a_restart(spark, scratch):
    words = " ".join(f"w{i}" for i in range(12))
    schema = sj.POSTS_SCHEMA
    folder = f"{scratch}/src"
    batch1 = [(1, "a", words), (2, "b", words), (3, "a", words)]
    batch2 = [(4, "b", words), (5, "c", words)]
    for i, rows in enumerate((batch1,)):
        spark.createDataFrame(rows, "seq long, id string, text string").select(
            *[F.col(f.name) if f.name in ("seq", "id", "text") else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        ).coalesce(1).write.parquet(f"{folder}/tmp{i}")
        for f in glob.glob(f"{folder}/tmp{i}/*.parquet"):
            os.rename(f, f"{folder}/posts-{i}.parquet")
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    sj.clean_increments(sj.posts_stream(spark, folder, "posts-*.parquet", max_bytes_per_trigger=1), out, ck, LOCAL)
    spark.createDataFrame(batch2, "seq long, id string, text string").select(
        *[F.col(f.name) if f.name in ("seq", "id", "text") else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
    ).coalesce(1).write.parquet(f"{folder}/tmp1")
    for f in glob.glob(f"{folder}/tmp1/*.parquet"):
        os.rename(f, f"{folder}/posts-1.parquet")
    sj.clean_increments(sj.posts_stream(spark, folder, "posts-*.parquet", max_bytes_per_trigger=1), out, ck, LOCAL)
    ids = sorted(r["id"] for r in spark.read.schema(sj.CLEAN_SCHEMA).json(out).collect())
    assert ids == ["a", "b", "c"]


def test_reading_split_files_matches_the_line_table(spark, scratch):
    from corpusmill.sources import jsonl as js
    from corpusmill.sources.tables import read_table

    table = read_table(spark, data_set("sf0.01"), "raw_lines")
    rows = sorted(table.collect(), key=lambda r: (r["file"], r["line_no"]))
    by_file = {}
    for r in rows:
        by_file.setdefault(r["file"], []).append(r["line"])
    for name, lines in by_file.items():
        os.makedirs(os.path.dirname(f"{scratch}/corpus/{name}"), exist_ok=True)
        with open(f"{scratch}/corpus/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
    from_files = js.read_corpus_files(spark, f"{scratch}/corpus", "train").orderBy("pos").collect()
    from_table = js.read_corpus_split(table, "train").orderBy("pos").collect()
    assert [r["pos"] for r in from_files] == list(range(len(from_table)))
    assert [(r["id"], r["text"], r["created"]) for r in from_files] == [(r["id"], r["text"], r["created"]) for r in from_table]
    assert all(r["file"].endswith(t["file"]) for r, t in zip(from_files, from_table))


def test_parquet_split_files_are_read_in_row_order(spark, posts, scratch):
    from corpusmill.sources import jsonl as js

    ordered = posts.orderBy("seq").select("seq", "id", "text", "created").collect()
    half = len(ordered) // 2
    for i, chunk in enumerate((ordered[:half], ordered[half:])):
        spark.createDataFrame(chunk, "seq long, id string, text string, created string").coalesce(1).write.parquet(
            f"{scratch}/corpus/train/shard-{i}"
        )
    got = js.read_corpus_files(spark, f"{scratch}/corpus", "train", fmt="parquet").orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(len(ordered)))
    assert [(r["id"], r["text"]) for r in got] == [(r["id"], r["text"]) for r in ordered]


def test_ingest_with_limit(spark, posts, scratch):
    assigned, report = pl.ingest(posts, f"{scratch}/ingest", limit=100, target_bytes=50_000)
    assert report["records"] == 100 == assigned.count()
    assert sorted(r["seq"] for r in assigned.collect()) == sorted(r["seq"] for r in posts.orderBy("seq").limit(100).collect())


def test_exports_of_nothing_and_of_unnumbered_records(spark, scratch):
    schema = "seq long, id string, text string, created string"
    none, report = sk.export_shards(spark.createDataFrame([], schema), f"{scratch}/none")
    assert none.count() == 0 and report == {"records": 0, "bytes": 0, "mib": 0.0}
    # made-up records, two of them without a place in the order
    rows = [(None, "a", None, "x"), (7, "b", 'quote " and \n line', None), (None, None, "", "y"), (3, "c", " é", "z")]
    some, report = sk.export_shards(spark.createDataFrame(rows, schema), f"{scratch}/some", target_bytes=40, rows_per_bucket=1)
    assert report["records"] == 4
    assert {tuple(r)[:1] + tuple(r)[2:] for r in some.collect()} == set(rows)
