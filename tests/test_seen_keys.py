"""Dedup across increments: each key passes once, whatever fails or repeats."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpusmill.config import CLUSTER
from corpusmill.plans import pipelines as pl
from corpusmill.sources.tables import read_posts
from corpusmill.streaming import jobs as sj
from corpusmill.streaming import seen
from tests.conftest import data_set


def test_few_tables_hold_the_keys_of_all_earlier_increments():
    for n in range(300):
        covered = [k for t in seen.tables_before(n) for k in range(seen.first_covered(t), t + 1)]
        assert sorted(covered) == list(range(n))
        assert len(seen.tables_before(n)) <= n.bit_length()


def test_every_key_passes_once_and_a_repeated_increment_gives_the_same_rows(spark, scratch):
    increments = [[(None, 3), ("a", 2), ("a", 1)], [("", 4), (None, 5)], [("b", 6), ("a", 7)], [], [("b", 8), ("=", 9), ("c", 11), ("c", 10)]]
    passed = []
    for n, rows in enumerate(increments):
        table = spark.createDataFrame(rows, "id string, seq long")
        with pytest.raises(RuntimeError), seen.unseen_rows(table, n, scratch, buckets=3):
            raise RuntimeError("stopped before the increment was stored")
        for _ in range(2):
            with seen.unseen_rows(table, n, scratch, buckets=3) as first:
                got = sorted(r["seq"] for r in first.collect())
        passed.append(got)
    assert passed == [[1, 3], [4], [6], [], [9, 10]]


def test_seen_keys_are_not_shuffled_and_a_hot_key_is_merged_before_the_shuffle(spark, scratch):
    rows = spark.range(0, 60_000, 1, 6).select(F.when(F.col("id") % 3 > 0, F.col("id")).cast("string").alias("id"), F.col("id").alias("seq"))
    with seen.unseen_rows(rows, 0, scratch, buckets=8) as first:
        plan = first._jdf.queryExecution().executedPlan().toString()
        assert plan.index("functions=[min_by") < plan.index("Exchange hashpartitioning") < plan.index("functions=[partial_min_by")
        assert first.count() == 40_001
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with seen.unseen_rows(rows, 1, scratch, buckets=8) as first:
            assert first._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
            assert first.count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_stopped_stream_goes_on_where_it_was(spark, scratch):
    posts = read_posts(spark, data_set("sf0.01"))
    posts.repartitionByRange(5, "seq").write.parquet(f"{scratch}/posts")

    def run(**options):
        stream = sj.posts_stream(spark, f"{scratch}/posts", max_files_per_trigger=1)
        sj.clean_increments(stream, f"{scratch}/out", f"{scratch}/checkpoint", CLUSTER, **options)
        return spark.read.schema(f"{sj.CLEAN_SCHEMA}, batch int").json(f"{scratch}/out")

    begun = {r["id"] for r in run(stop_after_batches=2).collect()}
    stored = [r["id"] for r in run().collect()]
    assert begun < set(stored) and len(stored) == len(set(stored))
    texts = posts.filter("text is not null").groupBy("id").agg(F.count_distinct("text").alias("k")).filter("k = 1")
    single = {r["id"] for r in texts.collect()}
    assert set(stored) & single == {r["id"] for r in pl.preprocess(posts, CLUSTER).collect()} & single
