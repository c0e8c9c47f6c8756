"""Positions, first-n, seeded order, shards, batches and splits: exact sizes and partition independence."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from corpusmill.operators import order as od
from corpusmill.operators import shards as sh
from corpusmill.operators import split as sp
from corpusmill.sources.tables import read_posts
from tests.conftest import data_set

SMALL_BUCKETS = {"rows_per_bucket": 40, "max_buckets": 64}


@pytest.fixture(scope="module")
def posts(spark):
    cached = read_posts(spark, data_set("sf0.01")).select("seq", "id", "text").cache()
    yield cached
    cached.unpersist()


def test_positions_are_gap_free_with_many_buckets(posts):
    for layout in (posts, posts.repartition(7), posts.repartition(3, "id")):
        got = {r["seq"]: r["pos"] for r in od.with_position(layout.select("seq"), "seq", **SMALL_BUCKETS).collect()}
        seqs = sorted(got)
        assert [got[s] for s in seqs] == list(range(len(seqs)))


def test_range_bucket_uses_several_buckets(posts):
    n, bucket = od.range_bucket(posts.select("seq"), "seq", 40, 64)
    buckets = posts.select(bucket.alias("b")).distinct().count()
    assert n == posts.count() and buckets > 10


def test_take_first_exact(posts):
    seqs = sorted(r["seq"] for r in posts.select("seq").collect())
    for n in (1, 37, 500, len(seqs), len(seqs) + 5):
        got = sorted(r["seq"] for r in od.take_first(posts, n, "seq", **SMALL_BUCKETS).collect())
        assert got == seqs[:n]
    assert od.take_first(posts, 0, "seq").count() == 0


def test_take_first_matching_counts_only_passing_rows(posts):
    passing = F.col("text").isNotNull() & (F.length("text") > 2000)
    expected = sorted(r["seq"] for r in posts.filter(passing).select("seq").collect())[:25]
    got = sorted(r["seq"] for r in od.take_first_matching(posts, passing, 25, "seq", **SMALL_BUCKETS).collect())
    assert got == expected


def test_seeded_shuffle_is_a_permutation_fixed_by_seed(posts):
    base = posts.select("seq")
    a = {r["seq"]: r["pos"] for r in od.seeded_shuffle(base, "seq", 42, rows_per_bucket=40).collect()}
    b = {r["seq"]: r["pos"] for r in od.seeded_shuffle(base.repartition(5), "seq", 42, rows_per_bucket=40).collect()}
    c = {r["seq"]: r["pos"] for r in od.seeded_shuffle(base, "seq", 7, rows_per_bucket=40).collect()}
    assert sorted(a.values()) == list(range(len(a)))
    assert a == b
    assert a != c
    assert [s for s, _ in sorted(a.items(), key=lambda kv: kv[1])] != sorted(a)


@pytest.mark.parametrize("n,sizes", [(0, (0, 0, 0)), (1, (0, 0, 1)), (2, (1, 0, 1)), (10, (8, 1, 1)), (232521, (186016, 23252, 23253))])
def test_exact_split_sizes(n, sizes):
    assert tuple(sp.exact_split_sizes(n)) == sizes


def test_split_exact_sizes_and_layout_independence(spark, posts):
    base = posts.select("seq")
    n = base.count()
    a = {r["seq"]: r["split"] for r in sp.split_exact(base, "seq", rows_per_bucket=40).collect()}
    b = {r["seq"]: r["split"] for r in sp.split_exact(base.repartition(4), "seq", rows_per_bucket=40).collect()}
    assert a == b
    counts = [list(a.values()).count(s) for s in ("train", "val", "test")]
    assert counts == sp.exact_split_sizes(n)
    for n_small in (0, 1, 2, 10):
        df = spark.range(n_small).withColumnRenamed("id", "seq")
        got = [r["split"] for r in sp.split_exact(df, "seq").collect()]
        assert [got.count(s) for s in ("train", "val", "test")] == sp.exact_split_sizes(n_small)


def test_split_random_shares(spark):
    df = spark.range(20000).withColumnRenamed("id", "seq")
    counts = {r["split"]: r["count"] for r in sp.split_random(df, 42).groupBy("split").count().collect()}
    n = sum(counts.values())
    assert n == 20000
    for name, weight in (("train", 0.8), ("val", 0.1), ("test", 0.1)):
        sigma = math.sqrt(n * weight * (1 - weight))
        assert abs(counts[name] - n * weight) <= 4 * sigma


def test_split_by_key_is_per_key_and_balanced(spark, posts):
    split = sp.split_by_key(posts, "id")
    per_id = split.groupBy("id").agg(F.count_distinct("split").alias("k"))
    assert per_id.filter("k > 1").count() == 0
    ids = spark.range(50000).select(F.col("id").cast("string").alias("id"))
    shares = {r["split"]: r["count"] / 50000 for r in sp.split_by_key(ids, "id").groupBy("split").count().collect()}
    assert abs(shares["train"] - 0.8) < 0.015 and abs(shares["val"] - 0.1) < 0.015 and abs(shares["test"] - 0.1) < 0.015


def test_split_leakage_matches_brute_force(posts):
    split = sp.split_random(posts.select("id"), 42).cache()
    rows = split.collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["id"], []).append(r["split"])
    expected = {k: (len(set(v)), len(v)) for k, v in groups.items() if len(set(v)) >= 2}
    got = {r["id"]: (r["splits"], r["rows"]) for r in sp.split_leakage(split, "id").collect()}
    assert got == expected
    by_key = sp.split_by_key(posts.select("id"), "id")
    assert sp.split_leakage(by_key, "id").count() == 0
    split.unpersist()


def test_assign_shards_small_case(spark):
    df = spark.createDataFrame([(i, s) for i, s in enumerate([4, 4, 4, 25, 1])], "seq long, bytes long")
    got = [r["shard"] for r in sh.assign_shards(df, "seq", "bytes", 10).orderBy("seq").collect()]
    assert got == [0, 0, 0, 1, 2]


def test_assign_shards_bounds(posts):
    sized = posts.select("seq", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).alias("bytes"))
    target = 60_000
    rows = sh.assign_shards(sized, "seq", "bytes", target, **SMALL_BUCKETS).orderBy("seq").collect()
    shards = [r["shard"] for r in rows]
    assert shards == sorted(shards)
    largest = max(r["bytes"] for r in rows)
    totals, last = {}, {}
    for r in rows:
        totals[r["shard"]] = totals.get(r["shard"], 0) + r["bytes"]
        last[r["shard"]] = r["bytes"]
    final = max(totals)
    for shard, total in totals.items():
        assert total < target + last[shard]
        if shard != final:
            assert total >= target - largest


def _written_shards(sizes, target):
    """Shard of each record when one writer flushes its buffer as soon as it holds the target."""
    out, shard, held = [], 0, 0
    for size in sizes:
        out.append(shard)
        held += size
        if held >= target:
            shard, held = shard + 1, 0
    return out


@pytest.mark.parametrize("shape", ["mixed", "equal", "giants"])
@pytest.mark.parametrize("max_ranges", [4096, 5])
def test_shards_equal_those_of_a_sequential_writer(spark, monkeypatch, shape, max_ranges):
    monkeypatch.setattr(sh, "SHARDS_PER_RANGE", 3)
    monkeypatch.setattr(sh, "MAX_RANGES", max_ranges)
    draw = random.Random(7)
    size = {"mixed": lambda k: draw.randint(1, 40), "equal": lambda k: 7, "giants": lambda k: draw.choice([1, 2, 3, 90, 120, 1000])}[shape]
    sizes = [size(k) for k in range(3000)]
    table = spark.createDataFrame([(3 * k, s) for k, s in enumerate(sizes)], "seq long, bytes long").repartition(4)
    rows = sh.assign_shards(table, "seq", "bytes", 100, rows_per_bucket=500).orderBy("seq").collect()
    assert [r["shard"] for r in rows] == _written_shards(sizes, 100)


def test_assign_batches_steps(spark):
    df = od.with_position(spark.range(33).withColumnRenamed("id", "seq"), "seq")
    steps = od.training_steps(od.assign_batches(df).withColumn("text", F.lit("ab")), F.char_length("text"))
    got = sorted((r["step"], r["rows"], r["chars"]) for r in steps.collect())
    assert got == [(0, 16, 32), (1, 16, 32), (2, 1, 2)]


def test_positions_with_sub_ranges_beyond_the_quantile_buckets(spark):
    # made-up arrival numbers with gaps and a dense cluster, to exercise uneven ranges
    seqs = [i * 7 for i in range(3000)] + [50_000 + i for i in range(3000)] + [10**12 + i * 1000 for i in range(500)]
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(6)
    n, bucket = od.range_bucket(df, "seq", rows_per_bucket=2)
    assert n == len(seqs)
    assert df.select(bucket.alias("b")).distinct().count() > 1024
    got = {r["seq"]: r["pos"] for r in od.with_position(df, "seq", rows_per_bucket=2).collect()}
    assert [got[s] for s in sorted(seqs)] == list(range(len(seqs)))


def test_positions_put_null_order_values_first(spark):
    df = spark.createDataFrame([(None,), (5,), (None,), (1,), (3,)], "seq long")
    got = sorted((r["pos"], r["seq"]) for r in od.with_position(df, "seq", rows_per_bucket=1).collect())
    assert [p for p, _ in got] == [0, 1, 2, 3, 4]
    assert [s for _, s in got][2:] == [1, 3, 5]


@pytest.mark.parametrize("limit", [None, 5])
def test_positions_with_caller_buckets_collected_or_windowed(spark, monkeypatch, limit):
    if limit is not None:
        monkeypatch.setattr(od, "MAX_BUCKETS", limit)
    # made-up file paths and line numbers, with a repeated line and a null file
    rows = [("b/x", i) for i in range(40)] + [("a/y", i) for i in range(25)] + [("a/y", 3), (None, 1)]
    df = spark.createDataFrame(rows, "file string, line_no long").repartition(4)
    bucket = F.struct(F.col("file"), F.floor(F.col("line_no") / F.lit(7)).alias("block"))
    got = od.with_position(df, ["file", "line_no"], bucket=bucket).collect()
    ordered = sorted(rows, key=lambda r: ((r[0] is not None), r[0] or "", r[1]))
    assert sorted(r["pos"] for r in got) == list(range(len(rows)))
    by_pos = [(r["file"], r["line_no"]) for r in sorted(got, key=lambda r: r["pos"])]
    assert by_pos == ordered


def test_first_matches_are_found_without_testing_the_rest(spark):
    df = spark.range(0, 100_000, 1, 8).withColumnRenamed("id", "seq")
    even = F.when(F.col("seq") > 5000, F.raise_error(F.lit("read too far"))).otherwise(F.col("seq") % 3 == 0)
    got = [r["seq"] for r in od.take_first_matching(df, even.cast("boolean"), 500).orderBy("seq").collect()]
    assert got == list(range(0, 1500, 3))


@pytest.mark.parametrize("n", [1, 4, 5])
def test_first_matches_when_few_rows_pass(spark, n):
    df = spark.range(0, 5000, 1, 4).withColumnRenamed("id", "seq")
    got = od.take_first_matching(df, F.col("seq") % 1200 == 1199, n, rows_per_bucket=300)
    assert sorted(r["seq"] for r in got.collect()) == [1199, 2399, 3599, 4799][:n]


def test_positions_by_a_text_key_use_many_tasks(spark):
    keys = [f"k{i * 7919 % 5000:05d}" for i in range(5000)] + [None]
    df = spark.createDataFrame([(k,) for k in keys], "name string").repartition(5)
    numbered = od.with_position(df, "name", rows_per_bucket=100)
    assert numbered.select(F.col("name"), "pos").orderBy("pos").collect() == [(k, i) for i, k in enumerate([None, *sorted(keys[:-1])])]
    assert od.nth_smallest(df, "name", 1234, rows_per_bucket=100) == "k01233"


def test_many_bucket_totals_are_summed_in_parallel(spark, monkeypatch, capsys):
    monkeypatch.setattr(od, "MAX_BUCKETS", 10)
    df = spark.range(0, 3000, 1, 6).select(F.format_string("f%02d", F.expr("id div 50")).alias("file"), "id")
    numbered = od.with_position(df, ["file", "id"], bucket=F.struct("file"), rows_per_bucket=7)
    numbered.explain()
    assert "SinglePartition" not in capsys.readouterr().out
    assert all(r["id"] == r["pos"] for r in numbered.collect())


def test_texts_in_several_splits_are_found(spark):
    rows = [("a", "same", "train"), ("b", "same", "val"), (None, "same", "test"), ("c", "own", "train"), ("d", "own", "train")]
    rows += [(None, "pair", "test"), ("e", "pair", "train"), ("e", "pair", "train")]
    df = spark.createDataFrame(rows, "id string, text string, split string")
    assert sorted(map(tuple, sp.split_leakage_by_text(df).collect())) == [("pair", 2, 1), ("same", 3, 2)]
