"""Quality statistics, vector search, fill-in-the-middle and target sampling against brute-force versions."""

from __future__ import annotations

import hashlib
import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpusmill.llm import fill_in_middle as fm
from corpusmill.llm import quality_model as qm
from corpusmill.llm import target_sampling as ts
from corpusmill.llm import vector_search as vs

VECTORS = "vec_id long, embedding array<float>, query_id long, score string"
DOCS = "doc_id long, text string, version string, piece string, score string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# Vector search ---------------------------------------------------------------------------------


def brute_neighbours(rows: list[tuple], queries: list[tuple], k: int) -> Counter:
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows]
    out = Counter()
    for i, q in {(i, tuple(math.floor(1024 * x) for x in v)) for i, v, *_ in queries}:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)[:k]
        out.update((i, r + 1, j, -s) for r, (s, j) in enumerate(scores))
    return out


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 5))
    near = [(k, (centres[k % 6] + 0.1 * draw.normal(size=5)).astype(np.float32).tolist()) for k in range(400)]
    same = [(k, near[3][1]) for k in range(400, 600)]
    odd = [(600, [0.0] * 5), (601, [40.0, 0.0, 0.0, 0.0, -3.0]), (602, [1.5, 2.5]), (603, []), near[7], (8, near[9][1])]
    return [(*r, 1, "x") for r in near + same + odd]


@pytest.mark.parametrize("block_rows", [7, 4096])
def test_neighbours_equal_a_full_comparison(spark, vectors, block_rows):
    bad = [(None, [1.0] * 5), (700, None), (701, [1.0, None]), (702, [float("nan")]), (703, [float("inf")] * 5)]
    table = vs.whole_vectors(spark.createDataFrame(vectors + [(*r, 1, "x") for r in bad], VECTORS).repartition(3))
    queries = table.filter("vec_id % 20 = 0 or vec_id in (8, 601, 602)")
    found = vs.search(vs.build_index(table, block_rows), queries, 10)
    asked = [r for r in vectors if r[0] % 20 == 0 or r[0] in (8, 601, 602)]
    assert Counter(map(tuple, found.collect())) == brute_neighbours(vectors, asked, 10)


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [1.0], 0, ""), (2, [2.0], 0, "")], VECTORS)
    assert [tuple(r) for r in vs.top_neighbours(table, table.limit(1)).collect()] == [(1, 1, 2, 2 << 20)]
    assert vs.top_neighbours(table, table.limit(0)).count() == vs.top_neighbours(table.limit(0), table).count() == 0


def test_bounds_hold_and_spare_far_annuli():
    draw = np.random.default_rng(1)
    centres = 1000 * np.eye(8)
    rows = np.rint(np.repeat(centres, 50, axis=0) + draw.normal(scale=20, size=(400, 8))).astype(np.int64)
    longest = float((rows**2).sum(axis=1).max())
    pivots = vs.spread_out(rows, 8)
    pivot, distance = vs.nearest_pivot(rows, pivots, longest)
    low, high = (np.array([f(distance[pivot == p]) for p in range(8)]) for f in (np.min, np.max))
    bounds = vs.best_possible(rows, vs.Annuli(pivots, longest, "int64", low, high, np.ones(8, int)))
    products = rows @ rows.T
    best = np.array([products[:, pivot == p].max(axis=1) for p in range(8)]).T
    assert (bounds >= best).all()
    tenth = np.sort(products, axis=1)[:, -10]
    assert ((bounds >= tenth[:, None]).sum(axis=1) < 4).all()


def test_whole_numbers_beyond_doubles_stay_exact(spark):
    rows = [(k, [2**27 + k, 3**17 - k]) for k in range(20)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {(r["query_id"], r["vec_id"]): r["score"] for r in vs.search(vs.build_index(table), table, 30).collect()}
    assert got == {(i, j): a * c + b * d for i, (a, b) in rows for j, (c, d) in rows if i != j}
    with pytest.raises(ValueError):
        huge = spark.createDataFrame([(1, [2**40]), (2, [2**40])], "vec_id long, vector array<long>")
        vs.search(vs.build_index(huge), huge)


# Fill in the middle ---------------------------------------------------------------------------

# Invented texts, with pieces of markers where cuts may fall.
TEXTS = [None, "", "a", "ab<", "<<P<S<M", "has <S> inside", "é漢😀" * 50, "x<\n" * 40, "same text " * 9, "same text " * 9, "word " * 4000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, TEXTS[k % len(TEXTS)], "v", "p", "s") for k in range(120)]
    more = [(8, TEXTS[8], "v", "p", "s"), (8, "other text", "v", "p", "s"), (None, "text", "v", "p", "s"), (None, None, None, None, None)]
    return spark.createDataFrame(rows + more, DOCS).repartition(3)


def reordered(doc_id: int | None, text: str | None) -> tuple:
    text, digest = text or "", sha(f"1:{'' if doc_id is None else doc_id}")
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return (doc_id, len(text), "plain", None, None), text
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    form = "spm" if h[3] % 100 < 20 else "psm"
    return (doc_id, len(text), form, a, b - a), (suffix + prefix if form == "spm" else prefix + suffix) + middle


@pytest.mark.parametrize("size", [3, 1 << 16])
def test_middles_go_last_and_come_back(documents, size):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    pieces = fm.fill_in_middle(documents, size)
    want = [(*reordered(*r), r[1] or "") for r in rows]
    assert {f[2] for f, _, _ in want} == {"plain", "psm", "spm"}
    assert Counter(map(tuple, fm.check_round_trip(pieces).collect())) == Counter((*f, sha(o), sha(t)) for f, o, t in want)
    assert Counter(map(tuple, fm.whole_outputs(pieces).collect())) == Counter((*f, o) for f, o, _ in want)
    assert fm.check_round_trip(fm.fill_in_middle(documents.limit(0))).count() == 0


def test_a_very_long_text_is_shuffled_once(spark):
    text = "long é " * 700_000
    docs = spark.createDataFrame([(k, text) for k in (3, 4)], "doc_id long, text string")
    checked = fm.check_round_trip(fm.fill_in_middle(docs))
    assert checked._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [r["restored_sha256"] for r in checked.collect()] == [sha(text)] * 2


# Target sampling ------------------------------------------------------------------------------

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def buckets(text: str | None) -> list[int]:
    return [zlib.crc32(w.encode()) % ts.BUCKETS for w in WORD.findall((text or "").translate(LOWER))]


def drawn(docs: list[tuple], target: list[str | None], share: int, least: int) -> Counter:
    held, wanted = (Counter(b for t in texts for b in buckets(t)) for texts in ([t for _, t in docs], target))
    s, t = held.total() + ts.BUCKETS, wanted.total() + ts.BUCKETS
    rows = []
    for doc_id, text in docs:
        own = buckets(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * s / ((held[b] + 1) * t))) for b in own) // max(len(own), 1)
        h = int(sha(f"2024:{'' if doc_id is None else doc_id}")[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([doc_id, len(own), weight, weight + noise, None])
    able = sorted((r for r in rows if r[1] >= least), key=lambda r: (-r[3], -1 if r[0] is None else r[0], r[1], r[2]))
    for k, r in enumerate(able[: share * len(able) // 100]):
        r[4] = k + 1
    return Counter(map(tuple, rows))


def test_draws_equal_a_plain_computation(spark, documents):
    prose = [(k, f"Topic{k % 7} ÀÉ {'z' * (k % 90)} w{k % 13} and9 the_end " * (k % 9), "v", "p", "s") for k in range(200, 700)]
    docs = documents.union(spark.createDataFrame(prose, DOCS))
    target = [None, "", "topic3 topic3 TOPIC3 w5", "the end"]
    table = spark.createDataFrame([(t, "k") for t in target], "text string, doc_id string")
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    for share, least in ((10, 20), (100, 0)):
        assert Counter(map(tuple, ts.draw_like_target(docs, table, share, least).collect())) == drawn(rows, target, share, least)
    assert ts.draw_like_target(docs.limit(0), table).count() == 0
    assert ts.draw_like_target(docs, table.limit(0)).filter(F.col("rank").isNotNull()).count() > 0


def test_columnwise_checksums_equal_the_library_s():
    words = [bytes([65 + (k * j) % 57 for j in range(k % 80)]) for k in range(900)]
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    got = ts.word_buckets(data, np.r_[0, ends[:-1]], ends, 1 << 32)
    assert got.tolist() == [zlib.crc32(w) for w in words]


def test_statistics_of_a_large_batch_take_little_memory():
    made_up = pa.array(["Some words, and\na line more. " * 100] * 2500)
    for _ in qm.sliced_statistics(made_up.slice(0, 1)):  # fills the tables that all slices share
        pass
    tracemalloc.start()
    rows = sum(len(table) for _, table in qm.sliced_statistics(made_up))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == len(made_up)
    assert peak < 100 << 20
