"""Exact top-k search by inner product with a pivot-distance index.

Vectors are keyed by their nearest pivot and their distance to it.  The distances of
one pivot are cut into rings, so that (pivot, ring) names an annulus.  The triangle
inequality bounds how near any vector of an annulus can be to a query.  A query visits
its annuli from the best bound on, a few first, then ever more, and stops when no bound
reaches the score of its k-th best vector.

An inner product becomes a distance by one more coordinate: a vector ``x`` gets
``sqrt(m - x.x)``, where ``m`` is the largest squared length, and a query gets 0.  Then
``|q - x|**2 = q.q + m - 2 q.x``, so the nearest vectors have the highest products.

There are at most 4,096 annuli, so pivots and bounds have a fixed size.  Annuli are
stored in blocks of at most some thousand vectors, however many lie in one; a block
meets the queries that ask for it as one matrix product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.session import checkpointed
from corpusmill.shipping import ship_package

SCALE = 1024
BLOCK_ROWS = 4096
MAX_ANNULI = 4096
SAMPLE_ROWS = 2048
QUERY_ROWS = 256
FIRST_ANNULI = 4
GROWTH = 16

KEYED_SCHEMA = "vec_id long, pivot int, distance double, packed binary"
BLOCK_SCHEMA = "annulus int, chunk int, ids binary, vectors binary"
ASKED_SCHEMA = "annulus int, query_keys binary, query_ids binary, floors binary, queries binary"
HIT_SCHEMA = "query_key long, query_id long, vec_id long, score long"


@dataclass(frozen=True)
class Annuli:
    """Everything about the index that fits on one machine at any size of the corpus."""

    pivots: np.ndarray  # one row per pivot
    longest: float  # largest squared length of a vector
    kind: str  # numpy type that holds the components
    low: np.ndarray  # distances in each annulus, by number; empty ones from inf to -inf
    high: np.ndarray
    chunks: np.ndarray  # blocks of each annulus


@dataclass(frozen=True)
class VectorIndex:
    annuli: Annuli
    blocks: DataFrame


def whole_vectors(df: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``: each component times ``scale``, rounded down.

    Rows without an id, and vectors that are null or hold null or non-finite components,
    are left out.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    rows = df.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    return rows.select(F.col("vec_id").cast("long"), scaled.alias("vector"))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """One row per list, filled up with zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _products(a: np.ndarray, b: np.ndarray, largest: float) -> np.ndarray:
    """Exact products of whole-number rows, none above ``largest``; float64 holds them up to 2**53."""
    kind = np.float64 if largest < 2**53 else np.int64
    return a.astype(kind) @ b.astype(kind).T


def spread_out(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows of ``sample``, each as far as possible from those before it."""
    rows = sample.astype(np.float64)
    chosen = [0]
    nearest = ((rows - rows[0]) ** 2).sum(axis=1)
    while len(chosen) < min(n, len(rows)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((rows - rows[chosen[-1]]) ** 2).sum(axis=1))
    return rows[chosen]


def nearest_pivot(vectors: np.ndarray, pivots: np.ndarray, longest: float) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest pivot of each vector, and the distance to it."""
    x = vectors.astype(np.float64)
    lift = [np.sqrt(np.maximum(longest - (v**2).sum(axis=1), 0)) for v in (x, pivots)]
    squares = 2 * longest - 2 * (x @ pivots.T + np.outer(*lift))
    pivot = squares.argmin(axis=1)
    return pivot, np.sqrt(np.maximum(squares[np.arange(len(x)), pivot], 0))


def best_possible(queries: np.ndarray, annuli: Annuli) -> np.ndarray:
    """Upper bound of the product of each query with any vector of each annulus; -inf for empty ones."""
    q = queries.astype(np.float64)
    base = (q**2).sum(axis=1)[:, None] + annuli.longest
    away = np.sqrt(np.maximum(base - 2 * q @ annuli.pivots.T, 0))
    away = np.repeat(away, len(annuli.low) // len(annuli.pivots), axis=1)
    gap = np.maximum(np.maximum(away - annuli.high, annuli.low - away), 0)
    # Distances are rounded; a millionth of their square is far more than the error.
    bound = np.where(annuli.chunks > 0, (base - gap**2) / 2, -np.inf)
    return bound + 1e-6 * base + 1


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS, sample_rows: int = SAMPLE_ROWS) -> VectorIndex | None:
    """Index ``vectors`` (``vec_id``, ``vector`` of whole numbers); None if there are none.

    Pivots are picked from ``sample_rows`` vectors; every vector is indexed.  Shorter
    vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    widest = F.array_max(F.transform("vector", lambda x: F.abs(x.cast("double"))))
    facts = vectors.agg(
        F.count(F.lit(1)).alias("n"), F.max(square).alias("longest"), F.max(widest).alias("widest"), F.max(F.size("vector")).alias("width")
    ).first()
    if not facts["n"]:
        return None
    longest, width = facts["longest"], max(facts["width"], 1)
    kind = next(k for k in ("int16", "int32", "int64") if (facts["widest"] or 0) <= np.iinfo(k).max)
    wanted = min(MAX_ANNULI, math.ceil(facts["n"] / block_rows))
    picked = vectors.orderBy(F.xxhash64("vec_id", "vector")).limit(sample_rows).select("vector").toArrow()
    pivots = spread_out(_matrix(picked["vector"].combine_chunks(), width), math.ceil(math.sqrt(wanted)))
    rings = math.ceil(wanted / len(pivots))

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], width)
            pivot, distance = nearest_pivot(rows, pivots, longest)
            packed = pa.array([r.tobytes() for r in rows.astype(kind)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(pivot, pa.int32()), pa.array(distance), packed], ["vec_id", "pivot", "distance", "packed"])

    keyed = checkpointed(vectors.mapInArrow(key, KEYED_SCHEMA), "keyed-vectors")
    ring = F.lit(0)
    if rings > 1:
        cuts = [[math.inf]] * len(pivots)
        for row in keyed.groupBy("pivot").agg(F.percentile_approx("distance", [i / rings for i in range(1, rings)]).alias("cuts")).collect():
            cuts[row["pivot"]] = row["cuts"]
        ring = F.size(F.filter(F.element_at(F.lit(cuts), F.col("pivot") + 1), lambda c: c < F.col("distance")))
    placed = keyed.withColumn("annulus", F.col("pivot") * rings + ring)
    low, high = np.full(len(pivots) * rings, np.inf), np.full(len(pivots) * rings, -np.inf)
    chunks = np.zeros(len(low), np.int64)
    for row in placed.groupBy("annulus").agg(F.min("distance"), F.max("distance"), F.count(F.lit(1))).collect():
        low[row[0]], high[row[0]], chunks[row[0]] = row[1], row[2], math.ceil(row[3] / block_rows)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by block; a block is stored when it ends or is full.
        held, at = [], None

        def block() -> pa.RecordBatch:
            ids = np.array([i for i, _ in held], np.int64).tobytes()
            return pa.RecordBatch.from_pylist([{"annulus": at[0], "chunk": at[1], "ids": ids, "vectors": b"".join(v for _, v in held)}], blocks_schema)

        for batch in batches:
            for annulus, chunk, vec_id, packed in zip(*(batch[c].to_pylist() for c in ("annulus", "chunk", "vec_id", "packed"))):
                if held and (at != (annulus, chunk) or len(held) == 2 * block_rows):
                    yield block()
                    held = []
                at = (annulus, chunk)
                held.append((vec_id, packed))
        if held:
            yield block()

    blocks_schema = pa.schema([("annulus", pa.int32()), ("chunk", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])
    chunk = F.pmod(F.xxhash64("vec_id", "packed"), F.element_at(F.lit(chunks.tolist()), F.col("annulus") + 1)).cast("int")
    dealt = placed.select("annulus", chunk.alias("chunk"), "vec_id", "packed").repartition("annulus", "chunk")
    blocks = checkpointed(dealt.sortWithinPartitions("annulus", "chunk", "vec_id").mapInArrow(pack, BLOCK_SCHEMA), "vector-blocks")
    return VectorIndex(Annuli(pivots, longest, kind, low, high, chunks), blocks)


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int, floor: float) -> np.ndarray:
    """Places of the ``k`` highest scores from ``floor`` on; ties go to the smaller id."""
    if len(scores) > k:
        floor = max(floor, np.partition(scores, len(scores) - k)[len(scores) - k])
    places = np.flatnonzero(scores >= floor)
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _ask(queries: DataFrame, annuli: Annuli, seen: int, reach: int) -> DataFrame:
    """Blocks of queries for each annulus that they visit: of each query's sorted annuli, those from ``seen`` to ``reach``."""
    width = annuli.pivots.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch["vector"], width)
            floors = batch["floor"].cast(pa.float64()).fill_null(-math.inf).to_numpy(zero_copy_only=False)
            keys, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("query_key", "query_id"))
            bounds = best_possible(rows, annuli)
            order = np.argsort(-bounds, axis=1, kind="stable")[:, seen:reach]
            open_ = np.take_along_axis(bounds, order, axis=1) >= np.maximum(floors, np.finfo(float).min)[:, None]
            query, place = np.nonzero(open_)
            annulus = order[query, place]
            by = np.argsort(annulus, kind="stable")
            for same in np.split(by, 1 + np.flatnonzero(np.diff(annulus[by]))):
                for cut in range(0, len(same), QUERY_ROWS):
                    q = query[same[cut : cut + QUERY_ROWS]]
                    columns = [[int(annulus[same[0]])], *([a[q].tobytes()] for a in (keys, ids, floors, rows))]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), *[pa.binary()] * 4))], ["annulus", "query_keys", "query_ids", "floors", "queries"])

    return queries.mapInArrow(run, ASKED_SCHEMA)


def _score(met: DataFrame, annuli: Annuli, k: int, largest: float) -> DataFrame:
    """The ``k`` best vectors of a block for each query that meets it."""
    width, kind = annuli.pivots.shape[1], annuli.kind

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                held = {c: batch[c][row].as_buffer() for c in batch.schema.names}
                ids = np.frombuffer(held["ids"], np.int64)
                vectors = np.frombuffer(held["vectors"], kind).reshape(-1, width)
                keys, query_ids = (np.frombuffer(held[c], np.int64) for c in ("query_keys", "query_ids"))
                floors = np.frombuffer(held["floors"], np.float64)
                products = _products(np.frombuffer(held["queries"], np.int64).reshape(-1, width), vectors, largest)
                found = []
                for q, scores in enumerate(products):
                    others = np.flatnonzero(ids != query_ids[q])
                    best = others[best_rows(scores[others], ids[others], k, floors[q])]
                    found.append((np.full(len(best), keys[q]), np.full(len(best), query_ids[q]), ids[best], scores[best].astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_key", "query_id", "vec_id", "score"])

    return met.mapInArrow(run, HIT_SCHEMA)


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def search(index: VectorIndex | None, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query: ``query_id, rank, vec_id, score``.

    ``queries`` has ``vec_id`` and ``vector`` of whole numbers.  Vectors with the query's
    own id do not count; ties go to the smaller id.  A query repeated exactly is answered
    once, and one id with several vectors once for each.  An indexed row that repeats
    counts each time.  No vectors or no queries give no rows.  Raises an error if products
    could exceed 64 bits.
    """
    spark = queries.sparkSession
    none = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if index is None:
        return none
    annuli, width = index.annuli, index.annuli.pivots.shape[1]
    # Components beyond the indexed width meet only zeros.
    cut = queries.select(F.xxhash64("vec_id", "vector").alias("query_key"), F.col("vec_id").alias("query_id"), F.slice("vector", 1, width).alias("vector"))
    asked = checkpointed(cut.dropDuplicates(["query_key"]), "queries")
    square = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    longest = asked.agg(F.max(square)).first()[0]
    if longest is None:
        return none
    largest = math.sqrt(longest * annuli.longest)
    if largest >= 2**62:
        raise ValueError("inner products of these vectors do not fit in 64 bits")
    best, seen, reach = None, 0, FIRST_ANNULI
    blocks_of = F.element_at(F.lit(annuli.chunks.tolist()), F.col("annulus") + 1)
    while seen < len(annuli.low):
        floors = asked.withColumn("floor", F.lit(None).cast("long"))
        if best is not None:
            kth = best.filter(F.col("rank") == k).select("query_key", F.col("score").alias("floor"))
            floors = asked.join(kth, "query_key", "left")
        visits = _ask(floors, annuli, seen, reach)
        spread = visits.withColumn("chunk", F.explode(F.sequence(F.lit(0), blocks_of.cast("int") - 1)))
        hits = _score(index.blocks.join(spread, ["annulus", "chunk"]).drop("annulus", "chunk"), annuli, k, largest)
        if best is not None:
            hits = hits.union(best.drop("rank"))
        best = checkpointed(_best(hits, k), "best-vectors")
        seen, reach = reach, reach * GROWTH
    return best.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def top_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = SCALE) -> DataFrame:
    """Search ``vectors`` for each of ``queries`` (both ``vec_id``, ``embedding``); see :func:`search`.

    Components are compared as whole numbers, ``scale`` times their value rounded down, so
    that scores are exact.  Null vectors, vectors that hold null or non-finite components and
    rows without an id take no part.  Other columns are ignored.
    """
    return search(build_index(whole_vectors(vectors, scale)), whole_vectors(queries, scale), k)
