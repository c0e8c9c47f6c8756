"""Token ids in compact binary files, coded with a range asymmetric numeral system.

A stored table has one row per *segment* of a few million ids.  A segment holds

* the frequency table that all its blocks share, scaled to 2**SCALE_BITS,
* independent blocks of ids, each coded by ``LANES`` interleaved coders that write
  to one stream of 32-bit words,
* a checkpoint for each block: where its words start, and the CRC-32 of its ids,
* the ids and lengths of its documents.

Any block can be decoded on its own, and segments are decoded in parallel.  The
rows are written with Spark's Parquet writer, so files appear only when their task
has succeeded and live wherever Spark can write.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corpusmill.llm.encoding import ENCODED_ROWS, piece_encoder
from corpusmill.shipping import ship_package

SCALE_BITS = 20
LANES = 64
BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 22
LOW = np.uint64(1 << 31)

SEGMENT = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_lengths", pa.list_(pa.int64())),
        ("symbols", pa.binary()),
        ("frequencies", pa.binary()),
        ("states", pa.binary()),
        ("words", pa.binary()),
        ("checkpoints", pa.list_(pa.int64())),
        ("checksums", pa.list_(pa.int64())),
    ]
)
SEGMENT_DDL = (
    "part int, segment int, n_ids long, doc_ids array<long>, doc_lengths array<long>, symbols binary, "
    "frequencies binary, states binary, words binary, checkpoints array<long>, checksums array<long>"
)


def scaled_frequencies(counts: np.ndarray, bits: int = SCALE_BITS) -> np.ndarray:
    """Positive integers in proportion to ``counts`` (all positive) that add up to 2**bits."""
    total = 1 << bits
    scaled = np.maximum(1, counts * total // counts.sum())
    while (gap := total - int(scaled.sum())) != 0:
        if gap > 0:
            scaled[np.argmax(scaled)] += gap
        else:  # rare symbols were raised to 1: take it back from the most frequent ones
            top = np.argsort(-scaled, kind="stable")[: min(len(scaled), -gap)]
            scaled[top[scaled[top] > 1]] -= 1
    return scaled


def encode_segment(ids: np.ndarray) -> dict:
    """Code ``ids``; see the module's description for the parts."""
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    place = np.zeros(len(counts), np.int32)
    place[symbols] = np.arange(len(symbols))
    freq = scaled_frequencies(counts[symbols])
    below = np.cumsum(freq) - freq
    blocks = -(-len(ids) // BLOCK_IDS)
    steps = -(-min(len(ids), BLOCK_IDS) // LANES)
    # The last block is filled up with the first symbol; n_ids tells where to stop.
    grid = np.zeros(blocks * steps * LANES, np.int32)
    grid[: len(ids)] = place[ids]
    grid = grid.reshape(blocks, steps, LANES)
    f, c = freq.astype(np.uint64), below.astype(np.uint64)
    limit = f << np.uint64(31 - SCALE_BITS + 32)
    state = np.full((blocks, LANES), LOW, np.uint64)
    words = np.zeros((steps, blocks, LANES), np.uint32)
    wrote = np.zeros((steps, blocks, LANES), bool)
    shift, bits = np.uint64(32), np.uint64(SCALE_BITS)
    for t in range(steps - 1, -1, -1):
        s = grid[:, t]
        fs = f[s]
        full = state >= limit[s]
        words[t], wrote[t] = state.astype(np.uint32), full
        state = np.where(full, state >> shift, state)
        high = state // fs
        state = (high << bits) + (state - high * fs) + c[s]
    wrote, words = wrote.transpose(1, 0, 2), words.transpose(1, 0, 2)
    ends = np.cumsum(wrote.sum(axis=(1, 2)))
    return {
        "n_ids": len(ids),
        "symbols": symbols.astype("<u4").tobytes(),
        "frequencies": freq.astype("<u4").tobytes(),
        "states": state.astype("<u8").tobytes(),
        "words": words[wrote].astype("<u4").tobytes(),
        "checkpoints": [0, *ends[:-1].tolist()],
        "checksums": [zlib.crc32(ids[b * BLOCK_IDS : (b + 1) * BLOCK_IDS].astype("<u4").tobytes()) for b in range(blocks)],
    }


def decode_blocks(segment: dict, blocks: list[int] | None = None) -> np.ndarray:
    """The ids of the given blocks of a segment (all by default); raises ValueError if a checksum differs."""
    freq = np.frombuffer(segment["frequencies"], "<u4").astype(np.uint64)
    symbols = np.frombuffer(segment["symbols"], "<u4")
    words = np.append(np.frombuffer(segment["words"], "<u4"), np.uint32(0)).astype(np.uint64)
    n_ids, every = segment["n_ids"], len(segment["checkpoints"])
    chosen = list(range(every)) if blocks is None else blocks
    steps = -(-min(n_ids, BLOCK_IDS) // LANES)
    below = np.cumsum(freq) - freq
    slot = np.repeat(np.arange(len(freq)), freq.astype(np.int64))
    state = np.frombuffer(segment["states"], "<u8").reshape(every, LANES)[chosen]
    at = np.asarray(segment["checkpoints"], np.int64)[chosen]
    out = np.empty((len(chosen), steps, LANES), np.int64)
    mask, bits, shift = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), np.uint64(32)
    for t in range(steps):
        low = state & mask
        s = slot[low.astype(np.int64)]
        out[:, t] = s
        state = freq[s] * (state >> bits) + low - below[s]
        empty = state < LOW
        rank = np.cumsum(empty, axis=1)
        read = words[np.where(empty, at[:, None] + rank - 1, len(words) - 1)]
        state = np.where(empty, (state << shift) | read, state)
        at = at + rank[:, -1]
    decoded = []
    for k, b in enumerate(chosen):
        ids = symbols[out[k].reshape(-1)[: min(BLOCK_IDS, n_ids - b * BLOCK_IDS)]]
        if zlib.crc32(ids.tobytes()) != segment["checksums"][b]:
            raise ValueError(f"block {b} of a token segment is damaged")
        decoded.append(ids)
    return np.concatenate(decoded) if decoded else np.zeros(0, np.uint32)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 0, segment_ids: int = SEGMENT_IDS
) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and store their ids under ``path`` in ascending ``doc_id`` order.

    ``end_id`` closes every document; null and empty texts give that id alone.  Null
    ids come first, rows that repeat a ``doc_id`` follow one another by text.  Other
    columns are ignored.  A task holds one segment at a time.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        part, number = TaskContext.get().partitionId(), 0
        doc_ids, lengths, flat, held = [], [], [], 0

        def segment() -> pa.RecordBatch:
            coded = encode_segment(np.concatenate(flat))
            row = {"part": part, "segment": number, "doc_ids": np.concatenate(doc_ids), "doc_lengths": np.concatenate(lengths), **coded}
            return pa.RecordBatch.from_pylist([row], SEGMENT)

        for batch in batches:
            for at in range(0, len(batch), ENCODED_ROWS):
                rows = batch.slice(at, ENCODED_ROWS)
                ids, n = encoder.encode(rows["text"])
                flat.append(np.insert(ids, np.cumsum(n), end_id))
                doc_ids.append(np.array(rows["doc_id"].to_pylist(), object))
                lengths.append(n + 1)
                held += len(flat[-1])
                if held >= segment_ids:
                    yield segment()
                    number += 1
                    doc_ids, lengths, flat, held = [], [], [], 0
        if held:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(run, SEGMENT_DDL).write.option(
        "compression", "none"
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of the files under ``path``: ``doc_id``, ``start`` (ids of all earlier documents), ``n_tokens``,
    ``ids_crc32`` and, if ``with_ids``, their ``ids``."""
    ship_package(spark)
    stored = spark.read.schema(SEGMENT_DDL).parquet(path)
    totals = stored.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = totals.select("part", earlier.alias("part_start"))
    within = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.select("part", "segment", "n_ids")
        .withColumn("inner", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
        .join(parts, "part")
        .select("part", "segment", (F.col("part_start") + F.col("inner")).alias("first"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = batch.slice(k, 1).to_pylist()[0]
                ids = decode_blocks(row)
                lengths = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(lengths)
                parts = np.split(ids, ends[:-1])
                columns = {
                    "part": np.full(len(lengths), row["part"], np.int32),
                    "segment": np.full(len(lengths), row["segment"], np.int32),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "before": ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64()),
                    "ids": pa.array([p.astype(np.int32) if with_ids else None for p in parts], pa.list_(pa.int32())),
                }
                yield pa.RecordBatch.from_pydict(columns)

    decoded = stored.mapInArrow(
        run, "part int, segment int, doc_id long, before long, n_tokens long, ids_crc32 long, ids array<int>"
    )
    out = decoded.join(starts, ["part", "segment"]).select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )
    return out if with_ids else out.drop("ids")
