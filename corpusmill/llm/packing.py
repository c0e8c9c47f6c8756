"""Packing tokenised documents into training sequences of nearly equal length.

A task collects documents until they fill a batch of sequences, then shares their
pieces out by multiway number partitioning after Karmarkar and Karp: every piece
starts as a partition of its own, and the two partitions with the largest spread
are merged again and again, fullest part to emptiest part, so that their
imbalances cancel.  Whatever still stands above the capacity is cut off and moved
to sequences with room.  The number of sequences starts at the number of full ones
and rises whenever their capacity is exceeded.

Documents are packed where they were read: nothing is shuffled, and a task holds
one batch at a time.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.encoding import piece_encoder
from corpusmill.shipping import ship_package

CAPACITY = 2048
BATCH_SEQUENCES = 128
END_ID = 1
#: Rows to encode at once: few, since a worker keeps the memory that it once took.
ENCODED_ROWS = 512

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"
)


def balance(sizes: np.ndarray, parts: int) -> np.ndarray:
    """Part of each size, so that the parts' sums are nearly equal (largest differencing method)."""
    # A heap entry is (negative spread, tie-break, sums above the smallest, members per part).
    heap = []
    for k, size in enumerate(sizes.tolist()):
        sums = np.zeros(parts, np.int64)
        sums[-1] = size
        heap.append((-size, k, sums, {parts - 1: (k,)}))
    heapq.heapify(heap)
    ties = len(sizes)
    while len(heap) > 1:
        _, _, a, members_a = heapq.heappop(heap)
        _, _, b, members_b = heapq.heappop(heap)
        sums = a + b[::-1]
        order = np.argsort(sums, kind="stable")
        place = np.empty(parts, np.int64)
        place[order] = np.arange(parts)
        members: dict[int, tuple] = {int(place[p]): m for p, m in members_a.items()}
        for p, m in members_b.items():
            at = int(place[parts - 1 - p])
            members[at] = (members[at], m) if at in members else m
        sums = sums[order] - sums[order[0]]
        ties += 1
        heapq.heappush(heap, (-int(sums[-1]), ties, sums, members))
    part_of = np.zeros(len(sizes), np.int64)
    for part, tree in heap[0][3].items() if heap else ():
        stack = [tree]
        while stack:
            node = stack.pop()
            if isinstance(node, tuple):
                stack.extend(node)
            else:
                part_of[node] = part
    return part_of


def pack(lengths: np.ndarray, capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces as (document, start, length, sequence, offset); every token lies in exactly one piece."""
    full = lengths // capacity
    pieces = [(d, s * capacity, capacity, n, 0) for n, (d, s) in enumerate((d, s) for d in np.flatnonzero(full) for s in range(full[d]))]
    first = len(pieces)
    rest = lengths - full * capacity
    docs = np.flatnonzero(rest)
    if not len(docs):
        return pieces
    total = int(rest[docs].sum())
    parts = max(1, total // capacity)
    while total > parts * capacity:
        parts += 1
    part_of = balance(rest[docs], parts)
    filled, over = np.zeros(parts, np.int64), []
    for d, p in zip(docs.tolist(), part_of.tolist()):
        fits = min(int(rest[d]), capacity - int(filled[p]))
        if fits:
            pieces.append((d, int(full[d]) * capacity, fits, first + p, int(filled[p])))
            filled[p] += fits
        if fits < rest[d]:
            over.append((d, int(full[d]) * capacity + fits, int(rest[d]) - fits))
    room = iter(np.argsort(filled, kind="stable").tolist())
    p = next(room)
    for d, start, left in over:
        while left:
            while filled[p] == capacity:
                p = next(room)
            fits = min(left, capacity - int(filled[p]))
            pieces.append((d, start, fits, first + p, int(filled[p])))
            filled[p] += fits
            start, left = start + fits, left - fits
    return pieces


def _rows(doc_ids: list, ids: np.ndarray, lengths: np.ndarray, capacity: int, first: int, with_ids: bool):
    """One record batch of packed pieces, and the number of sequences in it."""
    pieces = pack(lengths, capacity)
    starts = np.cumsum(lengths) - lengths
    table = np.array(pieces, np.int64).reshape(-1, 5)
    begin = starts[table[:, 0]] + table[:, 1]
    parts = [ids[b : b + n] for b, n in zip(begin.tolist(), table[:, 2].tolist())]
    columns = {
        "doc_id": pa.array([doc_ids[d] for d in table[:, 0]], pa.int64()),
        "start": table[:, 1],
        "length": table[:, 2],
        "ids_crc32": pa.array([zlib.crc32(p.astype("<u4").tobytes()) for p in parts], pa.int64()),
        "doc_tokens": lengths[table[:, 0]],
        "sequence_id": first + table[:, 3],
        "offset": table[:, 4],
        "ids": pa.array([p.astype(np.int32) if with_ids else None for p in parts], pa.list_(pa.int32())),
    }
    return pa.RecordBatch.from_pydict(columns), int(table[:, 3].max()) + 1


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    batch_sequences: int = BATCH_SEQUENCES,
    end_id: int = END_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id``, ``text``) and pack them into sequences of at most ``capacity`` ids.

    One row per piece: the document, where the piece starts in it, its length, the
    CRC-32 of its ids, the document's length, the sequence, the place in the sequence
    and, if ``with_ids``, the ids themselves.  ``end_id`` closes every document.  Null and empty texts give the closing id
    alone.  Rows that repeat a ``doc_id`` are packed as documents of their own.  Other
    columns are ignored; no documents give no rows.
    """
    ship_package(docs.sparkSession)
    budget = capacity * batch_sequences

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_path)
        sequence = TaskContext.get().partitionId() << 36
        doc_ids, flat, sizes, held = [], [], [], 0
        for batch in batches:
            for at in range(0, len(batch), ENCODED_ROWS):
                part = batch.slice(at, ENCODED_ROWS)
                ids, lengths = encoder.encode(part["text"])
                closed = np.insert(ids, np.cumsum(lengths), end_id)
                cut = 0
                for doc_id, n in zip(part["doc_id"].to_pylist(), (lengths + 1).tolist()):
                    doc_ids.append(doc_id)
                    flat.append(closed[cut : cut + n])
                    sizes.append(n)
                    cut, held = cut + n, held + n
                    if held >= budget:
                        rows, used = _rows(doc_ids, np.concatenate(flat), np.array(sizes), capacity, sequence, with_ids)
                        yield rows
                        sequence += used
                        doc_ids, flat, sizes, held = [], [], [], 0
        if doc_ids:
            yield _rows(doc_ids, np.concatenate(flat), np.array(sizes), capacity, sequence, with_ids)[0]

    packed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
    return packed if with_ids else packed.drop("ids")
