"""Removal of passages that an earlier document already holds, wherever they start.

Every ``length``-byte string of the corpus is a suffix cut to that length.  Suffixes that
start next to each other overlap, so they travel in runs: a run is one string, of which
each suffix shares all but one byte with its predecessor.  Runs are cut where the
*anchor* changes, a k-gram inside the suffix that depends on the suffix alone.  Equal
suffixes have equal anchors, so runs are dealt by anchor, and all suffixes that may be
equal meet in one task.  There their hashes are sorted, and a suffix that also occurs in
an earlier document marks its bytes for removal.

An anchor is more than half as long as a suffix, so that few are shared by chance, however
large the corpus.  Taking the k-gram with the least hash would then change anchors often.
Instead, the least hash of a short *seed* gives a place, and the anchor starts at that place
modulo the number of places an anchor can have, which stays put for longer.

Most anchors occur in a single document, and their runs need not travel.  A first pass
sends anchor hashes alone and sets the bits of those that two documents share, in a
table that grows with the corpus up to a limit.  A bit may be set for other anchors too,
which costs some transfer but changes no result.  Runs are gathered from many texts and
sent in compressed blocks; texts are joined only once, compressed, with the marks.

An anchor that very many documents hold would fill the task it is dealt to.  The first pass
lists such anchors, and their runs are spread by document instead.  Each task then
marks what an earlier document of its own share holds, and the least document of every
suffix hash goes on to a comparison across all tasks.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.hashing import hash_spans, text_slices
from corpusmill.session import checkpointed
from corpusmill.shipping import ship_package

LENGTH = 50
ANCHOR = 28
SEED = 5
SLICE_BYTES = 1 << 20
PART_BYTES = 8 << 20
MIN_PARTS = 64
#: Bits of an anchor's hash that the first pass sends.
ANCHOR_BITS = 40
#: The table of shared anchors has one bit for 32 bytes of text, within these powers of two.
FILTER_BITS = (27, 30)
# Runs of an anchor that so many documents hold are spread over at least so many parts.
FREQUENT_DOCS = 10_000
SPREAD_PARTS = 64
HELD_ANCHORS = 1 << 20
#: Anchors and bytes of runs that a task gathers before it sends them: the more, the fewer and larger the blocks.
SENT_ANCHORS = 2 << 20
SENT_BYTES = 24 << 20
#: Suffixes that are compared at once.
COMPARED = 1 << 20
#: Texts that are cut at once.
CUT_TEXTS = 1000
POSITION_BITS = np.uint64(25)
# Positions count from the start of a stretch, so that they fit their bits however long a text is.
STRETCH_BYTES = 1 << 20


def suffix_runs(data: np.ndarray, offsets: np.ndarray, length: int = LENGTH, anchor: int = ANCHOR):
    """(anchor hash, first suffix, number of suffixes) of each run of suffixes in ``data``."""
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for begin in range(0, len(data) - length + 1, STRETCH_BYTES):
        stretch = data[begin : begin + STRETCH_BYTES + length - 1]
        ends = offsets[(offsets > begin) & (offsets < begin + len(stretch))] - begin
        anchors, first, count = _stretch_runs(stretch, ends, length, min(anchor, length))
        found.append((anchors, first + begin, count))
    return tuple(np.concatenate(x) for x in zip(*found))


def _stretch_runs(data: np.ndarray, ends: np.ndarray, length: int, anchor: int):
    """The runs of a stretch of less than 2**POSITION_BITS bytes, in which documents end at ``ends``."""
    n, seed = len(data) - length + 1, min(SEED, anchor)
    at = np.arange(len(data) - seed + 1)
    # Hash and position in one number: the least one is the leftmost of the least hashes.
    least = (hash_spans(data, at, at + seed) >> POSITION_BITS << POSITION_BITS) | at.astype(np.uint64)
    width, reach = length - seed + 1, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[: len(least) - step], least[step:])
        reach += step
    place = (least & np.uint64((1 << int(POSITION_BITS)) - 1)).astype(np.int64)
    place = at[:n] + (place - at[:n]).astype(np.uint32) % np.uint32(length - anchor + 1)
    inside = np.ones(n, bool)
    for end in ends:
        inside[max(0, end - length + 1) : end] = False
    new = np.r_[True, (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])]
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, n])
    keep = inside[first]
    first, count = first[keep], count[keep]
    return hash_spans(data, place[first], place[first] + anchor), first, count


def _planes(values: np.ndarray, width: int) -> bytes:
    """The lowest ``width`` bytes of whole numbers, all first bytes first: this compresses well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _from_planes(raw: bytes, n: int, width: int, offset: int = 0) -> np.ndarray:
    values = np.zeros((n, 8), np.uint8)
    values[:, :width] = np.frombuffer(raw, np.uint8, n * width, offset).reshape(width, n).T
    return values.view("<i8").ravel()


def _gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of all elements of the ranges, one after another."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def _repeated(ordered: np.ndarray, times: int) -> np.ndarray:
    """Values that occur at least ``times`` times."""
    return ordered[times - 1 :][ordered[times - 1 :] == ordered[: max(0, len(ordered) - times + 1)]]


def shared_anchors(docs: DataFrame, parts: int, length: int, frequent: int) -> tuple[np.ndarray, np.ndarray]:
    """A table of bits, by the first bits of their hashes, of anchors that several documents hold.

    With it come the first ``ANCHOR_BITS`` bits of the hashes of anchors that ``frequent`` documents hold, in order.
    """
    bits = min(max((parts * PART_BYTES >> 5).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    # Each section of the table is made by one task, from the anchors whose hashes start with its number.
    section_bits = parts.bit_length() - 1
    shift, section_size = np.uint64(ANCHOR_BITS - section_bits), 1 << bits - section_bits

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def blocks() -> pa.RecordBatch:
            """The anchors held, in order, as distances, cut into sections; sections without any are left out."""
            anchors = np.sort(np.concatenate(held))
            bounds = np.searchsorted(anchors, np.arange((1 << section_bits) + 1, dtype=np.uint64) << shift)
            some = np.flatnonzero(np.diff(bounds))
            steps = np.diff(anchors, prepend=np.uint64(0))
            steps[bounds[some]] = anchors[bounds[some]]
            cut = [pa.compress(_planes(steps[bounds[k] : bounds[k + 1]], 5), codec="zstd", asbytes=True) for k in some]
            sizes = np.diff(bounds)[some].astype(np.int32)
            return pa.RecordBatch.from_pydict({"section": some.astype(np.int32), "size": sizes, "block": pa.array(cut, pa.binary())})

        for batch in batches:
            for _, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                anchors, first, _ = suffix_runs(data, offsets, length)
                doc = np.searchsorted(offsets, first, side="right").astype(np.uint64)
                # Once per document: the document is mixed in to find repeats.
                salt = doc * np.uint64(0x9E3779B97F4A7C15)
                held.append(anchors[np.unique(anchors ^ salt, return_index=True)[1]] >> np.uint64(64 - ANCHOR_BITS))
                size += len(held[-1])
                if size > SENT_ANCHORS:
                    yield blocks()
                    held, size = [], 0
        if size:
            yield blocks()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, section = [], 0, None

        def gather() -> np.ndarray:
            """All anchors of the section in order, none more than ``frequent`` times."""
            found = np.sort(np.concatenate(held))
            return found[np.r_[np.ones(min(frequent, len(found)), bool), found[frequent:] != found[:-frequent]]]

        def table() -> pa.RecordBatch:
            found, marked = gather(), np.zeros(section_size, bool)
            marked[(_repeated(found, 2) >> np.uint64(ANCHOR_BITS - bits)).astype(np.int64) - section * section_size] = True
            often = np.unique(_repeated(found, frequent)).tobytes()
            return pa.RecordBatch.from_pydict(
                {"section": pa.array([section], pa.int32()), "bits": [np.packbits(marked, bitorder="little").tobytes()], "often": [often]}
            )

        for batch in batches:
            for number, n, block in zip(batch["section"].to_pylist(), batch["size"].to_pylist(), batch["block"]):
                if held and number != section:
                    yield table()
                    held, size = [], 0
                section = number
                steps = _from_planes(pa.decompress(block.as_buffer(), 5 * n, codec="zstd"), n, 5)
                held.append(np.cumsum(steps).astype(np.uint64))
                size += n
                if size > HELD_ANCHORS:
                    held, size = [gather()], 0
        if held:
            yield table()

    sent = docs.mapInArrow(send, "section int, size int, block binary").repartition("section").sortWithinPartitions("section")
    # The table's size is limited, whatever the corpus.
    found = sent.mapInArrow(mark, "section int, bits binary, often binary").collect()
    table = np.zeros((1 << section_bits, section_size >> 3), np.uint8)
    for row in found:
        table[row["section"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel(), np.sort(np.frombuffer(b"".join(r["often"] for r in found), np.uint64))


def _has_bit(table: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bits = anchors >> np.uint64(64 - (8 * len(table)).bit_length() + 1)
    return (table[(bits >> np.uint64(3)).astype(np.int64)] >> (bits & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _send_runs(docs: DataFrame, parts: int, length: int, tables: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Blocks of runs by part; parts from ``parts`` on have the runs of frequent anchors."""
    shared = docs.sparkSession.sparkContext.broadcast(tables)
    schema = pa.schema([("part", pa.int32()), ("runs", pa.int32()), ("size", pa.int64()), ("block", pa.binary())])

    def blocks(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        part, anchors, ids, starts, counts, text = (np.concatenate(x) for x in zip(*held))
        held.clear()
        # Runs of equal anchors stand together, where they compress best.
        order = np.lexsort((anchors, part))
        sizes = counts + length - 1
        begin = np.cumsum(sizes) - sizes
        bounds = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0, True])
        for a, b in zip(bounds, bounds[1:]):
            own = order[a:b]
            head = _planes(ids[own], 8), _planes(starts[own], 4), _planes(counts[own], 4)
            raw = b"".join((*head, text[_gather(begin[own], sizes[own])].tobytes()))
            block = pa.compress(raw, codec="zstd", asbytes=True)
            yield pa.RecordBatch.from_pylist([{"part": int(part[own[0]]), "runs": len(own), "size": len(raw), "block": block}], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, often = shared.value
        held, size = [], 0
        for batch in batches:
            ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for row, data, offsets in text_slices(batch["text"], SLICE_BYTES):
                anchors, first, count = suffix_runs(data, offsets, length)
                known = _has_bit(table, anchors)
                anchors, first, count = (x[known] for x in (anchors, first, count))
                if not len(anchors):
                    continue
                part = ((anchors >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                if len(often):
                    spread = parts + zlib.crc32(ids[row].tobytes()) % max(parts, SPREAD_PARTS)
                    part[np.isin(anchors >> np.uint64(64 - ANCHOR_BITS), often)] = spread
                doc = np.searchsorted(offsets, first, side="right") - 1
                text = data[_gather(first, count + length - 1)]
                held.append((part, anchors, ids[row + doc].astype(np.int64), first - offsets[doc], count, text))
                size += len(text)
                if size > SENT_BYTES:
                    yield from blocks(held)
                    held, size = [], 0
        if held:
            yield from blocks(held)

    return docs.mapInArrow(run, "part int, runs int, size long, block binary")


def _suffix_hashes(text: np.ndarray, sizes: np.ndarray, length: int) -> Iterator[np.ndarray]:
    """Hashes of all suffixes of the runs of these ``sizes`` that follow each other in ``text``."""
    ends = np.cumsum(sizes)
    cuts = [0, *(1 + np.flatnonzero(np.diff(ends // SLICE_BYTES))), len(ends)]
    for a, b in zip(cuts, cuts[1:]):
        begin = ends[a:b] - sizes[a:b] - (ends[a] - sizes[a])
        place = _gather(begin, sizes[a:b] - length + 1)
        yield hash_spans(text[ends[a] - sizes[a] : ends[b - 1]], place, place + length)


def _repeats(blocks: list[tuple[int, int, bytes]], length: int, spread: bool) -> Iterator[pa.RecordBatch]:
    """Byte ranges of documents whose suffixes also occur in an earlier document, from (runs, size, block) of one part.

    If other tasks may hold the same suffixes (``spread``), those of the earliest document here follow with their hashes.
    """
    heads, hashes = [], []
    for n, size, block in blocks:
        raw = pa.decompress(block, size, codec="zstd")
        heads.append([_from_planes(raw, n, width, n * at) for width, at in ((8, 0), (4, 8), (4, 12))])
        hashes.extend(_suffix_hashes(np.frombuffer(raw, np.uint8, offset=16 * n), heads[-1][2] + length - 1, length))
    ids, starts, counts = (np.concatenate(x) for x in zip(*heads))
    hashes = np.concatenate(hashes)
    ends = np.cumsum(counts)
    # Equal suffixes have equal hashes, so a range of hashes can be compared at a time.
    turns = min(256, 1 + len(hashes) // COMPARED)
    turn_of = ((np.arange(256) * turns) >> 8).astype(np.uint8)[(hashes >> np.uint64(56)).astype(np.uint8)]
    later, earliest = [], []
    for turn in range(turns):
        some = np.flatnonzero(turn_of == turn)
        if len(some):
            some = some[np.argsort(hashes[some])]
            key, doc = hashes[some], ids[np.searchsorted(ends, some, side="right")]
            new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            is_later = doc > np.repeat(np.minimum.reduceat(doc, new), np.diff(np.r_[new, len(key)]))
            later.append(some[is_later])
            if spread:
                earliest.append(some[~is_later])

    def ranges(found: np.ndarray, with_hashes: bool) -> pa.RecordBatch:
        """Suffixes as ranges of those that start next to each other in one run."""
        run = np.searchsorted(ends, found, side="right")
        first = np.flatnonzero(np.r_[True, (np.diff(found) != 1) | (np.diff(run) != 0)][: len(found)])
        bounds = np.r_[first, len(found)]
        own, n = run[first], np.diff(bounds)
        start = starts[own] + found[first] - (ends - counts)[own]
        suffixes = pa.nulls(len(first), pa.list_(pa.int64()))
        if with_hashes:
            suffixes = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes[found].view(np.int64)))
        return pa.RecordBatch.from_pydict({"doc_id": ids[own], "start": start, "end": start + n + length - 1, "suffixes": suffixes})

    yield ranges(np.sort(np.concatenate(later)), False)
    if spread:
        yield ranges(np.sort(np.concatenate(earliest)), True)


def repeated_ranges(docs: DataFrame, length: int = LENGTH, frequent: int = FREQUENT_DOCS) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` (bytes) of passages that a document with a smaller id holds; ranges may overlap."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(MIN_PARTS, -(-size // PART_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, part = [], None
        for batch in batches:
            for number, runs, size, block in zip(*(batch[c].to_pylist() for c in ("part", "runs", "size")), batch["block"]):
                if held and number != part:
                    yield from _repeats(held, length, part >= parts)
                    held = []
                part = number
                held.append((runs, size, block.as_py()))
        if held:
            yield from _repeats(held, length, part >= parts)

    tables = shared_anchors(docs, parts, length, frequent)
    sent = _send_runs(docs, parts, length, tables).repartition("part").sortWithinPartitions("part")
    found = checkpointed(sent.mapInArrow(run, "doc_id long, start long, end long, suffixes array<long>"), "passages")
    if not len(tables[1]):
        return found.drop("suffixes")
    spread = found.select("doc_id", "start", F.posexplode("suffixes").alias("place", "suffix"))
    start = F.col("start") + F.col("place")
    # Each task sent a suffix once for its earliest document, so few rows share one.
    least = F.min("doc_id").over(Window.partitionBy("suffix"))
    later = spread.select("doc_id", start.alias("start"), "suffix").withColumn("least", least).filter("doc_id > least")
    later = later.select("doc_id", "start", (F.col("start") + length).alias("end"))
    return found.filter("suffixes is null").drop("suffixes").union(later)


def remove_repeats(docs: DataFrame, length: int = LENGTH, frequent: int = FREQUENT_DOCS) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which starts in a document with a smaller id too.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed), ``kept`` (the bytes
    that stay; a cut may fall inside a character) and ``kept_sha256``.  Strings are judged on the
    input.  Null counts as empty; rows that repeat an id don't shorten each other, and lose what
    any of them loses at the same place; a row without an id stays whole.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_ranges(docs.filter("doc_id is not null"), length, frequent)
    marks = ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py().encode() for t in batch["text"]]
            packed = pa.array([pa.compress(t, codec="zstd", asbytes=True) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, texts), pa.int64()), packed], ["doc_id", "size", "packed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, CUT_TEXTS) for b in batches for at in range(0, b.num_rows, CUT_TEXTS)):
            out = []
            for doc_id, size, packed, ranges in zip(*(batch[c].to_pylist() for c in ("doc_id", "size", "packed")), batch["ranges"]):
                data = np.frombuffer(pa.decompress(packed, size, codec="zstd") if size else b"", np.uint8)
                steps = np.zeros(len(data) + 1, np.int64)
                if ranges.is_valid:
                    table = ranges.values
                    np.add.at(steps, np.minimum(table.field("start").to_numpy(), len(data)), 1)
                    np.add.at(steps, np.minimum(table.field("end").to_numpy(), len(data)), -1)
                gone = np.cumsum(steps)[:-1] > 0
                kept = data[~gone].tobytes()
                spans = int((gone & ~np.r_[False, gone[:-1]]).sum()) if len(gone) else 0
                out.append((doc_id, len(data), int(gone.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
            kinds = [pa.int64()] * 4 + [pa.binary(), pa.string()]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    texts = docs.mapInArrow(pack, "doc_id long, size long, packed binary")
    return texts.join(marks.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )
