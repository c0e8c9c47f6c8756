"""Drawing documents whose words resemble those of a target corpus.

Words are counted in buckets by the CRC-32 of their bytes, over all documents and over
the target.  A bucket that is more frequent in the target has a positive gain.  The mean
gain of a document's words, plus noise fixed by its id, ranks the documents; drawing the
highest ranks equals sampling without replacement in proportion to importance.

Words are hashed together: those of equal length form a matrix of bytes, and one step per
column brings the checksums of all of them up to date.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.hashing import spans, text_slices
from corpusmill.operators.order import with_position
from corpusmill.session import checkpointed
from corpusmill.shipping import ship_package

BUCKETS = 10_000
MIN_WORDS = 20
SHARE = 10  # per cent
SEED = 2024
ROWS_PER_RANGE = 20_000
#: Longer words are rare and can be very long; they are hashed one at a time.
LONGEST_COLUMNWISE = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc_of_rows(rows: np.ndarray) -> np.ndarray:
    """CRC-32 of each row of a matrix of bytes, one column at a time."""
    crc = np.full(len(rows), 0xFFFFFFFF, np.uint32)
    for column in rows.T:
        crc = _CRC[(crc ^ column) & 0xFF] ^ (crc >> 8)
    return ~crc


def word_buckets(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, buckets: int = BUCKETS) -> np.ndarray:
    """Bucket of each word of ``data``; equal words of one length are hashed once."""
    out = np.zeros(len(starts), np.int64)
    sizes = ends - starts
    order = np.argsort(sizes, kind="stable")
    for same in np.split(order, 1 + np.flatnonzero(np.diff(sizes[order]))):
        size = int(sizes[same[0]]) if len(same) else 0
        if size > LONGEST_COLUMNWISE:
            out[same] = [zlib.crc32(data[s : s + size]) % buckets for s in starts[same]]
        elif size:
            # Filled up to whole 8-byte numbers, rows compare as numbers.
            rows = np.zeros((len(same), -(-size // 8) * 8), np.uint8)
            rows[:, :size] = data[starts[same][:, None] + np.arange(size)]
            keys = rows.view(np.uint64)
            by = np.argsort(keys[:, 0]) if keys.shape[1] == 1 else np.lexsort(keys.T)
            new = np.r_[True, (keys[by[1:]] != keys[by[:-1]]).any(axis=1)]
            out[same[by]] = (crc_of_rows(rows[by[new], :size]).astype(np.int64) % buckets)[np.cumsum(new) - 1]
    return out


def _hashed(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, buckets of all words, number of words of each document) of slices of a batch."""
    for first, data, offsets in text_slices(batch["text"]):
        lower = _LOWER[data]
        starts, ends = spans(_IN_WORD[lower], offsets)
        yield first, word_buckets(lower, starts, ends), np.diff(np.searchsorted(starts, offsets))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many words of all ``docs`` (``text``) lie in each bucket."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in _hashed(batch):
                total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much more frequent each bucket is in the target."""
    s, t = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_features`` (words) and ``weight`` (their mean gain, rounded down; 0 without words)."""
    ship_package(docs.sparkSession)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, buckets, counts in _hashed(batch):
                sums = np.r_[0, np.cumsum(gains[buckets])]
                ends = np.cumsum(counts)
                weight = (sums[ends] - sums[ends - counts]) // np.maximum(counts, 1)
                columns = [batch["doc_id"].slice(first, len(counts)), pa.array(counts, pa.int64()), pa.array(weight, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_features long, weight long")


def draw_like_target(docs: DataFrame, target: DataFrame, share: int = SHARE, min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``share`` per cent of the documents of at least ``min_words`` words, those like ``target`` more often.

    Every row of ``docs`` (``doc_id``, ``text``) comes back as ``doc_id, n_features, weight,
    score, rank``; ``rank`` counts the drawn ones from 1 and is null for the others.  Ties go
    to the smaller id.  Null texts have no words, and a null id counts as an empty one.  Rows
    that repeat an id are ranked as documents of their own.  Without any target text all
    words are judged by how rare they are.  Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = checkpointed(weigh_documents(docs, gains).withColumn("score", F.col("weight") + noise), "scored-documents")
    eligible = F.col("n_features") >= min_words
    drawn = scored.filter(eligible).count() * share // 100
    order = ["_falling", "doc_id", "n_features", "weight"]
    placed = with_position(scored.filter(eligible).withColumn("_falling", -F.col("score")), order, "_place", rows_per_bucket=ROWS_PER_RANGE)
    rank = F.when(F.col("_place") < drawn, F.col("_place") + 1)
    return placed.withColumn("rank", rank).drop("_place", "_falling").unionByName(scored.filter(~eligible).withColumn("rank", F.lit(None).cast("long")))
