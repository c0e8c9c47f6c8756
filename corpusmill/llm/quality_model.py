"""Quality classifier: gradient-boosted trees over statistics of a document's text.

The statistics are computed on the executors.  Trees are fitted with histograms on a
bounded number of labelled documents, and are stored as flat arrays: all documents of
a batch walk down a tree together, one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.hashing import hash_spans, per_document, spans, text_slices, word_spans
from corpusmill.session import checkpointed
from corpusmill.shipping import ship_package

MAX_LABELLED = 50_000
#: Bytes of text to work on at once; the statistics take some 40 times as much memory.
SLICE_BYTES = 1 << 20
CLASSES = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t\r\v\f", "\n", ".,;:?'\"()-", "!", "#*$%&|<>")
STATISTICS = (
    "log_bytes", "capitals", "lower", "digits", "blanks", "newlines", "punctuation", "exclamation", "symbols", "other",
    "log_words", "word_length", "long_words", "distinct_words", "repeated_next", "duplicate_lines", "line_words",
)


def _class_of_byte() -> np.ndarray:
    table = np.full(256, len(CLASSES), np.int64)
    for k, chars in enumerate(CLASSES):
        table[list(chars.encode())] = k
    return table


def _distinct(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Number of distinct keys of each document."""
    doc = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    # Equal keys of different documents must differ, so the document is mixed into the hash.
    _, first = np.unique(keys ^ (doc * np.uint64(0xD6E8FEB86659FD93)), return_index=True)
    return np.bincount(doc[first].astype(np.int64), minlength=len(counts))


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of :data:`STATISTICS` per document; an empty text gives zeros."""
    n = len(offsets) - 1
    size = np.diff(offsets)
    kinds = len(CLASSES) + 1
    doc = np.repeat(np.arange(n), size)
    shares = np.bincount(doc * kinds + _class_of_byte()[data], minlength=n * kinds).reshape(n, kinds)
    starts, ends = word_spans(data, offsets)
    words = np.diff(np.searchsorted(starts, offsets))
    hashes = hash_spans(data, starts, ends)
    same_doc = np.repeat(np.arange(n), words)
    repeats = np.r_[False, (hashes[1:] == hashes[:-1]) & (same_doc[1:] == same_doc[:-1])][: len(hashes)]
    line_starts, line_ends = spans(data != 10, offsets)
    lines = np.diff(np.searchsorted(line_starts, offsets))
    some = np.maximum(words, 1)
    columns = [
        np.log1p(size),
        *(shares / np.maximum(size, 1)[:, None]).T,
        np.log1p(words),
        per_document((ends - starts).astype(np.float64), words, np.add, 0) / some,
        np.bincount(same_doc, ends - starts > 20, n) / some,
        _distinct(hashes, words) / some,
        np.bincount(same_doc, repeats, n) / some,
        1 - _distinct(hash_spans(data, line_starts, line_ends), lines) / np.maximum(lines, 1) * (lines > 0) - (lines == 0),
        words / np.maximum(lines, 1),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def sliced_statistics(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, statistics) of consecutive rows, a slice of text at a time."""
    for first, data, offsets in text_slices(texts, SLICE_BYTES):
        yield first, text_statistics(data, offsets)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` (array of float) of every row of ``docs``; null text counts as empty."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, table in sliced_statistics(batch["text"]):
                bounds = np.arange(len(table) + 1, dtype=np.int32) * table.shape[1]
                values = pa.ListArray.from_arrays(bounds, pa.array(table.ravel()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(table)), values], ["doc_id", "statistics"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, statistics array<float>")


@dataclass
class TreeEnsemble:
    """Complete binary trees of one depth in flat arrays: children of node k are 2k + 1 and 2k + 2."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probability(self, table: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(table), self.bias)
        rows = np.arange(len(table))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(table), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (table[rows, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    table: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, bins: int = 64
) -> TreeEnsemble:
    """Boosted trees for the log-odds of label 1.

    Without rows the ensemble says 0.5 everywhere; with one class it says nearly that class.
    """
    n, width = table.shape
    inner = (1 << depth) - 1
    share = (labels.sum() + 0.5) / (n + 1)
    model = TreeEnsemble(
        np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1)), float(np.log(share / (1 - share)))
    )
    if n == 0 or labels.min() == labels.max():
        return model
    edges = [np.unique(np.quantile(table[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(e, table[:, f], side="left") for f, e in enumerate(edges)])
    score = np.full(n, model.bias)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, curvature = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, nodes = (1 << level) - 1, 1 << level
            gains, cuts = np.zeros((width, nodes)), np.zeros((width, nodes), np.int64)
            for f in range(width):
                cell = (node - first) * bins + binned[f]
                g = np.bincount(cell, gradient, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                h = np.bincount(cell, curvature, nodes * bins).reshape(nodes, bins).cumsum(axis=1)
                right_g, right_h = g[:, -1:] - g, h[:, -1:] - h
                gain = g**2 / (h + 1) + right_g**2 / (right_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain[(h < 1) | (right_h < 1)] = 0
                gain[:, len(edges[f]) :] = 0
                cuts[f] = gain.argmax(axis=1)
                gains[f] = gain.max(axis=1)
            best = gains.argmax(axis=0)
            for k in range(nodes):
                if gains[best[k], k] > 1e-6:
                    model.features[t, first + k] = best[k]
                    model.thresholds[t, first + k] = edges[best[k]][cuts[best[k], k]]
            node = 2 * node + 1 + (table[np.arange(n), model.features[t][node]] > model.thresholds[t][node])
        leaf = node - inner
        model.leaves[t] = rate * np.bincount(leaf, gradient, inner + 1) / (np.bincount(leaf, curvature, inner + 1) + 1)
        score += model.leaves[t][leaf]
    return model


def held_out(doc_id: Column) -> Column:
    """A third of all documents, chosen by id, that no classifier may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_quality_model(statistics: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> TreeEnsemble:
    """Fit trees to ``labels.quality`` on at most ``max_rows`` labelled documents outside the held-out third.

    If there are more, those with the smallest hashes of their ids are taken.  A
    document labelled twice counts with its worse label.
    """
    known = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rows = statistics.join(known.filter(~held_out(F.col("doc_id"))), "doc_id")
    sample = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "statistics").limit(max_rows).select("statistics", "quality").toArrow()
    flat = sample["statistics"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return fit_trees(flat.reshape(-1, len(STATISTICS)), sample["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    The score is the probability that a document is good, from its text alone; it is
    predicted as good from 0.5 on.  Other columns are ignored.
    """
    statistics = checkpointed(document_statistics(docs), "document-statistics")
    model = train_quality_model(statistics, labels, max_rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch["statistics"].flatten().to_numpy(zero_copy_only=False).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(model.probability(table))], ["doc_id", "score"])

    scored = statistics.mapInArrow(run, "doc_id long, score double")
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def drop_poor_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the documents that the classifier rejects."""
    rejected = score_quality(docs, labels).filter("predicted = 0").select("doc_id").distinct()
    return docs.join(rejected, "doc_id", "left_anti")
