"""Similarity join of documents on their sets of word n-grams.

1. Each document is reduced to MinHash band hashes.  Bands and rows are chosen so that
   a pair at the threshold shares a band with the wanted probability.
2. Documents with the same n-grams form one *copy class*; only its smallest id goes on.
3. Documents that share a band hash meet at the smallest id of their bucket.  The
   connected groups of these meetings hold every candidate pair, without listing any.
4. The texts of each group come together once, and all pairs of its documents are
   compared on their full n-gram sets.  Groups above ``GROUP_DOCS`` documents or
   ``GROUP_WORDS`` words are split into blocks, and every two blocks meet in a task of
   their own.

Links are counted, not listed: a group of copies gives one row per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.llm.graph import connected_components
from corpusmill.llm.hashing import mix, per_document, shingle_hashes, text_slices
from corpusmill.session import checkpointed
from corpusmill.shipping import ship_package

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
MAX_HASHES = 128
GROUP_DOCS = 2500
GROUP_WORDS = 3_000_000
COMMON = 24


def choose_bands(similarity: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most rows whose bands reach ``recall`` at ``similarity`` within ``max_hashes`` hashes."""
    best = (max_hashes, 1)
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows > max_hashes:
            break
        best = (bands, rows)
    return best


def sketch_documents(docs: DataFrame, words: int, bands: int, rows: int) -> DataFrame:
    """``doc_id``, ``n_words`` (n-grams), a 128-bit ``copy`` key of the n-grams and the ``bands`` hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            for first, data, offsets in text_slices(batch["text"]):
                grams, n = shingle_hashes(data, offsets, words)
                low = np.empty((len(n), bands * rows), np.uint64)
                for k, factor in enumerate(factors):
                    low[:, k] = per_document((grams * factor) >> np.uint64(24), n, np.minimum, 0)
                keys = np.zeros((len(n), bands), np.uint64)
                for r in range(rows):
                    keys = mix(keys + low[:, r::rows] * np.uint64(2 * r + 3))
                keys = mix(keys + np.arange(bands, dtype=np.uint64))
                copy = [per_document(mix(grams + np.uint64(s)), n, np.add, 0).view(np.int64) for s in (1, 2)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(first, len(n)),
                        "n_words": n.astype(np.int64),
                        "copy_a": copy[0],
                        "copy_b": copy[1],
                        "bands": pa.ListArray.from_arrays(
                            np.arange(len(n) + 1, dtype=np.int32) * bands, pa.array(keys.view(np.int64).ravel())
                        ),
                    }
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, copy_a long, copy_b long, bands array<long>"
    )


def _shared(keys: np.ndarray, doc: np.ndarray, group: np.ndarray, cells: np.ndarray, place: np.ndarray, size: np.ndarray):
    """Number of n-grams that any two documents of one group share, as flat square tables."""
    shared = np.zeros(int(cells[-1]), np.float32)
    order = np.argsort(keys, kind="stable")
    keys, doc = keys[order], doc[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    runs = np.diff(np.r_[starts, len(keys)])
    # n-grams of a few documents: every pair adds one.
    for n in np.unique(runs[(runs > 1) & (runs <= COMMON)]):
        members = doc[starts[runs == n][:, None] + np.arange(n)]
        for i in range(n):
            for j in range(i + 1, n):
                a, b = members[:, i], members[:, j]
                base = cells[group[a]]
                cell = np.r_[base + place[a] * size[group[a]] + place[b], base + place[b] * size[group[a]] + place[a]]
                at, count = np.unique(cell, return_counts=True)
                shared[at] += count
    # n-grams of many documents: products of the documents' membership tables.
    many = np.flatnonzero(runs > COMMON)
    owner = group[doc[starts[many]]] if len(many) else many
    for g in np.unique(owner):
        table = shared[cells[g] : cells[g + 1]].reshape(size[g], size[g])
        mine = many[owner == g]
        for at in range(0, len(mine), 512):
            some = mine[at : at + 512]
            member = np.zeros((size[g], len(some)), np.float32)
            for k, run in enumerate(some):
                member[place[doc[starts[run] : starts[run] + runs[run]]], k] = 1
            table += member @ member.T
    return shared


def link_groups(texts: list, group: np.ndarray, side: np.ndarray, across: np.ndarray, copies: np.ndarray, words: int, similarity: float):
    """(root, links) of each text: the first text it is linked with, and its links weighted by ``copies``.

    ``group`` numbers the groups from 0 in ascending order.  In groups marked in
    ``across`` only texts with different ``side`` are compared.
    """
    m = len(texts)
    grams, counts = [], []
    for _, data, offsets in text_slices(pa.array(texts, pa.large_string())):
        g, n = shingle_hashes(data, offsets, words)
        grams.append(g)
        counts.append(n)
    doc = np.repeat(np.arange(m), np.concatenate(counts))
    size = np.bincount(group)
    first = np.cumsum(size) - size
    place = np.arange(m) - first[group]
    cells = np.r_[0, np.cumsum(size * size)]
    keys = np.concatenate(grams)
    # Distinct n-grams of each document; the group is mixed in, so that groups don't meet.
    pairs = np.unique(np.rec.fromarrays([mix(keys + group[doc].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), doc]))
    keys, doc = pairs["f0"], pairs["f1"]
    distinct = np.bincount(doc, minlength=m)
    shared = _shared(keys, doc, group, cells, place, size)
    root, links = np.arange(m), np.zeros(m, np.int64)
    for g, n in enumerate(size):
        mine = slice(first[g], first[g] + n)
        table = shared[cells[g] : cells[g + 1]].reshape(n, n)
        d = distinct[mine]
        linked = (table > 0) & (table / np.maximum(d[:, None] + d[None] - table, 1) >= similarity)
        np.fill_diagonal(linked, False)
        if across[g]:
            linked &= side[mine][:, None] != side[mine][None]
        links[mine] = linked @ copies[mine]
        a, b = np.nonzero(linked)
        label = np.arange(n)
        while True:
            lower = label.copy()
            np.minimum.at(lower, a, label[b])
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        root[mine] = first[g] + label
    return root, links


def _verify(members: DataFrame, words: int, similarity: float) -> DataFrame:
    """Compare the documents of each ``block``: ``doc_id``, ``root`` and ``links`` per block."""

    def compare(held: list[dict]) -> pa.RecordBatch:
        _, group = np.unique(np.array([r["number"] for r in held]), return_inverse=True)
        across = np.zeros(group.max() + 1, bool)
        across[group] = [r["across"] for r in held]
        ids = np.array([r["doc_id"] for r in held], np.int64)
        root, links = link_groups(
            [r["text"] for r in held], group, np.array([r["side"] for r in held]), across,
            np.array([r["copies"] for r in held], np.int64), words, similarity,
        )
        return pa.RecordBatch.from_pydict({"doc_id": ids, "root": ids[root], "links": links})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, number, weight, cells, n = [], None, 0, 0, 0, 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["block"] != block:
                    cells, n = cells + n * n, 0
                    if weight > 2 << 20 or cells > 4 << 20:
                        yield compare(held)
                        held, weight, cells = [], 0, 0
                    block, number = row["block"], number + 1
                held.append(row | {"number": number})
                weight, n = weight + len(row["text"]), n + 1
        if held:
            yield compare(held)

    ordered = members.repartition("block").sortWithinPartitions("block", "doc_id")
    return ordered.mapInArrow(run, "doc_id long, root long, links long")


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and number of links of every row of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if the Jaccard similarity of their sets of ``words``-grams
    is at least ``similarity``; copies are linked as well, texts without any word
    among them.  ``class_id`` is the smallest ``doc_id`` that a chain of links reaches,
    ``n_links`` the number of linked documents and ``copy_of`` the smallest id with the
    same n-grams.  Texts with fewer words count as one n-gram; null counts as empty.
    Rows that repeat an id are documents of their own in the count; a row without an
    id gets null and no links.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    bands, rows = choose_bands(similarity, recall)
    sketches = checkpointed(sketch_documents(docs.filter("doc_id is not null"), words, bands, rows), "sketches")
    key = ["copy_a", "copy_b", "n_words"]
    classes = checkpointed(
        sketches.groupBy(*key)
        .agg(F.min(F.struct("doc_id", "bands")).alias("least"), F.count("*").alias("copies"))
        .select(*key, F.col("least.doc_id").alias("rep"), "least.bands", "copies"),
        "copy-classes",
    )
    banded = classes.filter("n_words > 0").select("rep", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).filter("n > 1")
    meetings = banded.join(hubs, "band").filter("rep != hub").select(F.col("rep").alias("a"), F.col("hub").alias("b"))
    groups = checkpointed(connected_components(meetings), "groups")
    members = groups.join(classes.select(F.col("rep").alias("id"), "n_words", "copies"), "id")
    sizes = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / GROUP_DOCS, F.sum("n_words") / GROUP_WORDS)).cast("int").alias("blocks")
    )
    side = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = members.join(sizes, "component").withColumn("side", side)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = checkpointed(
        members.select(
            F.col("id").alias("doc_id"),
            "copies",
            "side",
            "blocks",
            (F.col("side") != F.col("other")).alias("apart"),
            F.concat_ws("-", "component", F.least("side", "other"), F.greatest("side", "other")).alias("block"),
            (F.least("side", "other") != F.greatest("side", "other")).alias("across"),
        ),
        "members",
    )
    texts = docs.join(members.hint("shuffle_hash"), "doc_id").dropDuplicates(["doc_id", "block"])
    compared = checkpointed(_verify(texts.drop("apart", "blocks"), words, similarity), "links")
    # Groups that were split have several rows per document, whose roots are joined once more.
    found = compared.groupBy("doc_id").agg(F.min("root").alias("root"), F.sum("links").alias("links"))
    split = members.filter("blocks > 1").select("doc_id").distinct()
    joined = connected_components(compared.join(split, "doc_id").select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    found = found.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        F.col("doc_id").alias("rep"), F.coalesce("component", "root").alias("class_id"), "links"
    )
    labelled = classes.select(*key, "rep", "copies").join(found, "rep", "left")
    named = labelled.select(
        *key,
        F.coalesce("class_id", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.col("rep").alias("copy_of"),
    )
    out = sketches.select("doc_id", *key).join(named, key).select("doc_id", "class_id", "n_links", "copy_of")
    unnamed = docs.filter("doc_id is null").select(
        "doc_id", F.lit(None).cast("long").alias("class_id"), F.lit(0).cast("long").alias("n_links"), F.lit(None).cast("long").alias("copy_of")
    )
    return out.union(unnamed)


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one document of each class: the one with the smallest ``doc_id``."""
    dropped = near_duplicates(docs, words, similarity).filter("doc_id != class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
