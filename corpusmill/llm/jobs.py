"""Runnable jobs over the ``documents``, ``labels`` and related tables of a data set folder.

Each takes ``(spark, root)``, applies one operator to the whole table and returns one
row per document (or per piece, where documents are cut), with digests instead of
texts so that results stay small.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm import exact_dedup as ed
from corpusmill.llm import fill_in_middle as fm
from corpusmill.llm import line_dedup as ld
from corpusmill.llm import near_duplicates as nd
from corpusmill.llm import packing as pk
from corpusmill.llm import quality_model as qm
from corpusmill.llm import quality_rules as qr
from corpusmill.llm import sanitize as sa
from corpusmill.llm import sentencepiece_codec as sc
from corpusmill.llm import suffix_dedup as sd
from corpusmill.llm import target_sampling as ts
from corpusmill.llm import token_files as tf
from corpusmill.llm import vector_search as vs
from corpusmill.session import fresh_dir
from corpusmill.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Each document with the one that stands for its text, the number of copies and the text's digest."""
    found = ed.find_exact_copies(read_table(spark, root, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by kind, and all spans to mask as kind:start:end."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = sa.find_spans(docs)
    keys = docs.select("doc_id", F.xxhash64("text").alias("version"))
    same = keys["doc_id"].eqNullSafe(found["doc_id"]) & (keys["version"] == found["version"])
    marked = keys.join(found, same, "left").select(keys["doc_id"], "spans", "terms")

    def listed(spans: str) -> Column:
        written = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.coalesce(F.array_join(written, ","), F.lit(""))

    def number(kind: str) -> Column:
        n = F.size(F.filter("spans", lambda s: s["kind"] == kind))
        return F.when(F.col("spans").isNull(), 0).otherwise(n).cast("long").alias(f"n_{kind}")

    marked = marked.select("doc_id", *[number(k) for k in sa.KINDS], listed("spans").alias("base"), listed("terms").alias("added"))
    every = F.concat_ws(",", F.nullif("base", F.lit("")), F.nullif("added", F.lit("")))
    counts = [f"n_{k}" for k in sa.KINDS]
    return marked.select("doc_id", *counts, ed.sha256_text(F.col("base")).alias("base_sha256"), every.alias("spans"))


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """All documents written to token files, and where each lies according to the files read back."""
    path = fresh_dir(spark, "token-files")
    tf.write_token_files(read_table(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return tf.read_token_files(spark, path, with_ids=False)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of each document that lie in passages of 50 bytes an earlier document holds, and a digest of the rest."""
    return sd.remove_repeats(read_table(spark, root, "documents")).drop("kept")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of each document as count and checksum, and whether decoding them restores the text."""
    return sc.round_trip(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model")).drop("decoded")


def shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line counts of each document, how many lines it loses as shared ones, and a digest of what stays."""
    docs = read_table(spark, root, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n_lines = F.size(F.split("text", "\n", -1)).cast("long").alias("n_lines")
    return ld.drop_shared_lines(docs.select("doc_id", "text", n_lines)).select(
        "doc_id", "n_lines", "n_dropped", ed.sha256_text(F.col("text")).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's score of each document, and whether the document was held out from its training."""
    return qm.score_quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document and whether certified quality rules keep it."""
    return qr.judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class of near-duplicates and number of near-duplicates of each document."""
    return nd.near_duplicates(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in training sequences of 2,048 tokens."""
    docs = read_table(spark, root, "documents")
    return pk.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=False)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest inner products with each vector whose id is a multiple of 100, over all other vectors."""
    vectors = read_table(spark, root, "embeddings")
    return vs.top_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def middles_last(spark: SparkSession, root: str) -> DataFrame:
    """How each document is reordered for fill-in-the-middle training, with digests of the output and the restored text."""
    return fm.check_round_trip(fm.fill_in_middle(read_table(spark, root, "documents")))


def benchmark_like(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn in proportion to how much their words resemble the benchmark's."""
    return ts.draw_like_target(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
