"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and works on all documents that the stage
before it kept.  Between stages the documents are stored as a table, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.llm.jobs import tokenizer_file
from corpusmill.llm.line_dedup import drop_shared_lines
from corpusmill.llm.near_duplicates import drop_near_duplicates
from corpusmill.llm.packing import pack_documents
from corpusmill.llm.quality_model import drop_poor_documents
from corpusmill.llm.sanitize import sanitize_documents
from corpusmill.session import checkpointed
from corpusmill.sources.tables import read_table


def _recount(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date after a change of ``text``."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_poor_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them share."""
    return _recount(drop_shared_lines(docs).select(*docs.columns))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data, and the words that reveal it, masked."""
    return _recount(sanitize_documents(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2,048."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate join", drop_copies),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir), "pipeline")
    return docs
