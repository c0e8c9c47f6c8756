"""Stage counts and token statistics on a derived table with every kind of defect, against known values.

The table is derived from the shared ``documents`` table by one SQL statement:
every 7th id repeats the previous one, and fixed residues of ``doc_id`` get a
null, empty, space-only, newline-tab or padded text.  The expected numbers were
computed independently with two SQL engines.
"""

from __future__ import annotations

import pytest

from corpusmill.config import CLUSTER, LOCAL
from corpusmill.operators import stats as st
from corpusmill.plans import pipelines as pl
from tests.conftest import data_set

DIRTY_SQL = """
SELECT doc_id AS seq,
       CAST(CASE WHEN doc_id % 7 = 6 THEN doc_id - 1 ELSE doc_id END AS STRING) AS id,
       CASE doc_id % 50
         WHEN 1 THEN NULL
         WHEN 2 THEN ''
         WHEN 3 THEN '   '
         WHEN 4 THEN chr(10) || chr(9)
         WHEN 5 THEN '  ' || text || '  '
         WHEN 6 THEN chr(10) || text || chr(10)
         ELSE text
       END AS text,
       lang, source
FROM documents
"""

# data set -> profile -> (raw, non-blank, deduplicated, kept, min, max, floored mean)
EXPECTED = {
    "sf0.001": {"space": (200, 188, 162, 109, 1, 3723, 510), "unicode": (200, 184, 159, 108, 6, 3812, 535)},
    "sf0.01": {"space": (1000, 940, 810, 548, 1, 6739, 491), "unicode": (1000, 920, 793, 540, 1, 6739, 514)},
    "sf0.1": {"space": (10000, 9400, 8086, 5383, 1, 25499, 500), "unicode": (10000, 9200, 7915, 5337, 1, 26026, 524)},
}


@pytest.mark.parametrize("folder", sorted(EXPECTED))
def test_dirty_documents_funnel_and_token_statistics(spark, folder):
    spark.read.parquet(f"{data_set(folder)}/documents.parquet").createOrReplaceTempView("documents")
    dirty = spark.sql(DIRTY_SQL)
    for name, profile in (("space", CLUSTER), ("unicode", LOCAL.with_options(limit=None))):
        wide = pl.funnel_wide(dirty, profile).first()
        stats = st.token_stats(st.key_summary(dirty, profile), "floor").first()
        got = (
            wide["raw"],
            wide["non_blank"],
            wide["deduplicated"],
            wide["kept"],
            stats["min_tokens"],
            stats["max_tokens"],
            stats["mean_tokens"],
        )
        assert got == EXPECTED[folder][name], (folder, name)


def test_split_by_id_sizes_on_documents(spark):
    docs = spark.read.parquet(f"{data_set('sf0.01')}/documents.parquet").selectExpr(
        "doc_id AS seq", "CAST(doc_id AS STRING) AS id", "text"
    )
    out = pl.preprocess(docs, CLUSTER)
    sizes = {r["split"]: (r["count"], r["tokens"]) for r in out.groupBy("split").agg({"*": "count", "total_tokens": "sum"}).withColumnRenamed("count(1)", "count").withColumnRenamed("sum(total_tokens)", "tokens").collect()}
    assert sizes == {"train": (563, 133097), "val": (59, 14204), "test": (75, 18523)}
