"""The cleaning pipelines on hand-made edge rows: step order, bounds, white space, dedup."""

from __future__ import annotations

from pyspark.sql import functions as F

from corpusmill.config import CLUSTER, LOCAL
from corpusmill.operators import dedup as dd
from corpusmill.operators import stats as st
from corpusmill.plans import pipelines as pl
from corpusmill.sources import jsonl as js


def w(n: int, sep: str = " ") -> str:
    """n short words joined by ``sep``."""
    return sep.join(f"w{i}" for i in range(n))


EDGE_ROWS = [
    (0, "1", w(8)),
    (1, "2", w(7)),
    (2, "3", w(394)),
    (3, "4", w(395)),
    (4, "5", None),
    (5, "6", ""),
    (6, "7", "   "),
    (7, "8", "\n\t"),
    (8, "9", w(8, "\n")),
    (9, "10", w(5, "  ")),
    (10, "11", "  " + w(8) + "  "),
    (11, "1", w(20)),
    (12, "5", w(10)),
    (13, "2", w(10)),
    (14, None, w(10)),
    (15, None, w(12)),
    (16, "12", w(8, "\u00a0")),
    (17, "13", w(8)),
]

# seq -> token estimate of the rows that reach the output, per profile
KEPT_SPACE = {0: 10, 2: 512, 9: 11, 10: 10, 12: 13, 14: 13, 17: 10}
KEPT_UNICODE = {0: 10, 2: 512, 8: 10, 10: 10, 12: 13, 14: 13, 16: 10, 17: 10}


def edge_frame(spark):
    return spark.createDataFrame(EDGE_ROWS, "seq long, id string, text string").withColumn("created", F.lit("2020"))


def test_cluster_profile_edges(spark):
    out = pl.preprocess(edge_frame(spark), CLUSTER, keep_order=True).collect()
    assert {r["seq"]: r["total_tokens"] for r in out} == KEPT_SPACE
    assert all(r["formatted_text"].endswith(r["text"] + "\n\n### Answer:\n") for r in out)
    assert all(r["text"] == r["text"].strip(" ") for r in out)


def test_local_profile_edges(spark):
    local = LOCAL.with_options(split="by_key")
    out = pl.preprocess(edge_frame(spark), local, keep_order=True).collect()
    assert {r["seq"]: r["total_tokens"] for r in out} == KEPT_UNICODE
    assert [c for c in out[0].asDict()][:6] == ["seq", "id", "text", "created", "total_tokens", "formatted_text"]


def test_funnels_on_edges(spark):
    space = pl.funnel_wide(edge_frame(spark), CLUSTER).first()
    assert (space["raw"], space["non_blank"], space["deduplicated"], space["kept"]) == (18, 15, 12, 7)
    assert space["train"] + space["val"] + space["test"] == 7
    uni = pl.funnel_wide(edge_frame(spark), LOCAL.with_options(limit=None)).first()
    assert (uni["raw"], uni["non_blank"], uni["deduplicated"], uni["kept"]) == (18, 14, 11, 8)


def test_empty_input_gives_zero_counts_and_null_statistics(spark):
    empty = spark.createDataFrame([], "seq long, id string, text string")
    wide = pl.funnel_wide(empty, CLUSTER).first()
    assert (wide["raw"], wide["non_blank"], wide["deduplicated"], wide["kept"]) == (0, 0, 0, 0)
    long = {r["metric"]: r["value"] for r in st.funnel_long(pl.funnel_wide(empty, CLUSTER)).collect()}
    assert set(long.values()) == {0} and len(long) == 7
    stats = st.token_stats(st.key_summary(empty, CLUSTER)).first()
    assert stats["min_tokens"] is None and stats["avg_tokens"] is None
    summary = st.run_summary(st.key_summary(empty, LOCAL), LOCAL).first()
    assert summary["total_raw"] == 0 and summary["train_samples"] == 0 and summary["mean_tokens"] is None
    assert st.token_histogram(st.token_value_counts(empty.select(F.lit(1).alias("total_tokens")))).count() == 0


def test_dedup_keeps_first_and_groups_null_keys(spark):
    df = edge_frame(spark)
    first = {r["id"]: r["seq"] for r in dd.dedup_keep_first(df, ["id"], "seq").collect()}
    assert first["1"] == 0 and first["5"] == 4 and first[None] == 14
    assert len(first) == 14


def test_duplicate_audit_counts_texts_exactly(spark):
    rows = [(1, "a", "x", "s1"), (2, "a", "x", "s2"), (3, "a", None, "s1"), (4, "b", "y", "s1"), (5, None, "z", "s1"), (6, None, "z", "s1")]
    df = spark.createDataFrame(rows, "seq long, id string, text string, source string")
    got = {r["id"]: tuple(r)[1:] for r in dd.duplicate_id_audit(df).collect()}
    assert got == {"a": (3, 1, 2, 1, 3), None: (2, 1, 1, 5, 6)}


def test_stage_removals_golden(spark):
    wide = spark.createDataFrame([(500000, 500000, 365646, 232521)], "raw long, non_blank long, deduplicated long, kept long")
    got = {r["stage"]: r["removed"] for r in st.stage_removals(wide).collect()}
    assert got == {"null_removal": 0, "deduplication": 134354, "length_filter": 133125}


def test_split_distribution_golden(spark):
    wide = spark.createDataFrame([(232521,), (0,)], "kept long")
    rows = st.split_distribution(wide.limit(1), "kept").collect()
    assert [(r["split"], r["records"]) for r in rows] == [("train", 186016), ("val", 23252), ("test", 23253)]
    assert [r["percent"] for r in rows] == [80.0, 10.0, 10.0]
    none = st.split_distribution(wide.filter("kept = 0"), "kept").collect()
    assert [r["percent"] for r in none] == [None, None, None]


def test_json_lines_small_case(spark, scratch):
    # made-up lines for the test: a good record, a cut-off object, a blank line, a numeric id, two without ids
    lines = ['{"id":"1","text":"a"}', "{oops", "", '{"id":2,"text":"b"}', '{"text":"c"}', '{"text":"d"}']
    path = f"{scratch}/in.jsonl"
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    records = js.read_jsonl(spark, path)
    assert records.count() == 5
    assert dict((f.name, f.dataType.simpleString()) for f in records.schema.fields)["id"] == "string"
    non_null = records.filter(F.col("text").isNotNull())
    assert non_null.count() == 4
    assert dd.dedup_by_key(non_null, ["id"]).count() == 3
    parsed = js.parse_json_records(spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no int, line string"), keep=("line_no",))
    by_line = {r["line_no"]: r for r in parsed.collect()}
    assert len(by_line) == 5 and by_line[3]["id"] == "2" and by_line[1]["corrupt"] == "{oops" and by_line[1]["id"] is None


def test_quarantine_reasons(spark):
    # made-up raw lines covering each reason
    lines = [
        '{"id": "1", "text": "fine"}',
        "{cut",
        "[1, 2]",
        "null",
        '{"id": 3}',
        '{"id": 4, "text": null}',
        '{"id": 5, "text": 17}',
        '{"id": 6, "text": " \\u3000 "}',
        "   ",
        '"bare"',
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no int, line string")
    got = {r["line_no"]: r["reason"] for r in js.classify_lines(df, keep=("line_no",)).collect()}
    assert got == {
        0: None,
        1: "malformed",
        2: "malformed",
        3: "malformed",
        4: "missing_text",
        5: "missing_text",
        6: "missing_text",
        7: "blank_text",
        9: "malformed",
    }
