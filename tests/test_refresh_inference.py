"""Refreshing a published set, schema inference, and cleaning from files.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from corpusmill.plans import refresh as rf
from corpusmill.plans.pipelines import preprocess_files
from corpusmill.sources import inference as inf
from corpusmill.sources.jsonl import parse_json_records

LONG = "one two three four five six seven eight nine ten"
POSTS = "source string, id string, seq bigint, text string, fetched_at timestamp"


def _post(source, post_id, seq, text, day=1):
    return (source, post_id, seq, text, dt.datetime(2025, 1, day))


def _texts(spark, root):
    return {(r["source"], r["id"]): r["text"] for r in rf.published_records(spark, root).collect()}


def _log(spark, root):
    rows = rf.update_log(spark, root).orderBy("version").collect()
    return [(r["added"], r["replaced"], r["withdrawn"]) for r in rows]


def test_edits_replace_and_withdraw(spark, scratch):
    root = f"{scratch}/set"
    first = [_post("a", "1", 1, LONG), _post("a", "2", 2, LONG), _post("b", "1", 3, LONG), _post("a", None, 4, LONG), _post("a", "3", 5, "  ")]
    second = [_post("a", "1", 9, f" {LONG} new "), _post("a", "2", 8, "short"), _post("b", "1", 2, f"{LONG} late"), _post("a", None, 10, f"{LONG} null")]
    third = [_post("a", "2", 7, f"{LONG} older than its withdrawal"), _post("c", "1", 11, LONG)]
    for rows in (first, second, second, third):
        rf.publish_delivery(spark.createDataFrame(rows, POSTS), root)
    expected = {("a", "1"): f"{LONG} new", ("b", "1"): LONG, ("a", None): f"{LONG} null", ("c", "1"): LONG}
    assert _texts(spark, root) == expected
    assert _log(spark, root) == [(4, 0, 0), (0, 2, 1), (0, 0, 0), (1, 0, 0)]
    other = f"{scratch}/at-once"
    rf.publish_delivery(spark.createDataFrame([*third, *second, *first], POSTS), other)
    assert _texts(spark, other) == expected


def test_failed_update_leaves_the_set_as_it_was(spark, scratch):
    root = f"{scratch}/set"
    rf.publish_delivery(spark.createDataFrame([_post("a", "1", 1, LONG)], POSTS), root)
    broken = spark.createDataFrame([_post("a", "1", 2, f"{LONG} new")], POSTS)
    broken = broken.withColumn("text", F.when(F.col("seq") == 2, F.raise_error(F.lit("lost"))).otherwise(F.col("text")))
    with pytest.raises(Exception, match="lost"):
        rf.publish_delivery(broken, root)
    assert _texts(spark, root) == {("a", "1"): LONG}


def test_a_delivery_rewrites_only_the_buckets_it_changes(spark, scratch):
    before = {}

    def publish(*rows):
        row = rf.publish_delivery(spark.createDataFrame(rows, POSTS), scratch, buckets=32)
        after = rf._manifest(spark, scratch)[1]
        moved = {b for b in after if after[b] != before.get(b)}
        assert before.keys() <= after.keys() and len(moved) == row["rewritten"]
        before.update(after)
        return moved

    first = [_post("a", str(k), k, LONG) for k in range(200)]
    assert len(publish(*first)) == 32
    assert len(publish(_post("a", "7", 900, f"{LONG} new"), _post("a", "8", 0, f"{LONG} older"))) == 1
    assert publish(*first) == set()
    assert _texts(spark, scratch) == {("a", str(k)): LONG + " new" * (k == 7) for k in range(200)}


def test_an_update_that_fails_while_it_writes_changes_nothing(spark, scratch, monkeypatch):
    rf.publish_delivery(spark.createDataFrame([_post("a", "1", 1, LONG)], POSTS), scratch)
    newer = spark.createDataFrame([_post("a", "1", 2, f"{LONG} new"), _post("b", "1", 3, LONG)], POSTS)
    with monkeypatch.context() as broken:
        broken.setattr(rf, "MANIFEST_SCHEMA", "bucket int, folder date")
        with pytest.raises(Exception):
            rf.publish_delivery(newer, scratch)
    assert _texts(spark, scratch) == {("a", "1"): LONG}
    assert rf.publish_delivery(newer, scratch)["version"] == 2
    assert _texts(spark, scratch) == {("a", "1"): f"{LONG} new", ("b", "1"): LONG}


def test_monthly_deliveries_hold_every_post_once(spark):
    rows = [("a", str(i), i, LONG, t) for i, t in enumerate([dt.datetime(2024, 12, 31, 23, 59, 59), dt.datetime(2025, 1, 1), None, dt.datetime(2025, 1, 31, 12)])]
    months = [sorted(r["seq"] for r in m.collect()) for m in rf.monthly_deliveries(spark.createDataFrame(rows, POSTS))]
    assert sorted(months) == [[0], [1, 3], [2]]


def _expected_fields(lines):
    """Field counts by plain Python."""
    def refuse(name):
        raise ValueError(name)

    found, total = {}, 0

    def visit(keys, record):
        for k, v in record.items():
            number = "bigint" if isinstance(v, int) and -(2**63) <= v < 2**63 else "double"
            kind = {type(None): None, str: "string", bool: "boolean", list: "array", dict: "struct"}.get(type(v), number)
            found.setdefault((*keys, k), []).append(kind)
            if isinstance(v, dict):
                visit((*keys, k), v)

    for line in lines:
        try:
            record = json.loads(line, parse_constant=refuse)
        except ValueError:
            continue
        if isinstance(record, dict):
            total += 1
            visit((), record)
    out = {}
    for keys, seen in found.items():
        kinds = set(seen) - {None}
        kind = kinds.copy().pop() if len(kinds) == 1 else "double" if kinds == {"bigint", "double"} else "string"
        out[keys] = (kind, len(seen), seen.count(None), total - len(seen))
    return out


def test_inferred_fields_match_plain_python(spark):
    rng = random.Random(5)
    values = [None, 1, -5, 2.5, 1e30, 2**63, "x", True, [], [1, {"z": 1}], {}, {"b": {"a": 1}}, {"b": None, "B2": 1.0}, "]", '}']
    lines = [json.dumps({k: rng.choice(values[:n]) for k, n in (("a", 3), ("b", 5), ("c", 15), ("d e", 1)) if rng.random() < 0.8}) for _ in range(300)]
    lines += ['{"a":1,"a":2}', '{"a":1}] x', '{"a":1}]', '{"a":1},{"a":2}', '{"a":NaN}', "[1]", "null", "", " ", '{"a":1} {}', "{'a': 1}", " {} "]
    fields = inf.infer_fields(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = {tuple(r["keys"]): tuple(r)[1:] for r in fields.collect()}
    assert got == _expected_fields(lines)


def test_records_are_read_with_the_inferred_schema(spark):
    lines = spark.createDataFrame([('{"id":1,"meta":{"n":1.5,"tags":["a"]},"corrupt":"c"}',), ('{"id":2',), ('{"meta":{}}',)], "line string")
    schema = inf.record_schema(inf.infer_fields(lines))
    assert schema.simpleString() == "struct<corrupt:string,id:bigint,meta:struct<n:double,tags:array<string>>>"
    rows = [r["record"] for r in inf.read_records(lines, schema, keep=()).collect()]
    assert (rows[0]["id"], rows[0]["meta"]["n"], rows[0]["meta"]["tags"], rows[0]["corrupt"]) == (1, 1.5, ["a"], "c")
    assert rows[1] is None and rows[2]["id"] is None


def test_no_lines_have_no_fields(spark):
    lines = spark.createDataFrame([], "line string")
    fields = inf.infer_fields(lines)
    assert fields.count() == 0
    assert inf.read_records(lines, inf.record_schema(fields), keep=()).count() == 0


@pytest.mark.parametrize("line", ['{"id":"1"}]', '{"id":"1"}] x', '{"id":"1"},{}', '{"id":"1"}}'])
def test_stray_brackets_make_a_line_malformed(spark, line):
    row = parse_json_records(spark.createDataFrame([(line,)], "line string"), keep=()).first()
    assert row["id"] is None and row["corrupt"] == line


def test_cleaning_files_returns_counts_and_token_statistics(spark, scratch):
    folder = f"{scratch}/in"
    rows = [{"id": 1, "text": LONG}, {"id": "1", "text": "later copy"}, {"id": "2", "text": "short"}, {"id": "3", "text": "  "}]
    lines = [*[json.dumps(r) for r in rows], "", "  ", "{broken", '{"text":"' + LONG + ' ten"}']
    spark.createDataFrame([(x,) for x in lines], "line string").coalesce(1).write.text(folder)
    row = preprocess_files(spark, folder, f"{scratch}/out").first().asDict()
    assert row.pop("train_samples") + row.pop("val_samples") + row.pop("test_samples") == 2
    assert row == {
        "total_raw": 6, "after_null_removal": 4, "after_deduplication": 3, "after_length_filter": 2,
        "min_tokens": 1, "max_tokens": 14, "avg_tokens": 28 / 3,
    }
