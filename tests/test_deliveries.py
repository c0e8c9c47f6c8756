"""Profiles, exports and credits that are kept up to date or checked.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from corpusmill.plans import attribution, profile, resume
from corpusmill.sources.verify import record_checksums, unequal_records

RECORDS = "id string, text string, created string"


def test_a_delivery_leaves_earlier_months_unread_and_may_be_repeated(spark, scratch):
    posts = "source string, id string, text string"
    first = spark.createDataFrame([("a", "1", "x y"), ("b", None, None)], posts)
    profile.add_delivery(first, scratch, dt.date(2025, 1, 1))
    second = spark.createDataFrame([("a", "2", "x " * 20)], posts)
    for _ in range(2):
        profile.add_delivery(second, scratch, dt.date(2025, 2, 1))
    rows = {(r["month"].month, r["source"]): tuple(r)[2:] for r in profile.profile_report(spark, scratch).collect()}
    assert rows[1, "a"] == (1, 1, 1, 2, 2, 2.0, 2) and rows[2, "b"] == (1, 0, 0, None, None, None, None)
    assert rows[2, None][:5] == (3, 2, 2, 2, 26)


def test_checksums_notice_any_change_but_not_the_order(spark):
    rows = [("1", "a", None), ("1", None, "a"), ("2", "", "x"), ("2", None, "x"), ("3", "b", "y"), ("3", "b", "y")]
    table = spark.createDataFrame(rows, RECORDS)
    sums = {tuple(r) for r in record_checksums(table).collect()}
    assert {tuple(r) for r in record_checksums(spark.createDataFrame(rows[::-1], RECORDS).repartition(3)).collect()} == sums
    assert unequal_records(table, table.repartition(2)).count() == 0
    for k in range(len(rows)):
        lost = spark.createDataFrame(rows[:k] + rows[k + 1 :], RECORDS)
        n = rows.count(rows[k])
        assert [tuple(r) for r in unequal_records(table, lost).collect()] == [(*rows[k], n, n - 1)]
    changed = spark.createDataFrame([("1", "", None), *rows[1:]], RECORDS)
    assert {tuple(r) for r in unequal_records(table, changed).collect()} == {("1", "a", None, 1, 0), ("1", "", None, 0, 1)}


def _line_files(folder, files):
    os.makedirs(folder)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8") as f:
            f.write("".join(f"{line}\n" for line in lines))


def test_an_export_goes_on_where_it_stopped(spark, scratch):
    files = {f"f{k}.jsonl": [f'{{"id":{10 * k + j},"text":"t"}}' if j % 3 else " " for j in range(7)] for k in range(5)}
    _line_files(f"{scratch}/in", files)
    want = [str(10 * k + j) for k in range(5) for j in range(7) if j % 3]
    reports = [resume.continue_export(spark, f"{scratch}/in", f"{scratch}/out", n) for n in (6, 1)]
    assert [r["stored"] for r in reports] == [6, 7] and reports[0]["total"] == len(want)
    with pytest.raises(Exception, match="published"):
        resume.exported_records(spark, f"{scratch}/out")
    os.remove(f"{scratch}/in/f0.jsonl")  # stored in full, so no longer needed
    assert resume.continue_export(spark, f"{scratch}/in", f"{scratch}/out") == {"run": 3, "stored": len(want), "total": len(want)}
    rows = sorted(resume.exported_records(spark, f"{scratch}/out").collect())
    assert [(r["pos"], r["id"]) for r in rows] == list(enumerate(want))
    assert [r["run"] for r in rows] == [1] * 6 + [2] + [3] * (len(want) - 7)


def test_a_later_run_reads_only_the_files_that_are_missing(spark, scratch):
    from corpusmill.sources.jsonl import scan_records

    _line_files(f"{scratch}/in", {f"f{k}.jsonl": [f'{{"id":{k}}}'] for k in range(6)})
    paths = sorted(r["file"] for r in resume.index_files(spark, f"{scratch}/in").collect())
    some = scan_records(spark, f"{scratch}/in", paths[4], paths[5])
    assert sorted(r["id"] for r in some.collect()) == ["4", "5"]
    scans = some._jdf.queryExecution().executedPlan().collectLeaves()
    assert scans.apply(0).metrics().apply("numFiles").value() == 2


def test_records_without_page_or_licence_are_listed_apart(spark, scratch):
    words = "one two three four five six seven eight nine ten"
    schema = "seq long, id string, text string, source string, metadata struct<url string, license string>"
    rows = [
        (1, "1", words, "a", ("u", "by")), (2, "1", f" {words} ", "b", None), (3, "1", f"{words} edited", "a", ("v", "by")),
        (4, None, words, "a", ("u", None)), (5, None, words, "a", ("u", None)), (6, "2", "short", "a", ("u", "by")),
    ]
    credited = attribution.credits(spark.createDataFrame(rows, schema))
    assert {tuple(r) for r in credited.collect()} == {("1", "a", "u", "by", 1), ("1", "b", None, None, 1), (None, "a", "u", None, 2)}
    attribution.write_credits(credited, f"{scratch}/credits")
    apart = spark.read.schema("id string, complete boolean").parquet(f"{scratch}/credits")
    assert {tuple(r) for r in apart.distinct().collect()} == {("1", True), (None, False)}
