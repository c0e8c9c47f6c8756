"""Lines that are no single JSON object, and jobs over empty tables."""

from __future__ import annotations

import pytest
from corpusmill.sources import jsonl as js

# Made-up lines, each malformed in its own way.
MALFORMED = [
    '{"id":1,"text":"a b"} garbage',
    '{"id":1,"text":"a"} {"id":2,"text":"b"}',
    '{"id":1,"text":"a"},{"id":2,"text":"b"}',
    "{'id':1,'text':'a'}",
    '{"id":NaN,"text":"a"}',
    '{"id":1,"te',
    "[1]",
    "null",
    '"text"',
    "{oops",
]


def test_only_single_objects_are_records(spark):
    good = '{"id":1,"text":"a b","more":{"x":[1,2]}}'
    lines = spark.createDataFrame([("f", k, line) for k, line in enumerate([good, *MALFORMED])], "file string, line_no long, line string")
    rows = {r["line_no"]: r for r in js.parse_json_records(lines).collect()}
    assert (rows[0]["id"], rows[0]["text"], rows[0]["corrupt"]) == ("1", "a b", None)
    for k, line in enumerate(MALFORMED, 1):
        assert (rows[k]["id"], rows[k]["text"], rows[k]["corrupt"]) == (None, None, line)
    reasons = {r["line_no"]: r["reason"] for r in js.classify_lines(lines).collect()}
    assert reasons == {0: None} | {k: "malformed" for k in range(1, len(MALFORMED) + 1)}


@pytest.mark.parametrize("limit, kept", [(None, 20), (5, 5)])
def test_local_run_is_cut_only_on_request(spark, limit, kept):
    from corpusmill.config import LOCAL
    from corpusmill.plans import pipelines as pl

    words = " ".join(f"w{i}" for i in range(12))
    posts = spark.createDataFrame([(k, str(k), words, "") for k in range(20)], "seq long, id string, text string, created string")
    assert pl.preprocess(posts, LOCAL.with_options(limit=limit)).count() == kept
