"""Tokenizer round trips, approximate statistics, the report tables, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import tracemalloc

import pyarrow as pa
import pytest
from corpusmill.functions.text import estimate_tokens, is_blank
from corpusmill.sources.tables import read_posts
from tests.conftest import data_set

ROOT = data_set("sf0.01")


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_shard_export_moves_records_once(spark):
    from corpusmill.functions.text import json_line, line_bytes
    from corpusmill.operators.shards import assign_shards

    posts = read_posts(spark, ROOT).select("seq", "id", "text", "created")
    lines = posts.withColumn("_line", json_line("id", "text", "created")).withColumn("_bytes", line_bytes("_line"))
    assigned = assign_shards(lines, "seq", "_bytes", 100_000, ordered_partitions=True, rows_per_bucket=100)
    plan = _plan(assigned.sortWithinPartitions("shard", "seq").select("shard", "_line"))
    assert plan.count("Arguments: shufflepartitionidpassthrough(") == 1
    assert "rangepartitioning(" not in plan
    assert "hashpartitioning(" not in plan
    assert "BroadcastExchange" in plan
