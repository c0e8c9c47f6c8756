"""The command-line entry runs the pipelines against a data set folder."""

from __future__ import annotations

import contextlib
import io
import json
import os

from corpusmill.__main__ import main


def _run(argv) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(argv)
    return out.getvalue()


def test_package_exports_the_main_entry_points():
    import corpusmill

    for name in corpusmill.__all__:
        assert getattr(corpusmill, name) is not None


def test_preprocess_command_reads_json_lines_files(spark, scratch):
    # made-up shards with broken, blank and repeated records
    long, other = " ".join(["word"] * 20), " ".join(["term"] * 30)
    shards = {
        "a/1.jsonl": [{"id": "1", "text": long, "created": "x"}, "{broken", "", {"id": "2", "text": " "}],
        "b/2.jsonl": [{"id": "1", "text": other}, {"id": "3", "text": other}, {"id": "4", "text": "short"}],
    }
    for name, lines in shards.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"))
        with open(f"{scratch}/in/{name}", "w", encoding="utf-8") as f:
            f.writelines((x if isinstance(x, str) else json.dumps(x)) + "\n" for x in lines)
    source = ["--input", f"{scratch}/in", "--format", "jsonl"]
    printed = json.loads(_run(["preprocess", *source, "--output", f"{scratch}/out"]))
    assert list(printed.values())[:4] == [6, 4, 3, 2]
    kept = spark.read.json(f"{scratch}/out/data").select("id", "text").collect()
    assert sorted(map(tuple, kept)) == [("1", long), ("3", other)]
    tokens = spark.read.json(f"{scratch}/out/token_stats").select("min_tokens", "max_tokens", "avg_tokens").first()
    assert tuple(tokens) == (1, 39, (26 + 39 + 1) / 3)
    local = json.loads(_run(["preprocess", *source, "--output", f"{scratch}/local", "--profile", "local", "--limit", "5"]))
    assert list(local.values())[:4] == [5, 3, 2, 2]
