"""Column functions against hand-made edge cases and against Python's own string methods."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as hs
from pyspark.sql import functions as F

from corpusmill.config import WHITESPACE
from corpusmill.functions import text as tx


def _one_column(spark, values, type_="string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {type_}")


def words(n: int, sep: str = " ") -> str:
    """n short words joined by ``sep``."""
    return sep.join(["w"] * n)


def _collect(df, expr):
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_word_count_space_counts_empty_pieces(spark):
    df = _one_column(spark, ["a  b", "a\nb", "", " a ", None, "one"])
    assert _collect(df, tx.word_count("v", "space")) == [3, 1, 1, 3, None, 1]


def test_word_count_unicode_counts_runs(spark):
    df = _one_column(spark, ["a  b", "a\nb", "", " 　 ", None, "x y z"])
    assert _collect(df, tx.word_count("v", "unicode")) == [2, 2, 0, 0, None, 3]


def test_estimate_truncates_exactly(spark):
    df = _one_column(spark, [words(8), words(7), words(394), words(395), "  " + words(8) + "  ", None])
    assert _collect(df, tx.estimate_tokens("v", "space")) == [10, 9, 512, 513, 10, None]


def test_trim_space_keeps_other_white_space(spark):
    df = _one_column(spark, ["  a  ", "\n\t", " a ", None])
    assert _collect(df, tx.normalize_text("v", "space")) == ["a", "\n\t", " a ", None]
    assert _collect(df, tx.is_blank("v", "space")) == [False, False, False, True]
    assert _collect(df, tx.is_blank("v", "unicode")) == [False, True, False, True]


def test_truncate_counts_code_points(spark):
    df = _one_column(spark, ["\U0001F600éab", None, "ab"])
    assert _collect(df, tx.truncate_chars("v", 2)) == ["\U0001F600é", None, "ab"]


def test_min_chars_after_strip_bounds(spark):
    df = _one_column(spark, ["x" * 50, "x" * 51, "  " + "x" * 50 + "\n", None])
    assert _collect(df, tx.min_chars_after_strip("v", 50)) == [False, True, False, False]


def test_clip_keeps_null(spark):
    df = _one_column(spark, [5, 10, 300, 600, None], "int")
    assert _collect(df, tx.clip_tokens("v")) == [10, 10, 300, 512, None]


def test_prompts_and_completion(spark):
    df = spark.createDataFrame(
        [(1, "q", "PROMPT-ECHO and more"), (2, None, "x"), (3, "q", "short")], "i int, q string, r string"
    )
    out = df.orderBy("i").select(
        tx.format_prompt("q").alias("train"),
        tx.format_eval_prompt("q").alias("eval"),
        tx.extract_completion("r", F.lit("PROMPT-ECHO")).alias("c"),
        tx.extract_completion("r", F.lit("longer than the response")).alias("empty"),
    ).collect()
    assert out[0]["train"].endswith("### Question:\nq\n\n### Answer:\n")
    assert out[0]["eval"].endswith("### Question:\nq\n\n### Answer:")
    assert "clear and helpful" in out[0]["eval"] and "clear" not in out[0]["train"]
    assert out[1]["train"] is None and out[1]["eval"] is None
    assert out[0]["c"] == " and more"
    assert out[2]["empty"] == ""


def test_json_line_round_trip(spark):
    import json

    rows = [(1, "7", 'a "quoted"\nline é', None), (2, None, None, "2020-01-01")]
    df = spark.createDataFrame(rows, "seq int, id string, text string, created string")
    lines = df.orderBy("seq").select(tx.json_line("id", "text", "created").alias("l"), tx.line_bytes(tx.json_line("id", "text", "created")).alias("b")).collect()
    for (_, i, t, c), row in zip(rows, lines):
        assert json.loads(row["l"]) == {"id": i, "text": t, "created": c}
        assert list(json.loads(row["l"])) == ["id", "text", "created"]
        assert "\n" not in row["l"]
        assert row["b"] == len(row["l"].encode("utf-8")) + 1


def test_key_hash_bucket_matches_md5_rule(spark):
    import hashlib

    keys = ["1", "42", " 7", "abc", None]
    df = _one_column(spark, keys)
    got = _collect(df, tx.key_hash_bucket("v"))
    want = [int(hashlib.md5((f"42:{k}" if k is not None else "42|null").encode()).hexdigest()[:8], 16) % 10000 for k in keys]
    assert got == want


def test_split_cut_points_are_exact():
    assert tx.split_cut_points([Fraction(7, 10), Fraction(1, 10), Fraction(2, 10)]) == [7000, 8000]
    assert tx.split_cut_points([0.8, 0.1, 0.1]) == [8000, 9000]


ALPHABET = hs.sampled_from(list(WHITESPACE) + list("abé中") + ["\U0001F600"])


@settings(max_examples=15, deadline=None)
@given(hs.lists(hs.text(alphabet=ALPHABET, max_size=12), min_size=1, max_size=25))
def test_unicode_rules_match_python(spark, values):
    df = _one_column(spark, values)
    stripped = _collect(df, tx.normalize_text("v", "unicode"))
    words = _collect(df, tx.word_count("v", "unicode"))
    blank = _collect(df, tx.is_blank("v", "unicode"))
    assert stripped == [v.strip() for v in values]
    assert words == [len(v.split()) for v in values]
    assert blank == [not v.strip() for v in values]
