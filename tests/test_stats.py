"""Statistics on small hand-made tables: histogram edges, medians, empty inputs."""

from __future__ import annotations

from corpusmill.config import CLUSTER
from corpusmill.operators import stats as st


def _counts(spark, pairs):
    return spark.createDataFrame(pairs, "t int, c bigint")


def test_histogram_of_a_single_value_widens_the_range(spark):
    rows = st.token_histogram(_counts(spark, [(300, 5)])).orderBy("bin").collect()
    assert len(rows) == 50
    assert [r["bin"] for r in rows if r["rows"]] == [25]
    assert rows[25]["rows"] == 5
    assert abs(rows[0]["lower"] - 299.5) < 1e-9 and abs(rows[49]["upper"] - 300.5) < 1e-9


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    rows = st.token_histogram(_counts(spark, [(10, 1), (11, 2), (512, 3)])).orderBy("bin").collect()
    assert rows[0]["rows"] == 3 and rows[49]["rows"] == 3
    assert sum(r["rows"] for r in rows) == 6
    assert rows[0]["lower"] == 10.0 and rows[49]["upper"] == 512.0
    widths = {round(r["upper"] - r["lower"], 9) for r in rows}
    assert widths == {round(502 / 50, 9)}


def test_exact_median_for_odd_and_even_counts(spark):
    def center(pairs):
        row = st.token_center(_counts(spark, pairs)).first()
        return row["mean_tokens"], row["median_tokens"]

    assert center([(10, 1), (20, 1)]) == (15.0, 15.0)
    assert center([(10, 1), (20, 1), (30, 1)]) == (20.0, 20.0)
    assert center([(10, 2), (20, 2)]) == (15.0, 15.0)
    assert center([(10, 3), (20, 1)]) == (12.5, 10.0)
    empty = st.token_center(spark.createDataFrame([], "t int, c bigint")).first()
    assert empty["mean_tokens"] is None and empty["median_tokens"] is None


def test_quantiles_and_profile_of_blank_input(spark):
    blank = spark.createDataFrame([("1", "   ", "s"), ("2", None, "s")], "id string, text string, source string")
    quantiles = st.approx_token_quantiles(blank, CLUSTER).collect()
    assert [r["q"] for r in quantiles] == [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    assert all(r["tokens"] is None for r in quantiles)
    profile = st.corpus_profile(blank, CLUSTER).first()
    assert (profile["records"], profile["non_blank"], profile["distinct_ids"], profile["distinct_sources"]) == (2, 0, 2, 1)
    assert profile["min_tokens"] is None and profile["avg_tokens"] is None
    approx = st.approx_distinct_keys(blank, CLUSTER).first()
    assert approx["rows"] == 0 and approx["duplicate_share"] is None
