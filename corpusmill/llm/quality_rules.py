"""Quality rules whose cutoffs are certified to spare good documents.

Each rule rejects a document if a statistic of its text lies above a cutoff.  Half of
the labelled documents propose cutoffs (quantiles of the statistic); the other half
tests them.  For every stratum, statistic and cutoff an exact binomial test asks
whether the share of good documents above the cutoff is below ``risk`` / number of
statistics.  A cutoff is used only if the test passes at ``error`` / number of tests
(Bonferroni), so with probability 1 - ``error`` no stratum loses more than ``risk`` of
its good documents.  Of the cutoffs that pass, the strictest counts; a stratum with
too few labels to certify any has no rule and keeps its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.llm.expressions import let, words
from corpusmill.session import checkpointed

RISK = 0.05
ERROR = 0.05
QUANTILES = (0.5, 0.7, 0.8, 0.84, 0.88, 0.91, 0.93, 0.95, 0.97, 0.98, 0.99, 0.995, 0.999)
WINDOW = 5

STATISTICS = {
    "symbol_share": "try_divide(n_symbols, word_chars)",
    "repeat_share": "try_divide(n_repeat_words, n_words)",
    "duplicate_lines": "try_divide(n_dup_lines, n_words)",
    "capital_share": "try_divide(n_capitals, word_chars)",
    "long_words": "try_divide(word_chars, n_words)",
    "short_words": "- try_divide(word_chars, n_words)",
}


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Number of words that lie in a run of ``window`` words found twice or more, its first occurrence included."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(
            ordered,
            lambda s: F.transform(
                s, lambda x, k: F.when((x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]), x["i"])
            ),
        )
        starts = F.sort_array(F.filter(repeated, lambda i: i.isNotNull()))
        steps = let(starts, lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.coalesce(b - a, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + F.least(step, F.lit(window)))

    def hashed(w: Column) -> Column:
        runs = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, window)]))
        return F.slice(runs, 1, F.greatest(F.size(w) - (window - 1), F.lit(0)))

    runs = let(F.transform(tokens, lambda t: F.xxhash64(t)), hashed)
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))


def text_statistics(text: Column) -> Column:
    """Struct of counts (all long): see the fields' names; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    return let(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(w).cast("long").alias("n_repeat_words"),
            F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long").alias("n_capitals"),
        ),
    )


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series at n + 8, accurate to about 1e-13."""
    x = n + F.lit(8.0)
    series = (x - 0.5) * F.log(x) - x + 0.9189385332046727 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    product = F.lit(1.0)
    for k in range(1, 8):
        product = product * (n + k)
    return series - F.log(product)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Exact P(X <= k) for X ~ Binomial(n, p) where k < n * p, and 1 elsewhere (it is above 0.4 there)."""
    k, n = k.cast("double"), n.cast("double")
    log_term = (
        _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log1p(F.lit(-p))
    )
    # Terms shrink from k downwards; those left out add less than double precision shows.
    steps = F.sequence(F.lit(0), F.least(k, F.ceil(10 * F.sqrt(n * p)) + 40).cast("int"))
    total = F.aggregate(
        steps,
        F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, j: F.struct(
            (a["term"] * (k - j) / (n - k + j + 1) * ((1 - p) / p)).alias("term"), (a["sum"] + a["term"]).alias("sum")
        ),
        lambda a: a["sum"],
    )
    return F.when(k < n * p, F.exp(log_term + F.log(total))).otherwise(1.0)


def certified_cutoffs(
    statistics: DataFrame, labels: DataFrame, stratum: str, risk: float = RISK, error: float = ERROR
) -> DataFrame:
    """The strictest certified cutoff of each stratum and rule: ``stratum``, ``rule``, ``cutoff``."""
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.expr(e).alias("value")) for r, e in STATISTICS.items()]))
    labelled = (
        statistics.filter("n_words > 0")
        .join(labels.filter("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")), "doc_id")
        .select(F.col(stratum).alias("stratum"), "quality", F.pmod(F.xxhash64("doc_id"), F.lit(2)).alias("half"), rules.alias("r"))
        .select("stratum", "quality", "half", "r.*")
    )
    labelled = checkpointed(labelled, "labelled-statistics")
    proposed = (
        labelled.filter("half = 0")
        .groupBy("stratum", "rule")
        .agg(F.array_sort(F.array_distinct(F.percentile_approx("value", list(QUANTILES), 10_000))).alias("cutoffs"))
    )
    good = labelled.filter("half = 1 and quality = 1").join(proposed, ["stratum", "rule"])
    # A document's level is the number of cutoffs that it exceeds.
    levels = good.groupBy("stratum", "rule", "cutoffs", F.size(F.filter("cutoffs", lambda c: F.col("value") > c)).alias("level")).count()
    whole = Window.partitionBy("stratum", "rule")
    counted = levels.withColumn("n", F.sum("count").over(whole)).withColumn(
        "above", F.collect_list(F.struct("level", "count")).over(whole)
    )
    tested = (
        counted.select("stratum", "rule", "n", "above", F.posexplode("cutoffs").alias("place", "cutoff"))
        .distinct()
        .withColumn(
            "rejected",
            F.aggregate("above", F.lit(0).cast("long"), lambda s, x: s + F.when(x["level"] > F.col("place"), x["count"]).otherwise(0)),
        )
    )
    tests = tested.agg(F.count("*").alias("tests"))
    p_value = binomial_tail(F.col("rejected"), F.col("n"), risk / len(STATISTICS))
    return (
        tested.join(F.broadcast(tests))
        .filter(p_value <= error / F.col("tests"))
        .groupBy("stratum", "rule")
        .agg(F.min("cutoff").alias("cutoff"))
    )


def judge_documents(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = RISK, error: float = ERROR
) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id``, the counts of :func:`text_statistics`, ``base_failed`` (fewer than
    ten words, or over a fifth of them in repeated runs), ``broken_rules`` and ``kept``.
    Null text counts as empty and fails.  Repeated rows are judged one by one, and a
    document labelled twice counts with its worse label.
    """
    statistics = checkpointed(
        docs.select("doc_id", F.col(stratum), text_statistics(F.col("text")).alias("s")).select("doc_id", stratum, "s.*"),
        "text-statistics",
    )
    cutoffs = certified_cutoffs(statistics, labels, stratum, risk, error)
    by_stratum = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    judged = statistics.join(by_stratum, F.col(stratum).eqNullSafe(F.col("stratum")), "left")
    broken = F.array(*[F.when(F.expr(e) > F.col("cutoffs")[r], F.lit(r)) for r, e in STATISTICS.items()])
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "n_capitals",
        failed.alias("base_failed"),
        F.array_compact(broken).alias("broken_rules"),
    ).withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
