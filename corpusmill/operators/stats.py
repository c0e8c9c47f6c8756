"""Run statistics: stage funnels, token statistics, split sizes, histograms, profiles.

The stage counts of a cleaning run all follow from one aggregation keyed by id
(:func:`key_summary`): rows, non-blank rows and the token estimate of the first
non-blank row.  Its buffers are fixed-width, so Spark runs it as a code-generated
hash aggregation with a map-side partial step: only one small record per id and
input task crosses the shuffle, whatever the size of the texts.

Length distributions are computed on value counts of the token estimate.  Kept
estimates lie in ``10..512``, so that table has at most 503 rows and exact
medians and histograms over it cost nothing.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpusmill.config import CLUSTER, FUNNEL_METRICS, SPLIT_NAMES, Profile
from corpusmill.functions.text import (
    clip_tokens,
    estimate_tokens,
    in_token_range,
    is_blank,
    split_by_key_hash,
)
from corpusmill.session import checkpointed

QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _order_value(order_by) -> Column:
    cols = [order_by] if isinstance(order_by, str) else list(order_by)
    return F.col(cols[0]) if len(cols) == 1 else F.struct(*[F.col(c) for c in cols])


def count_records(df: DataFrame) -> DataFrame:
    """One row with the number of records."""
    return df.agg(F.count(F.lit(1)).alias("records"))


def key_summary(
    df: DataFrame,
    profile: Profile = CLUSTER,
    key: str = "id",
    text: str = "text",
    order_by="seq",
    group_by: tuple[str, ...] = (),
) -> DataFrame:
    """One row per key (within ``group_by``): raw rows, non-blank rows, first non-blank tokens.

    The first non-blank row is the one with the lowest ``order_by``; its token
    estimate decides whether the key survives the length filter.
    """
    return df.groupBy(*group_by, key).agg(*_summary(profile, text, order_by))


def _summary(profile: Profile, text: str, order_by, suffix: str = "") -> list[Column]:
    non_blank = ~is_blank(text, profile.whitespace)
    tokens = estimate_tokens(text, profile.whitespace, profile.factor)
    return [
        F.count(F.lit(1)).alias(f"raw_rows{suffix}"),
        F.count_if(non_blank).alias(f"non_blank_rows{suffix}"),
        F.min_by(tokens, F.when(non_blank, _order_value(order_by))).alias(f"first_tokens{suffix}"),
    ]


def key_summaries(df: DataFrame, profiles, key: str = "id", text: str = "text", order_by="seq") -> list[DataFrame]:
    """:func:`key_summary` under each of several profiles, from one stored pass over the texts."""
    aggs = [c for i, profile in enumerate(profiles) for c in _summary(profile, text, order_by, f"_{i}")]
    stored = checkpointed(df.groupBy(key).agg(*aggs), "key-summaries")
    names = ("raw_rows", "non_blank_rows", "first_tokens")
    return [stored.select(key, *[F.col(f"{n}_{i}").alias(n) for n in names]) for i in range(len(profiles))]


def _kept(profile: Profile) -> Column:
    return (F.col("non_blank_rows") > 0) & in_token_range("first_tokens", profile.min_tokens, profile.max_tokens)


def funnel_counts(summary: DataFrame, profile: Profile = CLUSTER, key: str = "id", group_by=()) -> DataFrame:
    """Wide stage counts from :func:`key_summary`, with per-split counts of kept keys."""
    split = split_by_key_hash(key, profile.seed, profile.weights)
    aggs = [
        F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("long").alias("raw"),
        F.coalesce(F.sum("non_blank_rows"), F.lit(0)).cast("long").alias("non_blank"),
        F.count_if(F.col("non_blank_rows") > 0).alias("deduplicated"),
        F.count_if(_kept(profile)).alias("kept"),
    ]
    aggs += [F.count_if(_kept(profile) & (split == F.lit(name))).alias(name) for name in SPLIT_NAMES]
    return summary.groupBy(*group_by).agg(*aggs)


def funnel_long(wide: DataFrame) -> DataFrame:
    """The seven (metric, value) rows of a wide funnel."""
    sources = ["raw", "non_blank", "deduplicated", "kept", *SPLIT_NAMES]
    renamed = wide.select(*[F.col(s).cast("long").alias(m) for s, m in zip(sources, FUNNEL_METRICS)])
    return renamed.unpivot([], list(FUNNEL_METRICS), "metric", "value")


def stage_funnel(df: DataFrame, profile: Profile = CLUSTER, key: str = "id", text: str = "text", order_by="seq") -> DataFrame:
    """The seven stage counts of a cleaning run as (metric, value) rows, split by key."""
    return funnel_long(funnel_counts(key_summary(df, profile, key, text, order_by), profile, key))


def stage_funnel_by_source(
    df: DataFrame, profile: Profile = CLUSTER, source: str = "source", key: str = "id", text: str = "text", order_by="seq"
) -> DataFrame:
    """Stage counts per source; dedup happens within a source only."""
    summary = key_summary(df, profile, key, text, order_by, group_by=(source,))
    return funnel_counts(summary, profile, key, group_by=(source,)).select(
        source, "raw", "non_blank", "deduplicated", "kept"
    )


def stage_removals(wide: DataFrame) -> DataFrame:
    """Rows removed at each cleaning stage and their share of that stage's input."""

    def stage(name: str, before: str, after: str) -> Column:
        removed = (F.col(before) - F.col(after)).cast("long")
        share = F.when(F.col(before) > 0, removed / F.col(before))
        return F.struct(F.lit(name).alias("stage"), removed.alias("removed"), share.cast("double").alias("share"))

    return wide.select(
        F.inline(
            F.array(
                stage("null_removal", "raw", "non_blank"),
                stage("deduplication", "non_blank", "deduplicated"),
                stage("length_filter", "deduplicated", "kept"),
            )
        )
    )


def token_stats(summary: DataFrame, mean: str = "exact") -> DataFrame:
    """Minimum, maximum and mean token estimate over deduplicated rows, before the length filter.

    ``mean="exact"`` gives a double; ``"floor"`` the floored integer mean.  No rows
    gives a row of nulls.
    """
    rows = summary.filter(F.col("non_blank_rows") > 0)
    if mean == "exact":
        return rows.agg(
            F.min("first_tokens").alias("min_tokens"),
            F.max("first_tokens").alias("max_tokens"),
            F.avg("first_tokens").cast("double").alias("avg_tokens"),
        )
    return rows.agg(
        F.sum("first_tokens").alias("_s"),
        F.count("first_tokens").alias("_c"),
        F.min("first_tokens").alias("min_tokens"),
        F.max("first_tokens").alias("max_tokens"),
    ).select(
        F.when(F.col("_c") > 0, F.expr("_s div _c")).cast("long").alias("mean_tokens"), "min_tokens", "max_tokens"
    )


def _cut_expr(n: Column, share: Fraction) -> Column:
    return (n * F.lit(share.numerator)).cast("long") / F.lit(share.denominator)


def exact_split_columns(n: Column, weights) -> list[Column]:
    """Exact split sizes as columns: floor of each cumulative share of n, the last taking the rest."""
    fr = [w if isinstance(w, Fraction) else Fraction(str(w)) for w in weights]
    total = sum(fr)
    cuts, cum = [], Fraction(0)
    for f in fr[:-1]:
        cum += f / total
        cuts.append(F.floor(_cut_expr(n, cum)).cast("long") if cum != 1 else n.cast("long"))
    bounds = [F.lit(0).cast("long"), *cuts, n.cast("long")]
    return [bounds[i + 1] - bounds[i] for i in range(len(fr))]


def run_summary(summary: DataFrame, profile: Profile) -> DataFrame:
    """One-row statistics object: stage counts, exact split sizes and token statistics."""
    kept = _kept(profile)
    base = summary.agg(
        F.coalesce(F.sum("raw_rows"), F.lit(0)).cast("long").alias("total_raw"),
        F.coalesce(F.sum("non_blank_rows"), F.lit(0)).cast("long").alias("after_null_removal"),
        F.count_if(F.col("non_blank_rows") > 0).alias("after_deduplication"),
        F.count_if(kept).alias("after_token_filter"),
        F.sum(F.when(F.col("non_blank_rows") > 0, F.col("first_tokens"))).alias("_s"),
        F.min(F.when(F.col("non_blank_rows") > 0, F.col("first_tokens"))).alias("min_tokens"),
        F.max(F.when(F.col("non_blank_rows") > 0, F.col("first_tokens"))).alias("max_tokens"),
    )
    sizes = exact_split_columns(F.col("after_token_filter"), profile.weights)
    return base.select(
        "total_raw",
        "after_null_removal",
        "after_deduplication",
        "after_token_filter",
        sizes[0].alias("train_samples"),
        sizes[1].alias("val_samples"),
        sizes[2].alias("test_samples"),
        F.when(F.col("after_deduplication") > 0, F.expr("_s div after_deduplication")).cast("long").alias("mean_tokens"),
        F.col("min_tokens").cast("int"),
        F.col("max_tokens").cast("int"),
    )


def split_distribution(wide: DataFrame, count_col: str = "after_token_filter", weights=None) -> DataFrame:
    """Count and percentage (one decimal, half up, exact) of each split of an exact split."""
    weights = weights if weights is not None else CLUSTER.weights
    n = F.col(count_col).cast("long")
    sizes = exact_split_columns(n, weights)
    rows = [
        F.struct(
            F.lit(name).alias("split"),
            size.alias("records"),
            F.when(n > 0, F.floor((size * F.lit(2000) + n) / (n * F.lit(2))) / F.lit(10.0)).alias("percent"),
        )
        for name, size in zip(SPLIT_NAMES, sizes)
    ]
    return wide.select(F.inline(F.array(*rows)))


def token_value_counts(tokens: DataFrame, col: str = "total_tokens") -> DataFrame:
    """Number of rows per token value (a small table for bounded estimates)."""
    return tokens.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("t")).agg(F.count(F.lit(1)).alias("c"))


def token_histogram(value_counts: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins over the data's own range; the maximum lands in the last bin.

    ``bin = min((t - lo) * bins div (hi - lo), bins - 1)`` in exact integers.  When
    every value is equal the range is widened by 0.5 on each side and all rows
    land in the middle bin.  Empty bins are listed with 0; no input gives no rows.
    """
    everything = Window.partitionBy()
    ranged = value_counts.select(
        "t", "c", F.min("t").over(everything).alias("lo"), F.max("t").over(everything).alias("hi")
    )
    binned = ranged.select(
        F.when(
            F.col("hi") > F.col("lo"),
            F.least(F.expr(f"((t - lo) * {bins}) div (hi - lo)"), F.lit(bins - 1)),
        )
        .otherwise(F.lit(bins // 2))
        .cast("int")
        .alias("bin"),
        "c",
    ).groupBy("bin").agg(F.sum("c").alias("rows"))
    frame = value_counts.agg(F.min("t").alias("lo"), F.max("t").alias("hi")).filter(F.col("lo").isNotNull())
    width = F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")).cast("double")).otherwise(F.lit(1.0))
    start = F.when(F.col("hi") > F.col("lo"), F.col("lo").cast("double")).otherwise(F.col("lo") - F.lit(0.5))
    all_bins = frame.select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), start.alias("_start"), width.alias("_width")
    )
    return (
        all_bins.join(binned, "bin", "left")
        .select(
            F.col("bin").cast("int"),
            (F.col("_start") + F.col("bin") * F.col("_width") / F.lit(bins)).alias("lower"),
            (F.col("_start") + (F.col("bin") + 1) * F.col("_width") / F.lit(bins)).alias("upper"),
            F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        )
    )


def token_center(value_counts: DataFrame) -> DataFrame:
    """Exact mean and median of the values described by a value-count table."""
    ordered = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    cum = value_counts.select(
        "t",
        "c",
        F.sum("c").over(ordered).alias("cum"),
        F.sum("c").over(everything).alias("n"),
    )
    k1 = F.expr("(n + 1) div 2")
    k2 = F.expr("(n div 2) + 1")

    def at(k: Column) -> Column:
        return F.max(F.when((F.col("cum") - F.col("c") < k) & (k <= F.col("cum")), F.col("t")))

    return cum.agg(
        (F.sum(F.col("t") * F.col("c")) / F.sum("c")).cast("double").alias("mean_tokens"),
        ((at(k1) + at(k2)) / F.lit(2.0)).cast("double").alias("median_tokens"),
    )


def kept_first_tokens(summary: DataFrame, profile: Profile = CLUSTER) -> DataFrame:
    """Token estimates of the keys that survive the length filter."""
    return summary.filter(_kept(profile)).select(F.col("first_tokens").alias("total_tokens"))


def clipped_first_tokens(summary: DataFrame, profile: Profile = CLUSTER) -> DataFrame:
    """Token estimates of all deduplicated keys, clamped into the length range."""
    return summary.filter(F.col("non_blank_rows") > 0).select(
        clip_tokens("first_tokens", profile.min_tokens, profile.max_tokens).alias("total_tokens")
    )


def corpus_profile(
    df: DataFrame,
    profile: Profile = CLUSTER,
    by: str | None = None,
    key: str = "id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Dataset-card figures: records, non-blank records, distinct keys and sources, token range and mean.

    Token figures cover the non-blank rows, with no dedup.
    """
    non_blank = ~is_blank(text, profile.whitespace)
    tokens = F.when(non_blank, estimate_tokens(text, profile.whitespace, profile.factor))
    aggs = [
        F.count(F.lit(1)).alias("records"),
        F.count_if(non_blank).alias("non_blank"),
        F.count_distinct(F.col(key)).alias("distinct_ids"),
    ]
    if by is None:
        aggs.append(F.count_distinct(F.col(source)).alias("distinct_sources"))
    aggs += [
        F.min(tokens).alias("min_tokens"),
        F.max(tokens).alias("max_tokens"),
        F.avg(tokens).cast("double").alias("avg_tokens"),
    ]
    grouped = df.groupBy(by) if by is not None else df.groupBy()
    return grouped.agg(*aggs)


def approx_token_quantiles(
    df: DataFrame, profile: Profile = CLUSTER, text: str = "text", quantiles=QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of the token estimate over non-blank rows, in one pass.

    ``percentile_approx`` with the given accuracy keeps each rank within
    ``n / accuracy`` of the exact one and always returns a value from the data.
    """
    tokens = estimate_tokens(text, profile.whitespace, profile.factor)
    pct = df.filter(~is_blank(text, profile.whitespace)).agg(
        F.percentile_approx(tokens, list(quantiles), accuracy).alias("p")
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return pct.select(
        F.inline(
            F.transform(
                qs, lambda q, i: F.struct(q.alias("q"), F.element_at(F.col("p"), i + 1).cast("int").alias("tokens"))
            )
        )
    )


def approx_distinct_keys(df: DataFrame, profile: Profile = CLUSTER, key: str = "id", text: str = "text", rsd: float = 0.01) -> DataFrame:
    """Exact non-blank row count, HyperLogLog++ estimate of distinct keys, and the implied duplicate share."""
    return (
        df.filter(~is_blank(text, profile.whitespace))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, rsd).alias("distinct_ids"))
        .select(
            "rows",
            "distinct_ids",
            F.when(F.col("rows") > 0, F.lit(1.0) - F.col("distinct_ids") / F.col("rows")).alias("duplicate_share"),
        )
    )


def estimate_profile_diff(df: DataFrame, text: str = "text", order_by: str = "seq", lo: int = 10, hi: int = 512) -> DataFrame:
    """Rows whose token estimate differs between the space-only and the any-white-space rules."""
    cluster = estimate_tokens(text, "space")
    local = estimate_tokens(text, "unicode")
    return (
        df.filter(F.col(text).isNotNull())
        .select(order_by, cluster.alias("cluster_tokens"), local.alias("local_tokens"))
        .filter(F.col("cluster_tokens") != F.col("local_tokens"))
        .select(
            order_by,
            "cluster_tokens",
            "local_tokens",
            F.coalesce(in_token_range("cluster_tokens", lo, hi), F.lit(False)).alias("kept_cluster"),
            F.coalesce(in_token_range("local_tokens", lo, hi), F.lit(False)).alias("kept_local"),
        )
    )
