"""End-to-end pipelines: corpus cleaning, training-text preparation, ingest, the EDA tables.

``preprocess`` is the whole cleaning run as one lazy plan:

    drop blank -> keep first row per id -> trim -> estimate tokens
    -> keep 10..512 -> prompt template -> 80/10/10 split

The only shuffle over corpus rows is the dedup (an aggregation with a
map-side partial step); every other step is a projection or filter that Spark
fuses into the scan and aggregation stages.  ``run_preprocess`` writes the splits
and the seven stage counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from corpusmill.config import (
    CLUSTER,
    FUNNEL_METRICS,
    LOCAL,
    SAMPLE_RECORDS,
    SHARD_BYTES,
    SPLIT_NAMES,
    TRAINING_MAX_CHARS,
    TRAINING_MIN_CHARS,
    Profile,
)
from corpusmill.functions.text import (
    estimate_tokens,
    format_prompt,
    in_token_range,
    is_blank,
    min_chars_after_strip,
    normalize_text,
    truncate_chars,
)
from corpusmill.operators import stats as st
from corpusmill.operators.clean import project_records
from corpusmill.operators.order import take_first, take_first_matching
from corpusmill.operators.split import split_by_key, split_exact, split_random
from corpusmill.session import checkpointed
from corpusmill.sources.jsonl import FILE_ORDER, scan_records
from corpusmill.sources.sinks import export_shards, manifest_totals, write_ordered_jsonl, write_splits, write_stats


def summarize_keys(
    df: DataFrame, profile: Profile = CLUSTER, key: str = "id", text: str = "text", order_by="seq", only_kept_texts: bool = False
) -> DataFrame:
    """One row per key: its rows, its non-blank rows and its first non-blank row.

    ``_first`` holds the first non-blank row by ``order_by`` (the other columns,
    the trimmed text and ``total_tokens``); it is null when every row of the key
    is blank.  Blank rows take part only in the counts, so a blank copy never
    hides a good one, and the dedup happens before any length filter.  Trimming
    and the estimate are computed once per row before the shuffle and travel
    with it; the aggregation has a map-side partial step, so a key repeated
    across a large share of the corpus is collapsed inside each input task.  With
    ``only_kept_texts`` a text travels only if its length passes the filter (it is null
    otherwise): most bytes of a corpus are in texts that are too long to be kept.
    """
    ws = profile.whitespace
    trimmed = df.withColumn("_non_blank", ~is_blank(text, ws)).withColumn(text, normalize_text(text, ws))
    counted = trimmed.withColumn("total_tokens", estimate_tokens(text, ws, profile.factor, normalize=False))
    if only_kept_texts:
        kept = in_token_range("total_tokens", profile.min_tokens, profile.max_tokens)
        counted = counted.withColumn(text, F.when(kept, F.col(text)))
    others = [c for c in df.columns if c not in (key, text)]
    first = F.struct(*others, text, "total_tokens")
    return counted.groupBy(key).agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if("_non_blank").alias("non_blank_rows"),
        F.min_by(first, F.when(F.col("_non_blank"), _order_value(order_by))).alias("_first"),
    )


def _order_value(order_by):
    cols = _order_list(order_by)
    return F.col(cols[0]) if len(cols) == 1 else F.struct(*[F.col(c) for c in cols])


def _deduplicated(summary: DataFrame, key: str) -> DataFrame:
    return summary.filter(F.col("non_blank_rows") > 0).select(key, "_first.*")


def clean(
    df: DataFrame, profile: Profile = CLUSTER, key: str = "id", text: str = "text", order_by="seq", only_kept_texts: bool = False
) -> DataFrame:
    """Blank removal, dedup, normalisation and token estimate, before the length filter.

    The first non-blank row by ``order_by`` survives, which is also a valid "any
    row" and makes reruns agree.  Blank rows are dropped before the shuffle
    (the null test reaches the Parquet reader); they would only add to counts
    this function does not return.
    """
    non_blank = df.filter(~is_blank(text, profile.whitespace))
    return _deduplicated(summarize_keys(non_blank, profile, key, text, order_by, only_kept_texts), key)


def _order_list(order_by) -> list[str]:
    return [order_by] if isinstance(order_by, str) else list(order_by)


def _input(df: DataFrame, profile: Profile, key: str, text: str, order_by) -> DataFrame:
    order_cols = _order_list(order_by)
    if profile.limit is not None:
        df = take_first(df, profile.limit, order_cols[0])
    wanted = [c for c in dict.fromkeys([*order_cols, key, text, *profile.columns]) if c in df.columns]
    return df.select(*wanted)


def _template(deduplicated: DataFrame, profile: Profile, text: str) -> DataFrame:
    kept = deduplicated.filter(in_token_range("total_tokens", profile.min_tokens, profile.max_tokens))
    return kept.withColumn("formatted_text", format_prompt(text))


def _split(kept: DataFrame, method: str, profile: Profile, key: str, order_by) -> DataFrame:
    if method == "by_key":
        return split_by_key(kept, key, profile.seed, profile.weights)
    if method == "random":
        return split_random(kept, profile.seed, profile.weights)
    if method == "exact":
        return split_exact(checkpointed(kept), _order_list(order_by)[0], profile.seed, profile.weights)
    raise ValueError(f"unknown split method {method!r}")


def preprocess(
    df: DataFrame,
    profile: Profile = CLUSTER,
    key: str = "id",
    text: str = "text",
    order_by="seq",
    split: str | None = None,
    keep_order: bool = False,
) -> DataFrame:
    """The cleaned, templated and split records with the profile's columns and ``split``.

    ``split`` overrides the profile's split method: ``"by_key"``, ``"random"`` or
    ``"exact"``.  With ``keep_order`` the order columns are kept as well.
    """
    cleaned = clean(_input(df, profile, key, text, order_by), profile, key, text, order_by, only_kept_texts=True)
    kept = _template(cleaned, profile, text)
    out = _split(kept, split or profile.split, profile, key, order_by)
    columns = [*(_order_list(order_by) if keep_order else []), *profile.columns, "split"]
    return out.select(*columns)


def funnel_wide(df: DataFrame, profile: Profile = CLUSTER, key: str = "id", text: str = "text", order_by="seq") -> DataFrame:
    """Stage counts of a run (raw, non_blank, deduplicated, kept and per split by key)."""
    if profile.limit is not None:
        df = take_first(df, profile.limit, _order_list(order_by)[0])
    return st.funnel_counts(st.key_summary(df, profile, key, text, order_by), profile, key)


def run_preprocess(
    df: DataFrame,
    out_root: str,
    profile: Profile = CLUSTER,
    key: str = "id",
    text: str = "text",
    order_by="seq",
    split: str | None = None,
    stats_layout: str | None = None,
) -> dict:
    """Run the cleaning and write ``<out_root>/data/split=<name>/`` and ``<out_root>/stats/``.

    One scan and one shuffle: the per-key aggregation that picks each key's first
    non-blank row also counts the raw and non-blank rows, and the stage counts
    are observed on its output while the records are written.  The observation
    sits in the job's final stage, whose per-partition results Spark applies
    once even when tasks are retried, so the counts are exact; the split counts
    are observed on the very rows written.  (An exact split first stores the kept
    rows, observing the stage counts there.)

    ``stats_layout="long"`` writes seven (metric, value) rows; ``"wide"`` one
    object with stage counts, split sizes and token statistics.  The default is
    long for an exact mean and wide for a floored one, as the two runs report.
    With the long layout ``<out_root>/token_stats/`` holds the least, greatest and mean
    token estimate after deduplication.
    """
    spark = df.sparkSession
    method = split or profile.split
    summary = summarize_keys(_input(df, profile, key, text, order_by), profile, key, text, order_by, only_kept_texts=True)
    first_tokens = F.when(F.col("non_blank_rows") > 0, F.col("_first.total_tokens"))
    kept_flag = (F.col("non_blank_rows") > 0) & in_token_range(first_tokens, profile.min_tokens, profile.max_tokens)
    stages = Observation("stages")
    observed = summary.observe(
        stages,
        F.coalesce(F.sum("raw_rows"), F.lit(0)).alias("raw"),
        F.coalesce(F.sum("non_blank_rows"), F.lit(0)).alias("non_blank"),
        F.count_if(F.col("non_blank_rows") > 0).alias("deduplicated"),
        F.count_if(kept_flag).alias("kept"),
        F.sum(first_tokens).alias("token_sum"),
        F.min(first_tokens).alias("min_tokens"),
        F.max(first_tokens).alias("max_tokens"),
    )
    labeled = _split(_template(_deduplicated(observed, key), profile, text), method, profile, key, order_by)
    splits = Observation("splits")
    counted = labeled.observe(splits, *[F.count_if(F.col("split") == F.lit(n)).alias(n) for n in SPLIT_NAMES])
    data_path = f"{out_root}/data"
    write_splits(counted, data_path, profile.columns)
    got, per_split = stages.get, splits.get
    values = [int(got.get(m) or 0) for m in ("raw", "non_blank", "deduplicated", "kept")]
    values += [int(per_split.get(n) or 0) for n in SPLIT_NAMES]
    layout = stats_layout or ("long" if profile.mean == "exact" else "wide")
    if layout == "long":
        stats = spark.createDataFrame(list(zip(FUNNEL_METRICS, values)), "metric string, value bigint")
        mean = got["token_sum"] / values[2] if values[2] else None
        tokens = [(got.get("min_tokens"), got.get("max_tokens"), mean)]
        tokens = spark.createDataFrame(tokens, "min_tokens int, max_tokens int, avg_tokens double")
        write_stats(tokens, f"{out_root}/token_stats")
    else:
        dedup = values[2]
        mean = int(got["token_sum"]) // dedup if dedup and got.get("token_sum") is not None else None
        stats = spark.createDataFrame(
            [(*values, mean, got.get("min_tokens"), got.get("max_tokens"))],
            "total_raw bigint, after_null_removal bigint, after_deduplication bigint, after_token_filter bigint, "
            "train_samples bigint, val_samples bigint, test_samples bigint, mean_tokens bigint, min_tokens int, "
            "max_tokens int",
        )
    write_stats(stats, f"{out_root}/stats")
    return {"data": data_path, "stats": f"{out_root}/stats", "token_stats": f"{out_root}/token_stats", "funnel": dict(zip(FUNNEL_METRICS, values))}


def run_summary_row(spark: SparkSession, run: dict) -> DataFrame:
    """Stage counts and token statistics that :func:`run_preprocess` stored in the long layout, as one row."""
    stats = spark.read.schema("metric string, value bigint").json(run["stats"])
    columns = [F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m.split("_", 1)[1]) for m in FUNNEL_METRICS]
    tokens = spark.read.schema("min_tokens int, max_tokens int, avg_tokens double").json(run["token_stats"])
    return stats.agg(*columns).join(tokens)  # one row each


def preprocess_files(spark: SparkSession, folder: str, out_root: str, profile: Profile = CLUSTER) -> DataFrame:
    """Clean all JSON Lines files under ``folder`` into ``out_root``; returns the run's counts and token statistics.

    The first record of an id, by file path and place in the file, survives.  A line that
    is not a JSON object counts as a record without text.
    """
    run = run_preprocess(scan_records(spark, folder), out_root, profile, order_by=list(FILE_ORDER), stats_layout="long")
    return run_summary_row(spark, run)


def prepare_training_text(
    df: DataFrame,
    n: int = SAMPLE_RECORDS,
    order_by: str = "seq",
    text: str = "text",
    more_than: int = TRAINING_MIN_CHARS,
    max_chars: int = TRAINING_MAX_CHARS,
    **bucket_options,
) -> DataFrame:
    """The first ``n`` rows in order whose stripped text is long enough, each cut to ``max_chars``.

    Raw text, no dedup, trim or template: this is the text the trainer consumes.
    """
    chosen = take_first_matching(
        df.select(order_by, text), min_chars_after_strip(text, more_than), n, order_by, **bucket_options
    )
    return chosen.select(order_by, truncate_chars(text, max_chars).alias(text))


def eda_report(df: DataFrame, key: str = "id", text: str = "text", order_by="seq") -> DataFrame:
    """The tables behind the three report figures, in one long table.

    ``figure`` is ``stage_counts`` (cluster funnel), ``split_sizes`` (the local
    run's exact split, with percentages), ``token_histogram`` (50 bins of kept
    cluster estimates) or ``token_center`` (their mean and median).  Columns:
    figure, label, value, percent, lower, upper.  The texts are read once.
    """
    summary, local = st.key_summaries(df, (CLUSTER, LOCAL), key, text, order_by)
    wide = st.funnel_counts(summary, CLUSTER, key)
    stages = st.funnel_long(wide).filter(F.col("metric") < F.lit("05")).select(
        F.lit("stage_counts").alias("figure"),
        F.col("metric").alias("label"),
        F.col("value").cast("double").alias("value"),
    )
    splits = st.split_distribution(st.funnel_counts(local, LOCAL, key), "kept", LOCAL.weights).select(
        F.lit("split_sizes").alias("figure"),
        F.col("split").alias("label"),
        F.col("records").cast("double").alias("value"),
        "percent",
    )
    counts = st.token_value_counts(st.kept_first_tokens(summary, CLUSTER))
    hist = st.token_histogram(counts).select(
        F.lit("token_histogram").alias("figure"),
        F.format_string("%02d", F.col("bin")).alias("label"),
        F.col("rows").cast("double").alias("value"),
        "lower",
        "upper",
    )
    center = st.token_center(counts).select(
        F.lit("token_center").alias("figure"),
        F.inline(
            F.array(
                F.struct(F.lit("mean").alias("label"), F.col("mean_tokens").alias("value")),
                F.struct(F.lit("median").alias("label"), F.col("median_tokens").alias("value")),
            )
        ),
    )
    return (
        stages.unionByName(splits, allowMissingColumns=True)
        .unionByName(hist, allowMissingColumns=True)
        .unionByName(center, allowMissingColumns=True)
        .select("figure", "label", "value", "percent", "lower", "upper")
    )


def ingest_sample(
    df: DataFrame, out: str, n: int = SAMPLE_RECORDS, order_by: str = "seq", fields=("id", "text", "created")
) -> tuple[DataFrame, dict]:
    """Export the first ``n`` records in order as JSON Lines, then read back what was stored.

    Returns the exported records (order column and fields) and a report of the
    records, bytes and MiB found on storage.
    """
    first = take_first(df.select(order_by, *fields), n, order_by)
    write_ordered_jsonl(first, out, order_by, fields)
    return first, manifest_totals(df.sparkSession, out)


def ingest(
    df: DataFrame,
    path: str,
    limit: int | None = None,
    order_by: str = "seq",
    id_col: str = "id",
    text_col: str = "text",
    created_col: str = "created",
    target_bytes: int = SHARD_BYTES,
) -> tuple[DataFrame, dict]:
    """Export upstream records as ``id, text, created`` JSON Lines shards, all or nothing.

    Optionally keeps only the first ``limit`` records in order.  Returns the shard
    assignment and the records, bytes and MiB read back from storage.
    """
    records = project_records(df, id_col, text_col, created_col, keep=(order_by,))
    if limit is not None:
        records = take_first(records, limit, order_by)
    return export_shards(records, path, order_by, ("id", "text", "created"), target_bytes)
