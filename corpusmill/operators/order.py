"""Order-dependent operators: global positions, running sums, first-n, seeded order.

DataFrames have no row order, so every operator here takes the column(s) that
define it (``seq`` for the posts table).  Global positions are computed without
funnelling the corpus through one task:

1. rows are cut into contiguous ranges ("buckets") of the order key, using
   approximate quantiles frozen as literals, so a bucket never depends on how the
   input happens to be partitioned;
2. a tiny per-bucket total is prefix-summed (one row per bucket);
3. inside each bucket a window running sum adds the rows before it.

Only the bucket totals (a bounded number of small rows) are ever seen by a
single task.  Buckets are balanced because they come from quantiles of a unique
key; when a corpus needs more than 1,024 buckets, each quantile range is cut
into equal-width sub-ranges.  Keys that are not numbers have no quantiles; their
rows are range-partitioned by Spark and stored with the number of their range.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusmill.config import ACCUMULATION, MICRO_BATCH, SEED
from corpusmill.functions.text import seeded_hash
from corpusmill.session import checkpointed

ROWS_PER_BUCKET = 1_000_000
BYTES_PER_BUCKET = 256 * 1024 * 1024
COARSE_BUCKETS = 1024
MAX_BUCKETS = 1 << 20
QUANTILE_ACCURACY = 10_000


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _search_tree(c: Column, bounds: list, lo: int, hi: int) -> Column:
    """Bucket index in ``[lo, hi]``: the number of bounds that are <= c (binary search)."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2
    return F.when(c < F.lit(bounds[mid - 1]), _search_tree(c, bounds, lo, mid - 1)).otherwise(
        _search_tree(c, bounds, mid, hi)
    )


def _range_plan(
    df: DataFrame,
    col: str,
    rows_per_bucket: int,
    max_buckets: int,
    weight: Column | None = None,
    weight_per_bucket: int | None = None,
) -> tuple[int, Column, int, bool]:
    """Row count, bucket expression, bucket count and whether nulls occur.

    A first pass over the order column (and the optional weight) gives the row
    count and range; it fixes the number of buckets so a bucket holds about
    ``rows_per_bucket`` rows (and about ``weight_per_bucket`` of the weight).
    When more than one bucket is needed, a second pass finds approximate
    quantiles.  Up to 1,024 buckets are quantile
    ranges, found by a balanced comparison tree over literal boundaries, so the
    expression stays inside generated code.  Beyond that each quantile range is
    cut into equal-width sub-ranges.  Nulls go to bucket 0, values to those from 1 on.
    """
    c = F.col(col)
    aggs = [F.count(F.lit(1)).alias("n"), F.count(c).alias("non_null"), F.min(c).alias("lo"), F.max(c).alias("hi")]
    if weight is not None:
        aggs.append(F.sum(weight).alias("w"))
    row = df.agg(*aggs).first()
    n, non_null = int(row["n"]), int(row["non_null"])
    has_nulls = n > non_null
    needed = math.ceil(non_null / max(1, rows_per_bucket))
    if weight is not None and weight_per_bucket:
        needed = max(needed, math.ceil(int(row["w"] or 0) / weight_per_bucket))
    needed = max(1, min(max_buckets, needed))

    def nulls_first(expr: Column) -> Column:
        return F.when(c.isNull(), F.lit(0).cast("long")).otherwise(expr.cast("long") + 1)

    if needed == 1:
        return n, nulls_first(F.lit(0)), 1, has_nulls
    coarse_count = min(needed, COARSE_BUCKETS)
    probs = [j / coarse_count for j in range(1, coarse_count)]
    quantiles = df.agg(F.percentile_approx(c, probs, QUANTILE_ACCURACY).alias("q")).first()["q"] or []
    quantiles = [q for q in quantiles if q is not None]
    if needed <= COARSE_BUCKETS:
        bounds = sorted(set(quantiles))
        return n, nulls_first(_search_tree(c, bounds, 0, len(bounds))), len(bounds) + 1, has_nulls
    bounds = sorted(set(quantiles))
    per = math.ceil(needed / (len(bounds) + 1))
    lows = [row["lo"], *bounds]
    highs = [*bounds, row["hi"] + 1]
    coarse = _search_tree(c, bounds, 0, len(bounds))
    lo_c = F.element_at(F.array(*[F.lit(v) for v in lows]), coarse + 1)
    hi_c = F.element_at(F.array(*[F.lit(v) for v in highs]), coarse + 1)
    width = F.greatest((hi_c - lo_c).cast("double"), F.lit(1e-300))
    sub = F.least(F.floor((c - lo_c).cast("double") / width * F.lit(per)).cast("long"), F.lit(per - 1))
    return n, nulls_first(coarse.cast("long") * F.lit(per) + sub), (len(bounds) + 1) * per, has_nulls


def range_bucket(
    df: DataFrame,
    col: str,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    weight: Column | None = None,
    weight_per_bucket: int | None = None,
) -> tuple[int, Column]:
    """``(row_count, bucket_expression)`` for contiguous, balanced ranges of the numeric ``col``.

    The bucket expression is non-decreasing in ``col`` and built from literals
    only, so it gives the same bucket for a row however the input is partitioned.
    """
    n, expr, _, _ = _range_plan(df, col, rows_per_bucket, max_buckets, weight, weight_per_bucket)
    return n, expr


def _stored_ranges(
    df: DataFrame,
    order_cols: list[str],
    rows_per_bucket: int,
    weight: Column | None = None,
    weight_per_bucket: int | None = None,
) -> tuple[DataFrame, Column, int]:
    """``df`` cut into ranges of any sortable key: the stored rows, their bucket and the number of buckets.

    Spark samples the range bounds; storing the rows fixes them, so that every later
    job sees the same buckets.
    """
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.lit(0) if weight is None else weight).alias("w")).first()
    needed = max(1, math.ceil(row["n"] / max(1, rows_per_bucket)))
    if weight_per_bucket:
        needed = max(needed, math.ceil(int(row["w"] or 0) / weight_per_bucket))
    if needed == 1:
        return df, F.lit(0).cast("long"), 1
    ranged = df.repartitionByRange(needed, *order_cols).withColumn("_range", F.spark_partition_id().cast("long"))
    return checkpointed(ranged, "ranges"), F.col("_range"), needed


def _is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.NumericType)


def _within_bucket(tagged: DataFrame, order_cols: list[str], names: list[str]) -> DataFrame:
    before_row = Window.partitionBy("_bucket").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    return tagged.select(
        "*", *[F.coalesce(F.sum(f"_v_{n}").over(before_row), F.lit(0)).alias(f"_w_{n}") for n in names]
    )


def _bucket_totals(tagged: DataFrame, names: list[str]) -> list:
    """Per-bucket sums, collected; the caller guarantees a bounded number of buckets."""
    totals = tagged.groupBy("_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names]).collect()
    return sorted(totals, key=lambda r: r["_bucket"])


def _offsets_frame(spark, buckets_and_offsets: list[tuple], names: list[str], bucket_type=None) -> DataFrame:
    """The prefix offsets as a small table, marked for broadcast (its size is bounded by the caller)."""
    schema = T.StructType(
        [T.StructField("_bucket", bucket_type or T.LongType(), True)]
        + [T.StructField(f"_o_{n}", T.LongType(), False) for n in names]
    )
    return F.broadcast(spark.createDataFrame(buckets_and_offsets, schema))


def _sort_key(value):
    """Order Python values as Spark orders them ascending: nulls first, structs field by field."""
    if value is None:
        return (0,)
    if isinstance(value, tuple):
        return (1, tuple(_sort_key(v) for v in value))
    return (1, value)


def _prefix_offsets(totals: list, names: list[str], coarsen=lambda b: b) -> list[tuple]:
    """Exclusive prefix sums per (coarsened) bucket from ascending bucket totals."""
    running = [0] * len(names)
    seen: dict = {}
    for row in totals:
        key = coarsen(row["_bucket"])
        if key not in seen:
            seen[key] = tuple(running)
        running = [running[i] + int(row[f"_t_{n}"] or 0) for i, n in enumerate(names)]
    return [(key, *offsets) for key, offsets in seen.items()]


def with_prefix_sums(
    df: DataFrame,
    order_by,
    values: dict[str, Column],
    bucket: Column | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
    ordered_partitions: bool = False,
    bucket_weight: Column | None = None,
    weight_per_bucket: int | None = None,
) -> DataFrame:
    """Add, for each named value, its sum over all rows strictly before the row.

    ``bucket`` must be non-decreasing along ``order_by``.  By default it is a
    range of the first order column (see :func:`range_bucket`), or of all of them
    where the first is not a number: the bucket totals are collected, prefix-summed
    and broadcast back.  A caller-supplied bucket may have any number of values.  Up
    to ``MAX_BUCKETS`` totals are collected and broadcast the same way; more are
    prefix-summed by this function in turn and joined back.  Ties in ``order_by`` are
    broken arbitrarily but consistently within one evaluation.

    With ``ordered_partitions`` (default buckets only) every bucket is a partition
    of its own, numbered in order, so a writer fed from this frame emits files whose
    names sort in order.  ``bucket_weight`` sizes buckets by a per-row weight (bytes
    of payload, say) as well as by rows.
    """
    order_cols = _as_list(order_by)
    names = list(values)
    columns = df.columns
    bounded = bucket is None
    single = False
    if bounded and _is_numeric(df, order_cols[0]):
        _, bucket, n_buckets, has_nulls = _range_plan(
            df, order_cols[0], rows_per_bucket, max_buckets, bucket_weight, weight_per_bucket
        )
        single = n_buckets == 1 and not has_nulls
    elif bounded:
        df, bucket, n_buckets = _stored_ranges(df, order_cols, rows_per_bucket, bucket_weight, weight_per_bucket)
        single = n_buckets == 1
    tagged = df.withColumn("_bucket", bucket)
    for name in names:
        tagged = tagged.withColumn(f"_v_{name}", values[name].cast("long"))
    if single:
        within = _within_bucket(tagged, order_cols, names)
        return within.select(*columns, *[F.col(f"_w_{n}").alias(n) for n in names])
    if bounded:
        totals = _bucket_totals(tagged, names)
        offsets = _offsets_frame(df.sparkSession, _prefix_offsets(totals, names), names)
        if ordered_partitions:
            # The window keeps this layout only if it partitions by the very same column.
            tagged = tagged.withColumn("_bucket", F.col("_bucket").cast("int")).repartitionById(n_buckets + 1, "_bucket")
    else:
        offsets = _caller_offsets(tagged, names, rows_per_bucket)
    joined = _within_bucket(tagged, order_cols, names).join(offsets, "_bucket")
    return joined.select(*columns, *[(F.col(f"_o_{n}") + F.col(f"_w_{n}")).alias(n) for n in names])


def _caller_offsets(tagged: DataFrame, names: list[str], rows_per_bucket: int) -> DataFrame:
    """Prefix offsets of buckets whose number is unknown; the totals are stored, so the rows are read once."""
    sums = [F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names]
    totals = checkpointed(tagged.groupBy("_bucket").agg(*sums), "bucket-totals")
    if totals.count() <= MAX_BUCKETS:
        ordered = sorted(totals.collect(), key=lambda r: _sort_key(r["_bucket"]))
        return _offsets_frame(tagged.sparkSession, _prefix_offsets(ordered, names), names, tagged.schema["_bucket"].dataType)
    before = {f"_o_{n}": F.coalesce(F.col(f"_t_{n}"), F.lit(0)) for n in names}
    summed = with_prefix_sums(totals.withColumnRenamed("_bucket", "_key"), "_key", before, rows_per_bucket=rows_per_bucket)
    return summed.select(F.col("_key").alias("_bucket"), *before)


def with_position(
    df: DataFrame,
    order_by="seq",
    out: str = "pos",
    bucket: Column | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Number rows from 0 in ``order_by`` order without gaps."""
    return with_prefix_sums(df, order_by, {out: F.lit(1)}, bucket, rows_per_bucket, max_buckets)


def nth_smallest(
    df: DataFrame, col: str, n: int, rows_per_bucket: int = ROWS_PER_BUCKET, max_buckets: int = MAX_BUCKETS
):
    """The n-th smallest non-null value of ``col`` (1-based), or None when there are fewer rows.

    Bucket counts locate the range holding the n-th value; only that bucket's
    values are then ordered, so no task ever sorts more than about
    ``rows_per_bucket`` values.  The single column is persisted for the three
    small jobs, so a costly filter in ``df`` is evaluated once.
    """
    held = values = df.select(col).filter(F.col(col).isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if n <= 0 or values.count() < n:
            return None
        if _is_numeric(df, col):
            _, bucket = range_bucket(values, col, rows_per_bucket, max_buckets)
        else:
            values, bucket, _ = _stored_ranges(values, [col], rows_per_bucket)
        counts = values.groupBy(bucket.alias("b")).count().orderBy("b").collect()
        running = 0
        for row in counts:
            if running + row["count"] >= n:
                k = n - running
                inside = values.filter(bucket == F.lit(row["b"]))
                return inside.orderBy(col).limit(k).agg(F.max(col)).first()[0]
            running += row["count"]
        return None
    finally:
        held.unpersist()


def take_first(df: DataFrame, n: int, order_by: str = "seq", **bucket_options) -> DataFrame:
    """The ``n`` rows with the lowest ``order_by`` (all rows if fewer), unchanged.

    ``order_by`` must be unique, as an arrival sequence is.  The n-th value is
    found on the order column alone; the result is then a plain range filter,
    which the Parquet reader applies to row groups.
    """
    if n <= 0:
        return df.limit(0)
    cutoff = nth_smallest(df, order_by, n, **bucket_options)
    if cutoff is None:
        return df
    return df.filter(F.col(order_by) <= F.lit(cutoff))


def take_first_matching(df: DataFrame, predicate: Column, n: int, order_by: str = "seq", **bucket_options) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order among those passing ``predicate``.

    The predicate is tested on a range at the start of the order, which grows until
    enough rows pass; the order column alone tells where a range ends.  Rows far
    behind the last result are never tested, however large the corpus is.
    """
    if n <= 0:
        return df.limit(0)
    reach = 2 * n
    while (end := nth_smallest(df, order_by, reach, **bucket_options)) is not None:
        passing = df.filter(F.col(order_by) <= F.lit(end)).filter(predicate)
        cutoff = nth_smallest(passing, order_by, n, **bucket_options)
        if cutoff is not None:
            return df.filter(F.col(order_by) <= F.lit(cutoff)).filter(predicate)
        reach *= 4
    return take_first(df.filter(predicate), n, order_by, **bucket_options)


HASH_BITS = 16


def seeded_positions(
    df: DataFrame,
    key: str = "seq",
    seed: int = SEED,
    out: str = "pos",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> tuple[DataFrame, int]:
    """Positions in seeded pseudo-random order, and the row count.

    One job counts rows per 16-bit prefix of the seeded hash (at most 65,536
    small rows).  Adjacent prefixes are then merged into buckets of about
    ``rows_per_bucket`` rows, their offsets broadcast, and rows are numbered
    within their bucket.  The hash prefixes are uniform, so buckets are balanced.
    """
    hashed = df.withColumn("_h", seeded_hash(key, seed))
    fine = F.shiftright(F.col("_h"), 64 - HASH_BITS)
    tagged = hashed.withColumn("_bucket", fine.cast("long")).withColumn(f"_v_{out}", F.lit(1).cast("long"))
    totals = _bucket_totals(tagged, [out])
    n = sum(int(r[f"_t_{out}"] or 0) for r in totals)
    wanted = max(1, math.ceil(n / max(1, rows_per_bucket)))
    shift = HASH_BITS - min(HASH_BITS, max(0, math.ceil(math.log2(wanted))))
    offsets = _offsets_frame(df.sparkSession, _prefix_offsets(totals, [out], lambda b: b >> shift), [out])
    coarse = tagged.withColumn("_bucket", F.shiftright(F.col("_bucket"), shift))
    joined = _within_bucket(coarse, ["_h", key], [out]).join(offsets, "_bucket")
    ranked = joined.select(*df.columns, (F.col(f"_o_{out}") + F.col(f"_w_{out}")).alias(out))
    return ranked, n


def seeded_shuffle(
    df: DataFrame,
    key: str = "seq",
    seed: int = SEED,
    out: str = "pos",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Positions 0..n-1 in a pseudo-random order fixed by ``seed`` and ``key`` alone.

    Rows are ordered by a seeded 64-bit hash of the key (ties broken by the key),
    so the permutation does not depend on partitioning or file layout.
    """
    return seeded_positions(df, key, seed, out, rows_per_bucket)[0]


def assign_batches(
    df: DataFrame, pos: str = "pos", batch: int = MICRO_BATCH, accumulation: int = ACCUMULATION
) -> DataFrame:
    """Label positioned rows with micro-batch and optimizer step."""
    return df.withColumn("micro_batch", F.expr(f"`{pos}` div {int(batch)}").cast("long")).withColumn(
        "step", F.expr(f"`{pos}` div {int(batch * accumulation)}").cast("long")
    )


def training_steps(df: DataFrame, chars: Column | str = "chars", order_by: str = "seq") -> DataFrame:
    """Rows, characters and first and last order value per optimizer step.

    Expects the columns added by :func:`assign_batches` and the length of each text.
    One aggregation keyed by step; a step holds at most ``batch * accumulation`` rows.
    """
    return df.groupBy("step").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(chars), F.lit(0)).cast("long").alias("chars"),
        F.min(order_by).alias("first_seq"),
        F.max(order_by).alias("last_seq"),
    )
