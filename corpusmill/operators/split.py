"""Train / validation / test splits and leakage audits.

Three ways to split, from the most to the least scalable:

* :func:`split_by_key` hashes the id with the seed: no shuffle, no state, the
  same answer under any partitioning, and one id never lands in two splits.
* :func:`split_random` draws per row from ``rand(seed)``: one narrow pass, sizes
  approximate, and the draw follows the input partitioning.
* :func:`split_exact` cuts a seeded shuffle at exact sizes; it needs the global
  position of each row (see :mod:`corpusmill.operators.order`).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.config import SEED, SPLIT_NAMES, SPLIT_WEIGHTS
from corpusmill.functions.text import split_by_key_hash, split_label
from corpusmill.operators.order import ROWS_PER_BUCKET, seeded_positions


def _fractions(weights) -> list[Fraction]:
    fr = [w if isinstance(w, Fraction) else Fraction(str(w)) for w in weights]
    if any(f < 0 for f in fr) or sum(fr) <= 0:
        raise ValueError("split weights must be non-negative and sum to a positive value")
    total = sum(fr)
    return [f / total for f in fr]


def split_by_key(
    df: DataFrame, key: str = "id", seed: int = SEED, weights=SPLIT_WEIGHTS, names=SPLIT_NAMES, out: str = "split"
) -> DataFrame:
    """Assign each row a split that is a function of its key and the seed only."""
    return df.withColumn(out, split_by_key_hash(key, seed, weights, names))


def split_random(
    df: DataFrame, seed: int = SEED, weights=SPLIT_WEIGHTS, names=SPLIT_NAMES, out: str = "split"
) -> DataFrame:
    """Draw a split for every row independently with the given weights.

    One ``rand(seed)`` draw per row is taken into a column first, so every
    threshold compares the same draw.  The generator is seeded per partition, so
    the draw may change when the input is partitioned differently; persist the
    result if it is used twice.
    """
    fr = _fractions(weights)
    draw = F.col("_draw")
    cum, expr = Fraction(0), None
    for f, name in zip(fr[:-1], names):
        cum += f
        cond = draw < F.lit(float(cum))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    label = expr.otherwise(F.lit(names[len(fr) - 1])) if expr is not None else F.lit(names[0])
    return df.withColumn("_draw", F.rand(seed)).withColumn(out, label).drop("_draw")


def exact_split_sizes(n: int, weights=SPLIT_WEIGHTS) -> list[int]:
    """Sizes of an exact split of n rows: floor of each cumulative share, the last taking the rest."""
    fr = _fractions(weights)
    cuts, cum = [], Fraction(0)
    for f in fr[:-1]:
        cum += f
        cuts.append(int(cum * n))
    bounds = [0, *cuts, n]
    return [bounds[i + 1] - bounds[i] for i in range(len(fr))]


def split_exact(
    df: DataFrame,
    key: str = "seq",
    seed: int = SEED,
    weights=SPLIT_WEIGHTS,
    names=SPLIT_NAMES,
    out: str = "split",
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Shuffle by seed and key, then cut at exact sizes; the last split takes the remainder.

    With weights 0.8/0.1/0.1 the cuts fall at ``floor(0.8 n)`` and
    ``floor(0.9 n)``, computed in exact rationals.
    """
    shuffled, n = seeded_positions(df, key, seed, "_pos", rows_per_bucket)
    sizes = exact_split_sizes(n, weights)
    cuts, running = [], 0
    for s in sizes[:-1]:
        running += s
        cuts.append(running)
    return shuffled.withColumn(out, split_label("_pos", cuts, names)).drop("_pos")


def _split_mask(split: str, names=SPLIT_NAMES):
    expr = None
    for i, name in enumerate(names):
        cond = F.col(split) == F.lit(name)
        expr = F.when(cond, F.lit(1 << i)) if expr is None else expr.when(cond, F.lit(1 << i))
    return expr.otherwise(F.lit(0))


def split_leakage(df: DataFrame, key: str = "id", split: str = "split") -> DataFrame:
    """Keys whose rows fall in more than one split, with the number of splits and rows.

    Splits are folded into a bit mask, so one hash aggregation with a map-side
    partial step suffices even for a very frequent key.
    """
    return (
        df.groupBy(key)
        .agg(F.bit_or(_split_mask(split)).alias("_mask"), F.count(F.lit(1)).alias("rows"))
        .select(key, F.bit_count("_mask").cast("int").alias("splits"), "rows")
        .filter(F.col("splits") >= 2)
    )


def split_leakage_by_text(df: DataFrame, text: str = "text", key: str = "id", split: str = "split") -> DataFrame:
    """Texts held by rows in more than one split, with the number of splits and distinct keys.

    Rows are grouped by the SHA-256 digest of the text alone; only the texts that leak
    are fetched afterwards.  ``df`` is read twice, so it should be a stored table.
    """
    digest = F.unhex(F.sha2(F.col(text), 256))
    leaking = (
        df.select(digest.alias("_digest"), key, split)
        .groupBy("_digest")
        .agg(F.bit_or(_split_mask(split)).alias("_mask"), F.count_distinct(key).alias("ids"))
        .select("_digest", F.bit_count("_mask").cast("int").alias("splits"), "ids")
        .filter(F.col("splits") >= 2)
    )
    held = df.select(digest.alias("_digest"), text).join(leaking, "_digest")
    return held.groupBy("_digest", "splits", "ids").agg(F.any_value(text).alias(text)).select(text, "splits", "ids")
