"""A new order for every pass over the training rows, without sorting them again.

Rows that are numbered from 0 without gaps need no sort to be shuffled: a keyed
permutation of the numbers 0..n-1 gives each row its new place from its old one alone.
The permutation is a Feistel network over the smallest square of at least n numbers.  A
number that it sends to n or beyond is sent on until it falls below n, which keeps the
mapping one to one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusmill.config import SEED

ROUNDS = 6


def _scatter(value: Column, side: int, key: Column) -> Column:
    """A permutation of 0..side**2-1 that ``key`` chooses."""
    low = value % side
    halves = F.struct(((value - low) / side).cast("long").alias("a"), low.alias("b"))

    def swap(x: Column, number: Column) -> Column:
        moved = (x["a"] + F.pmod(F.xxhash64(key, number, x["b"]), F.lit(side).cast("long"))) % side
        return F.struct(x["b"].alias("a"), moved.alias("b"))

    return F.aggregate(F.array(*[F.lit(k) for k in range(ROUNDS)]), halves, swap, lambda x: x["a"] * side + x["b"])


def _longest_detour(spark: SparkSession, n: int, side: int, keys: list[int]) -> int:
    """How often a number that left 0..n-1 must be sent on, at most, to come back.

    Follows all numbers from n on, fewer than ``2 * sqrt(n) + 1`` a key.  Those still outside
    after a step lie among those outside before it, so once their number stays the same
    they only lead to each other and no number below n ever meets them.
    """
    outside = spark.range(n, side * side).select(F.explode(F.array(*[F.lit(k).cast("long") for k in keys])).alias("key"), "id")
    left, steps = outside.count(), 0
    while left:
        outside = outside.select("key", _scatter(F.col("id"), side, F.col("key")).alias("id")).filter(F.col("id") >= n)
        before, left = left, outside.count()
        if left == before:
            break
        steps += 1
    return steps


def epoch_orders(df: DataFrame, n: int, epochs: int, seed: int = SEED, pos: str = "pos") -> DataFrame:
    """Every row once per epoch, with ``epoch`` (from 0) and its place in that epoch in ``pos``.

    ``df`` has ``n`` rows whose ``pos`` are 0..n-1; within an epoch the new places are 0..n-1
    again, each once.  They depend on the seed, the epoch, ``n`` and the old place only.
    Nothing is shuffled.
    """
    side = math.isqrt(max(n - 1, 0)) + 1
    keys = [seed * 1_000_003 + epoch for epoch in range(epochs)]
    steps = _longest_detour(df.sparkSession, n, side, keys)
    key = F.lit(keys[0]).cast("long") + F.col("epoch")
    place = _scatter(F.col(pos).cast("long"), side, key)
    if steps:
        place = F.aggregate(
            F.sequence(F.lit(1), F.lit(steps)), place, lambda v, _: F.when(v < n, v).otherwise(_scatter(v, side, key))
        )
    repeated = df.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1))))
    return repeated.withColumn(pos, place)
