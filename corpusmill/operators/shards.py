"""Cutting an ordered corpus into shards exactly as one sequential writer would.

The writer fills a buffer and flushes it as soon as it holds the target size, so where a
shard begins depends on where the one before it began.  To find all cuts in parallel, the
running size of the corpus is cut into ranges of equal width.  For each place at which a
shard may be due when a range begins, one task follows the cuts through its range and notes
where the next shard is due after it.  These tables are small, as most chains of cuts soon
meet.  One pass over them, range by range, tells where a shard really is due in each, and
then every range finds its own cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusmill.config import SHARD_BYTES
from corpusmill.operators.order import with_prefix_sums
from corpusmill.session import checkpointed
from corpusmill.shipping import ship_package

#: A range spans at least so many shards, and there are at most so many ranges.
SHARDS_PER_RANGE = 64
MAX_RANGES = 4096
#: Up to so many shards, where they begin is broadcast (24 bytes each); beyond, it is joined.
MAX_BROADCAST_SHARDS = 1 << 20


def _follow(starts: np.ndarray, first: np.ndarray, target: int) -> tuple[np.ndarray, np.ndarray]:
    """Follow the cuts from each record ``first`` to the end of ``starts``: where the next shard is due, and the number of cuts."""
    at, cuts = first.copy(), np.ones(len(first), np.int64)
    going = np.arange(len(first))
    while len(going):
        after = np.searchsorted(starts, starts[at[going]] + target)
        going, after = going[after < len(starts)], after[after < len(starts)]
        at[going] = after
        cuts[going] += 1
    return starts[at] + target, cuts


def _jumps(starts: np.ndarray, begin: int, target: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(last place, due after the range, cuts): a shard due up to that place, and after the row before, leads there.

    A shard is due less than ``target`` after the range begins.
    """
    first = np.arange(min(len(starts), np.searchsorted(starts, begin + target) + 1))
    due, cuts = _follow(starts, first, target)
    last = np.r_[(due[1:] != due[:-1]) | (cuts[1:] != cuts[:-1]), True]
    return starts[first][last], due[last], cuts[last]


def _shard_starts(before: DataFrame, total: int, target: int) -> DataFrame:
    """For each stretch of ``target`` bytes, the last shard that begins before its end, and where (``cell, start, shard``).

    ``before`` holds the size of the corpus before each record.
    """
    width = target * max(SHARDS_PER_RANGE, -(-total // (target * MAX_RANGES)))
    ranged = before.select("before", F.expr(f"before div {width}").alias("part"))

    def jumps(key: tuple, rows: pa.Table) -> pa.Table:
        part = key[0].as_py()
        upto, due, cuts = _jumps(np.unique(rows["before"].to_numpy()), part * width, target)
        return pa.table({"part": np.full(len(upto), part), "upto": upto, "due": due, "cuts": cuts})

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows are sorted by range and place, and a range may go on in the next batch.
        due, shard, last, begun = 0, 0, -1, False
        for batch in batches:
            part, upto, after, cuts = (c.to_numpy() for c in batch.columns)
            entered = []
            for begin, end in zip(edges := [0, *(1 + np.flatnonzero(np.diff(part))), len(part)], edges[1:]):
                if end > begin and part[begin] != last:
                    last, begun = int(part[begin]), False
                    entered.append((last, due, shard))
                row = begin + np.searchsorted(upto[begin:end], due)
                if row < end and not begun:
                    due, shard, begun = int(after[row]), shard + int(cuts[row]), True
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in entered], pa.int64()) for i in range(3)], ["part", "due", "first"])

    def cut(key: tuple, rows: pa.Table) -> pa.Table:
        starts = np.unique(rows["before"].to_numpy())
        due, first = rows["due"][0].as_py(), rows["first"][0].as_py()
        cuts = [-1]  # the shard that the range begins in
        while (at := np.searchsorted(starts, due)) < len(starts):
            cuts.append(int(starts[at]))
            due = cuts[-1] + target
        cell = np.arange(key[0].as_py() * width // target, int(starts[-1]) // target + 1)
        number = np.searchsorted(cuts, (cell + 1) * target) - 1
        return pa.table({"cell": cell, "start": np.array(cuts)[number], "shard": number + first - 1})

    table = ranged.groupBy("part").applyInArrow(jumps, "part long, upto long, due long, cuts long")
    entries = table.coalesce(1).sortWithinPartitions("part", "upto").mapInArrow(walk, "part long, due long, first long")
    # At most ``MAX_RANGES`` rows are broadcast here.
    known = ranged.join(F.broadcast(entries), "part")
    return known.groupBy("part").applyInArrow(cut, "cell long, start long, shard long")


def assign_shards(
    df: DataFrame, order_by="seq", size: Column | str = "bytes", target_bytes: int = SHARD_BYTES, out: str = "shard", **bucket_options
) -> DataFrame:
    """Group consecutive records into shards of about ``target_bytes``, numbered from 0 without gaps.

    A shard ends with the record that brings it to the target, exactly where a writer that
    flushes its buffer at that size would cut.  A record is never split.
    ``bucket_options`` are those of :func:`corpusmill.operators.order.with_prefix_sums`.
    """
    size_col = F.col(size) if isinstance(size, str) else size
    placed = with_prefix_sums(df, order_by, {"_before": size_col}, **bucket_options)
    before = checkpointed(placed.select(F.col("_before").alias("before"), size_col.alias("size")), "record-starts")
    total = before.agg(F.max(F.col("before") + F.col("size"))).first()[0] or 0
    if total < target_bytes:
        return placed.withColumn(out, F.lit(0)).drop("_before")
    ship_package(df.sparkSession)
    starts = checkpointed(_shard_starts(before, total, target_bytes), "shard-starts").withColumnRenamed("cell", "_cell")
    starts = starts.select("_cell", F.col("start").alias("_start"), F.col("shard").alias("_shard"))
    if total // target_bytes <= MAX_BROADCAST_SHARDS:
        starts = F.broadcast(starts)
    joined = placed.withColumn("_cell", F.expr(f"_before div {int(target_bytes)}")).join(starts, "_cell")
    shard = F.col("_shard") - F.when(F.col("_before") < F.col("_start"), 1).otherwise(0)
    return joined.select(*df.columns, shard.cast("int").alias(out))
