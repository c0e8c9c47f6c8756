"""The keys that a stream has seen, kept in bucketed tables across increments and restarts.

Every increment stores one table.  Its keys are merged with those of some earlier tables,
as in a binary counter: the table of increment 3 holds the keys of increments 0 to 3, that
of increment 5 those of 4 and 5, that of increment 6 its own alone.  So the keys of any
number of increments lie in few tables, a key is rewritten a few times at most, and a table
depends on nothing but the number of its increment.  An increment that runs again after a
failure replaces its own table and reads the same earlier ones.

The tables are bucketed by key: comparing an increment with them shuffles the increment
alone, after repeated keys were merged where they were read.  Old tables stay; those not
named by :func:`tables_before` for later increments may be deleted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY = "_seen_key"
BUCKETS = 64


def tables_before(increment: int) -> list[int]:
    """The tables that together hold the keys of all increments before ``increment``, latest first."""
    tables = []
    while increment:
        tables.append(increment - 1)
        increment &= increment - 1
    return tables


def first_covered(increment: int) -> int:
    """The first increment whose keys are in the table of ``increment``."""
    return increment & (increment + 1)


def never_null(key: str) -> Column:
    """The key as text that tells null from every value, so that plain equality compares it."""
    return F.coalesce(F.concat(F.lit("="), F.col(key).cast("string")), F.lit(""))


@contextmanager
def _tables(spark: SparkSession, folder: str, increments: list[int], buckets: int) -> Iterator[dict[int, str]]:
    """Names of the stored tables; the catalog knows them, with their buckets, only inside the context."""
    mark = hashlib.md5(folder.encode()).hexdigest()
    names = {n: f"seen_{mark}_{n}" for n in increments}
    try:
        for n, name in names.items():
            place = f"{folder}/increment-{n}".replace("'", "\\'")
            spark.sql(f"create table if not exists {name} ({KEY} string) using parquet clustered by ({KEY}) into {buckets} buckets location '{place}'")
        yield names
    finally:
        for name in names.values():
            spark.sql(f"drop table if exists {name}")


@contextmanager
def unseen_rows(
    rows: DataFrame, increment: int, folder: str, key: str = "id", order_by: str = "seq", buckets: int = BUCKETS
) -> Iterator[DataFrame]:
    """The first row by ``order_by`` of each key that no earlier increment held.

    Use the rows inside the context.  When it ends without an error, the keys of ``rows``
    are remembered under ``folder``.  Null keys are one group.  ``buckets`` must stay the
    same for a folder.
    """
    spark, columns = rows.sparkSession, rows.columns
    earlier = tables_before(increment)
    with _tables(spark, folder, [increment, *earlier], buckets) as names:
        keyed = rows.withColumn(KEY, never_null(key))
        unseen = keyed.groupBy(KEY).agg(F.min_by(F.struct(*columns), order_by).alias("_row"))
        for n in earlier:
            unseen = unseen.join(spark.table(names[n]), KEY, "left_anti")
        yield unseen.select("_row.*")
        keys = keyed.select(KEY)
        for n in earlier:
            if n >= first_covered(increment):
                keys = keys.union(spark.table(names[n]))
        keys.distinct().repartition(buckets, KEY).write.insertInto(names[increment], overwrite=True)
