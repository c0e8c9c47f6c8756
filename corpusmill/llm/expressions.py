"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words(text: Column) -> Column:
    """Runs of characters other than space and the ASCII controls from tab to carriage return."""
    return F.filter(F.split(text, BLANK + "+"), lambda w: w != "")


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number of an array combined with all numbers before it.

    ``combine`` is associative, as addition is.  Every pass doubles the reach of all
    elements, so an array of n numbers takes n log n steps, not the n * n of appending.
    """

    def scan(numbers: Column) -> Column:
        passes = F.ceil(F.log2(F.greatest(F.size(numbers), F.lit(1)))).cast("int")
        reaches = F.transform(F.sequence(F.lit(0), passes), lambda k: F.pow(F.lit(2), k).cast("int"))
        return F.aggregate(
            reaches,
            numbers,
            lambda a, reach: F.transform(a, lambda v, i: F.when(i >= reach, combine(F.get(a, i - reach), v)).otherwise(v)),
        )

    return let(values, scan)
