"""Orders of training passes: permutations fixed by seed and epoch."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from corpusmill.operators.epochs import epoch_orders


def places(df, n: int, **options) -> dict[int, list[int]]:
    found = defaultdict(dict)
    for r in epoch_orders(df.select(F.col("id").alias("pos"), F.col("id").alias("old")), n, **options).collect():
        found[r["epoch"]][r["old"]] = r["pos"]
    return {e: [at[k] for k in range(n)] for e, at in found.items()}


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 5, 10, 17, 26, 1000, 5000])
def test_every_epoch_is_a_permutation(spark, n):
    found = places(spark.range(n), n, epochs=4)
    assert len(found) == (4 if n else 0)
    assert all(sorted(order) == list(range(n)) for order in found.values())


def test_orders_depend_on_seed_and_epoch_alone(spark):
    a = places(spark.range(0, 2000, 1, 3), 2000, epochs=2)
    assert a == places(spark.range(2000).repartition(5), 2000, epochs=2)
    b = places(spark.range(2000), 2000, epochs=2, seed=7)
    orders = [*a.values(), *b.values()]
    for k, order in enumerate(orders):
        # A random order keeps about one row in place and follows neither the old order nor another one.
        for other in [list(range(2000)), *orders[:k]]:
            assert sum(x == y for x, y in zip(order, other)) < 12
            covariance = sum((x - 999.5) * (y - 999.5) for x, y in zip(order, other))
            assert abs(covariance / (2000 * (2000**2 - 1) / 12)) < 0.12
