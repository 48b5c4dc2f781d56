"""Version gaps and baskets with orders large enough to be cut up."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from snapwright.plans import baskets


def test_companions_of_large_and_odd_orders(spark, monkeypatch):
    monkeypatch.setattr(baskets, "CHUNK", 4)
    rng = random.Random(2)
    orders = [[rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(14))] for _ in range(60)]
    orders += [None, [], [None, "a"], ["alone"], ["é", "z", "é"]]
    held, pairs = Counter(), Counter()
    for order in orders:
        skus = {s for s in order or () if s}
        held.update(skus)
        pairs.update(permutations(skus, 2))
    want = []
    for sku in held:
        best = sorted((-n, b) for (a, b), n in pairs.items() if a == sku)[:3]
        want += [(sku, i, b, -n, -n / held[sku]) for i, (n, b) in enumerate(best, 1)]
    got = baskets.companions(spark.createDataFrame([(o,) for o in orders], "skus array<string>"), 3)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_pairs_of_small_orders_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "PART_PAIRS", 10, raising=False)
    orders = spark.createDataFrame([(["a", "b", str(i)],) for i in range(10)], "skus array<string>")
    assert ", 9), REPARTITION_BY_NUM" in baskets.companions(orders)._jdf.queryExecution().toString()
