"""Items of the same baskets against a count of all pairs, and the rows it takes."""

import random
from collections import Counter

import pytest

from rillet.operators import baskets


@pytest.mark.parametrize("groups, block", [(baskets.GROUPS, baskets.BLOCK), (3, 8)])
def test_equals_count_of_all_pairs(spark, monkeypatch, groups, block):
    monkeypatch.setattr(baskets, "GROUPS", groups)
    monkeypatch.setattr(baskets, "BLOCK", block)
    monkeypatch.setattr(baskets, "PAIRS", 50)
    rng = random.Random(2)
    names = [f"{rng.choice('aZé')}{i}" for i in range(90)]
    held = {i: set(rng.sample(names, rng.choice([1, 2, 3, 40]))) for i in range(60)}
    counts = Counter((a, b) for basket in held.values() for a in basket for b in basket if a != b)
    want = []
    for name in names:
        others = sorted((-n, b.encode(), b) for (a, b), n in counts.items() if a == name)
        want += [(name, rank, b, -n) for rank, (n, _, b) in enumerate(others[:4], 1)]
    items = spark.createDataFrame([(i, x) for i, basket in held.items() for x in basket], "basket long, item string")
    got = baskets.bought_with(items, ["basket"], "item", 4)
    assert got.columns == ["item", "rank", "other_item", "baskets"]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_rows_do_not_grow_with_the_square_of_a_basket(spark):
    items = spark.range(4000).selectExpr("id % 2 as basket", "cast(id div 2 as string) as item")
    pairs = baskets.paired_lists(items, baskets.numbered(items, "item"), ["basket"], "item")
    assert pairs.count() <= 2 * baskets.GROUPS * (baskets.GROUPS + 1) / 2
    assert baskets.bought_with(items, ["basket"], "item", 2).where("baskets = 2").count() == 4000
