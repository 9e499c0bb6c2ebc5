"""Compare frequent pair and itemset counts with brute-force enumeration of basket subsets."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import array, col, explode, floor, lit

from tests.builders import create_df
from tests.comparison import assert_same_rows
from tillroll.operators.itemsets import find_frequent_pairs, find_frequent_itemsets

BASKET_SCHEMA = {"basket": "bigint", "item": "bigint"}

_random = Random(6)
BASKETS = [
    sorted(_random.sample(range(-3, 37), size))
    for size in [30, 22, 22, 14, 9, 9] + _random.choices(range(1, 6), k=120)
]
BASKETS += [[-1, 2, 10, 11]] * 3 + [[-1, 2, 9, 10, 11]] * 4


def count_itemsets(size: int) -> Counter:
    return Counter(
        itemset for basket in BASKETS for itemset in combinations(basket, size)
    )


@pytest.fixture
def items(spark):
    return create_df(
        spark,
        [(n, item) for n, basket in enumerate(BASKETS) for item in basket],
        BASKET_SCHEMA,
    )


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 100), (3, 6), (2, 4), (1, 6), (4, 1)]
)
def test_pair_counts_are_exact_for_every_strategy(items, min_baskets, block_size):
    item_counts = count_itemsets(1)
    expected = [
        (a, b, count, item_counts[a,], item_counts[b,])
        for (a, b), count in count_itemsets(2).items()
        if count >= min_baskets
    ]
    assert_same_rows(find_frequent_pairs(items, min_baskets, block_size), expected)


def test_avoids_pair_explosion_for_very_large_baskets(spark, as_on_a_cluster):
    # Each item is in both large baskets and its own basket, so all items meet minimum support.
    basket_ids = explode(array(lit(-1), lit(-2), "id"))
    large_baskets_df = (
        spark.range(100_000).select(basket_ids, "id").toDF(*BASKET_SCHEMA)
    )
    items_df = large_baskets_df.unionByName(
        create_df(spark, [(-3, 7), (-3, 8)], BASKET_SCHEMA)
    )
    assert_same_rows(find_frequent_pairs(items_df, 3), [(7, 8, 3, 4, 4)])


def test_avoids_pair_explosion_for_many_large_baskets(spark):
    # 400 baskets of 4,000 items yield 3 billion pairs. Each item is in two, plus its own basket.
    basket_offset = -2 * floor(col("id") / 4000)
    large_baskets_df = spark.range(800_000).select(
        explode(array(basket_offset - 2, basket_offset - 3, "id")), "id"
    )
    items_df = large_baskets_df.toDF(*BASKET_SCHEMA).unionByName(
        create_df(spark, [(-1, 7), (-1, 8)], BASKET_SCHEMA)
    )
    assert_same_rows(find_frequent_pairs(items_df, 3), [(7, 8, 3, 4, 4)])


def test_itemset_counts_are_exact_up_to_size_four(items):
    expected = [
        (list(itemset), count)
        for size in (2, 3, 4)
        for itemset, count in count_itemsets(size).items()
        if count >= 4
    ]
    assert any(len(itemset) == 4 for itemset, _ in expected)
    assert_same_rows(find_frequent_itemsets(items, 4, max_size=4), expected)
