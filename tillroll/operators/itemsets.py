"""Frequent itemset mining with exact support counts.

Inputs must be stored or materialized DataFrames of distinct (``basket``, ``item``) rows. Baskets
are never truncated or dropped, regardless of size.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillroll.operators.feeds import union_all
from tillroll.operators.joins import lookup_join
from tillroll.session import materialize, get_parallelism

BLOCK_SIZE = 100

# The 64-bit words of a bitmap signature for a set of large baskets. Each basket sets one bit.
_SIGNATURE_COLUMNS = [f"bits_{word}" for word in range(4)]
_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_items(
    items: DataFrame, min_baskets: int, *extra_aggs: Column
) -> DataFrame:
    """Materialize items with a ``baskets`` count of at least ``min_baskets``, with ``extra_aggs``."""
    counts = items.groupBy("item").agg(count("*").alias("baskets"), *extra_aggs)
    return materialize(counts.filter(col("baskets") >= min_baskets))


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that occur in at least ``min_baskets`` baskets.

    ``baskets`` is the pair's support count; ``baskets_a`` and ``baskets_b`` are those of its items.
    Infrequent items are pruned first. Baskets of up to ``block_size`` items are expanded into pairs
    locally. Larger ones, such as a house account's daily purchases, generate only the pairs that
    could be frequent in large baskets alone, regardless of how many large baskets there are.
    """
    frequent = find_frequent_items(items, min_baskets)
    filtered = lookup_join(items, frequent.select("item"), ["item"], "left_semi")
    large_baskets = _sizes(items).filter(col("size") > block_size)
    large_baskets = materialize(
        large_baskets.withColumn("number", monotonically_increasing_id())
    )
    if large_baskets.isEmpty():
        counts = (
            _generate_small_basket_pairs(filtered)
            .groupBy(*_PAIR_COLUMNS)
            .agg(count("*").alias("baskets"))
        )
    else:
        counts = _count_pairs_with_large_baskets(
            filtered, large_baskets, min_baskets, block_size
        )

    counts = materialize(counts.filter(col("baskets") >= min_baskets))
    enriched = counts
    for side in "ab":
        totals = frequent.select("item", "baskets").toDF(
            f"item_{side}", f"baskets_{side}"
        )
        enriched = lookup_join(
            enriched, totals, [f"item_{side}"], "inner", key_source=counts
        )
    return enriched.select(*_PAIR_COLUMNS, "baskets", "baskets_a", "baskets_b")


def _sizes(items: DataFrame) -> DataFrame:
    return items.groupBy("basket").agg(count("*").alias("size"))


def _count_pairs_with_large_baskets(
    items: DataFrame, large_baskets: DataFrame, min_baskets: int, block_size: int
) -> DataFrame:
    """Return exact support counts for a superset of the pairs that reach ``min_baskets``.

    Candidates are pairs that occur in a small basket or are generated from a large one. Their
    support in large baskets is found by intersecting the two items' basket lists. Bitmap
    signatures let most pairs skip the intersection.
    """
    bit = pmod(xxhash64("number"), 64 * len(_SIGNATURE_COLUMNS)).cast("int")
    large_entries = materialize(
        lookup_join(items, large_baskets, ["basket"], "inner").select(
            col("number").alias("basket"), "size", "item", bit.alias("bit")
        )
    ).withColumns(
        {
            name: expr(f"if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L)")
            for word, name in enumerate(_SIGNATURE_COLUMNS)
        }
    )
    signatures = (bit_or(name).alias(name) for name in _SIGNATURE_COLUMNS)
    basket_ids = collect_list("basket").alias("held")
    inverted_index = materialize(
        large_entries.groupBy("item").agg(basket_ids, *signatures)
    )

    small_entries = lookup_join(
        items, large_baskets.select("basket"), ["basket"], "left_anti"
    )
    small_entries = lookup_join(
        small_entries, inverted_index.drop("held"), ["item"]
    ).fillna(0, _SIGNATURE_COLUMNS)
    small_basket_pairs = _generate_small_basket_pairs(
        _pack_item_signatures(small_entries)
    )
    large_basket_pairs = _generate_large_basket_pairs(
        _filter_by_larger_basket_support(large_entries, min_baskets - 1), block_size
    )
    signatures_overlap = reduce(
        or_,
        (
            col("item_a")[name].bitwiseAND(col("item_b")[name]) != 0
            for name in _SIGNATURE_COLUMNS
        ),
    )
    if min_baskets > 1:
        large_basket_pairs = large_basket_pairs.filter(signatures_overlap)
    ids = [col(side)["id"].alias(side) for side in _PAIR_COLUMNS]
    pairs = materialize(
        small_basket_pairs.select(
            *ids, lit(1).alias("baskets"), signatures_overlap.alias("may_share")
        )
        .union(large_basket_pairs.select(*ids, lit(0), lit(True)))
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("baskets").alias("baskets"), bool_or("may_share").alias("may_share"))
        .filter(col("may_share") | (col("baskets") >= min_baskets))
    )

    joined = candidates = pairs.filter("may_share")
    for side in _PAIR_COLUMNS:
        basket_lists = inverted_index.select("item", "held").toDF(side, f"{side}_held")
        joined = lookup_join(
            joined, basket_lists, [side], "inner", key_source=candidates
        )
    overlap_count = F.size(array_intersect("item_a_held", "item_b_held"))
    counts = joined.select(
        *_PAIR_COLUMNS, (col("baskets") + overlap_count).alias("baskets")
    )
    return counts.union(pairs.filter(~col("may_share")).drop("may_share"))


def _filter_by_larger_basket_support(entries: DataFrame, min_baskets: int) -> DataFrame:
    """Keep entries whose item occurs in at least ``min_baskets`` larger baskets.

    Each entry gets the signature of those larger baskets. A pair that is frequent in large baskets
    alone passes the filter in the smallest of them. This is the prefix filter from Chaudhuri et
    al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
    """
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    preceding_window = size_window.rowsBetween(Window.unboundedPreceding, -1)
    signatures = {
        name: zeroifnull(bit_or(name).over(preceding_window))
        for name in _SIGNATURE_COLUMNS
    }
    ranked = entries.withColumns(
        {**signatures, "place": row_number().over(size_window)}
    )
    return materialize(_pack_item_signatures(ranked.filter(col("place") > min_baskets)))


def _pack_item_signatures(entries: DataFrame) -> DataFrame:
    return entries.select(
        "basket", struct(col("item").alias("id"), *_SIGNATURE_COLUMNS).alias("item")
    )


def _generate_small_basket_pairs(items: DataFrame) -> DataFrame:
    """Generate all item pairs from baskets that are known to be small."""
    return _explode_pairs(
        items.groupBy("basket").agg(collect_list("item").alias("items"))
    )


def _explode_pairs(df: DataFrame) -> DataFrame:
    """Explode the ``items`` array, which should be small, into one row per pair."""
    remaining_items = F.slice("items", col("index") + 2, F.size("items"))
    return (
        df.withColumn("items", sort_array("items"))
        .select("*", posexplode("items").alias("index", "item_a"))
        .withColumn("item_b", explode(remaining_items))
        .drop("items", "index")
    )


def _generate_large_basket_pairs(entries: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs by splitting large baskets into blocks and distributing block pairs."""
    blocks = materialize(
        lookup_join(entries, materialize(_sizes(entries)), ["basket"], "inner")
        .withColumn("blocks", ceil(col("size") / block_size))
        .groupBy("basket", "blocks", pmod(xxhash64("item"), "blocks").alias("block"))
        .agg(collect_list("item").alias("items"))
    )
    block = col("block")
    join_keys = ["basket", "low", "high"]
    high_index = explode(sequence(block, col("blocks") - 1))
    low_index = explode(sequence(lit(0), block))
    low_blocks = blocks.select("basket", block, high_index, "items").toDF(
        *join_keys, "lows"
    )
    high_blocks = blocks.select("basket", low_index, block, "items").toDF(
        *join_keys, "highs"
    )
    left, right = col("one"), col("other")
    in_order = left["id"] < right["id"]
    return (
        low_blocks.repartition(get_parallelism(entries.sparkSession), *join_keys)
        .join(high_blocks.hint("merge"), join_keys)
        .withColumn("one", explode("lows"))
        .withColumn("other", explode("highs"))
        .filter((col("low") < col("high")) | in_order)
        .select(
            when(in_order, left).otherwise(right).alias("item_a"),
            when(in_order, right).otherwise(left).alias("item_b"),
        )
    )


def find_frequent_itemsets(
    items: DataFrame, min_baskets: int, max_size: int
) -> DataFrame:
    """Return itemsets of size 2 to ``max_size`` that occur in at least ``min_baskets`` baskets.

    ``items`` is the sorted itemset and ``baskets`` its support count. As in Apriori, itemsets grow
    one item at a time by merging two frequent itemsets from the same basket that differ only in
    their last item. If ``min_baskets`` is a fraction s of all baskets, the number of frequent items
    is at most 1/s times the average basket size, which bounds every basket's size after pruning.
    """
    frequent = find_frequent_items(items, min_baskets).select("item")
    basket_itemsets = lookup_join(items, frequent, ["item"], "left_semi")
    basket_itemsets = basket_itemsets.select("basket", array("item").alias("items"))
    levels = []
    for size in range(2, max_size + 1):
        suffixes = basket_itemsets.groupBy(
            "basket", F.slice("items", 1, size - 2).alias("stem")
        ).agg(collect_list(element_at("items", -1)).alias("items"))
        candidates = _explode_pairs(
            materialize(suffixes.filter(F.size("items") > 1))
        ).select("basket", concat("stem", array(*_PAIR_COLUMNS)).alias("items"))
        counts = candidates.groupBy("items").agg(count("*").alias("baskets"))
        levels.append(materialize(counts.filter(col("baskets") >= min_baskets)))
        if size < max_size:
            basket_itemsets = lookup_join(
                candidates, levels[-1].select("items"), ["items"], "left_semi"
            )
    return union_all(levels)
