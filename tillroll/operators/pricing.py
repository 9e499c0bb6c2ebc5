"""Enrich transactions from the product catalog and calculate revenue."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    inline,
    lit,
    sequence,
    struct,
    when,
)

from tillroll.functions.money import line_amount, nan_to_null
from tillroll.operators.joins import (
    fits_broadcast,
    lookup_join,
    salted_join,
    sparse_lookup_join,
)
from tillroll.operators.packing import apply_with_packed_strings
from tillroll.schemas import quoted
from tillroll.session import get_broadcast_threshold, materialize

_JOIN_KEYS = ["product_id"]


def with_backfilled_price(
    transactions: DataFrame,
    catalog: DataFrame,
    key_source: DataFrame | None = None,
    numbered: bool = False,
) -> DataFrame:
    """Backfill missing prices from the catalog and record each price's origin in ``price_source``.

    Each transaction appears once per catalog row with its product ID, or once if none matches. If
    ``numbered`` is true, ``listing`` numbers these rows from 1.
    See ``lookup_join`` for ``key_source``.
    """
    standard_prices = _select_standard_prices(catalog)
    can_broadcast = fits_broadcast(standard_prices)
    if numbered:
        standard_prices = _number_catalog_rows(standard_prices)
    if can_broadcast:
        joined = transactions.join(broadcast(standard_prices), _JOIN_KEYS, "left")
    else:
        key_source = transactions if key_source is None else key_source
        joined = _join_large_catalog(transactions, standard_prices, key_source)
    filled = _coalesce_price(joined)
    if numbered:
        filled = filled.withColumn("listing", coalesce("_listing", lit(1)))
    return filled.drop("_standard_price", "_listing")


def deduplicate_and_backfill_price(
    transactions: DataFrame,
    catalog: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Deduplicate stored transactions and backfill prices as in ``with_backfilled_price``.

    Any shuffle join runs before ``deduplicate`` so that its output partitioning is preserved. In
    that case catalog rows are numbered, so that identical ones survive deduplication.
    """
    standard_prices = _select_standard_prices(catalog)
    if fits_broadcast(standard_prices):
        joined = deduplicate(transactions).join(
            broadcast(standard_prices), _JOIN_KEYS, "left"
        )
    else:
        enriched = _join_large_catalog(
            transactions, _number_catalog_rows(standard_prices), transactions, pack=True
        )
        input_columns = map(quoted, transactions.columns)
        deduplicated = deduplicate(
            enriched.select(*input_columns, "_standard_price", "_listing")
        )
        # Without a barrier, codegen fuses later steps into a method too large for the JVM to compile.
        barrier_df = deduplicated.withColumn("_listing", explode(array(lit(1))))
        joined = barrier_df.select(
            *_JOIN_KEYS, *map(quoted, barrier_df.drop(*_JOIN_KEYS).columns)
        )
    return _coalesce_price(joined).drop("_standard_price", "_listing")


def _select_standard_prices(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "product_id", nan_to_null(col("price")).alias("_standard_price")
    )


def _number_catalog_rows(standard_prices: DataFrame) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*_JOIN_KEYS).orderBy("_standard_price")
    )
    return standard_prices.dropna(subset=_JOIN_KEYS).withColumn("_listing", row_number)


def _coalesce_price(joined: DataFrame) -> DataFrame:
    feed_price = nan_to_null(col("price"))
    catalog_price = col("_standard_price")
    source = (
        when(feed_price.isNotNull(), "feed")
        .when(catalog_price.isNotNull(), "catalog")
        .otherwise("none")
    )
    return joined.withColumns(
        {"price": coalesce(feed_price, catalog_price), "price_source": source}
    )


def _join_large_catalog(
    transactions: DataFrame,
    standard_prices: DataFrame,
    key_source: DataFrame,
    pack: bool = False,
) -> DataFrame:
    """Left-join a catalog too large to broadcast, shuffling mainly the unpriced rows.

    The join only affects priced rows through fan-out, so they need just the duplicated product
    IDs, which can be broadcast even for much larger catalogs. If those IDs do not fit either, rows
    that may match them are also shuffled. If broadcasting is disabled, all rows are shuffled.

    An optimizer barrier on all columns lets both branches reuse the same upstream shuffle.
    Otherwise a downstream revenue filter would be pushed into the priced branch only, forcing a
    separate shuffle. ``pack`` packs the string columns of unpriced rows to reduce shuffle size,
    which is worthwhile if all of those columns are needed downstream.
    """
    if get_broadcast_threshold(standard_prices.sparkSession) < 0:
        return salted_join(
            transactions, standard_prices, _JOIN_KEYS, key_source=key_source
        )
    listing_counts = standard_prices.groupBy(*_JOIN_KEYS).agg(
        count("product_id").alias("_listings")
    )
    duplicate_ids = materialize(listing_counts.filter(col("_listings") > 1))

    has_price = nan_to_null(col("price")).isNotNull()
    barrier_df = transactions.select(inline(array(struct("*"))))
    priced = (
        sparse_lookup_join(
            barrier_df.filter(has_price), duplicate_ids, _JOIN_KEYS, key_source
        )
        .withColumn("_listing", explode_outer(sequence(lit(1), "_listings")))
        .drop("_listings")
    )
    join_catalog = partial(
        salted_join,
        lookup=standard_prices,
        keys=_JOIN_KEYS,
        key_source=key_source.filter(~has_price),
    )
    unpriced = barrier_df.filter(~has_price)
    joined = (
        apply_with_packed_strings(unpriced, join_catalog, _JOIN_KEYS)
        if pack
        else join_catalog(unpriced)
    )
    return joined.unionByName(priced, allowMissingColumns=True)


def with_product_attributes(
    transactions: DataFrame,
    catalog: DataFrame,
    attributes: tuple[str, ...] = ("product_name", "category"),
) -> DataFrame:
    """Override feed attributes with non-null catalog values and add an ``in_catalog`` flag."""
    listings = catalog.select("product_id", struct(*attributes).alias("_listing"))
    coalesced = {name: coalesce(col("_listing")[name], name) for name in attributes}
    return (
        lookup_join(transactions, listings, _JOIN_KEYS)
        .withColumns(coalesced | {"in_catalog": col("_listing").isNotNull()})
        .drop("_listing")
    )


def with_revenue(transactions: DataFrame) -> DataFrame:
    """Add ``revenue``, applying ``discount`` if that column is present."""
    return transactions.withColumn("revenue", _revenue_expr(transactions))


def drop_unrecoverable_revenue_rows(transactions: DataFrame) -> DataFrame:
    """Drop rows that have a price but invalid revenue, since backfilling cannot fix them."""
    price = nan_to_null(col("price"))
    # Short-circuit for typical rows to avoid the expensive decimal arithmetic.
    passes_fast_check = price >= 0
    if "discount" in transactions.columns:
        passes_fast_check &= col("discount") <= 1
    return transactions.filter(
        price.isNull() | passes_fast_check | (_revenue_expr(transactions) >= 0)
    )


def _revenue_expr(transactions: DataFrame) -> Column:
    discount = col("discount") if "discount" in transactions.columns else None
    return line_amount(col("price"), col("quantity"), discount)


def has_valid_revenue() -> Column:
    """Return a predicate for reportable rows, whose revenue is non-null and non-negative."""
    return col("revenue") >= 0
