"""Metrics for the dashboard pages. Each page is computed in a single pass over silver.

If silver has no sales channel column, the corresponding panel or slicer is omitted.
"""

from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate, permutations
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    inline,
    lag,
    lit,
    lower,
    sequence,
    struct,
    when,
)

from tillroll.functions import measures
from tillroll.functions.dates import DAY_NAMES, month_label
from tillroll.functions.money import (
    AMOUNT_TYPE,
    TOTAL_TYPE,
    or_zero,
    percent_share,
    rounded_ratio,
)
from tillroll.operators.ordering import with_rank
from tillroll.plans.gold import BY_CITY
from tillroll.plans.silver import read_silver
from tillroll.schemas import require_columns
from tillroll.session import join_path
from tillroll.sinks.folders import read_committed
from tillroll.sources.tables import read_city_directory

SLICERS = ("year", "quarter", "category", "sales_channel")


def _pre_aggregate(silver: DataFrame, *keys: str) -> DataFrame:
    """Aggregate revenue and row counts by ``keys`` for later rollup to a coarser grain."""
    return silver.groupBy(*(key for key in keys if key in silver.columns)).agg(
        measures.total_revenue("revenue"), measures.transaction_count("rows")
    )


def _get_channel_panel_labels(silver: DataFrame) -> dict[str, Column]:
    return (
        {"channel": col("sales_channel")} if "sales_channel" in silver.columns else {}
    )


def _explode_panels(agg_df: DataFrame, labels: Mapping[str, Column]) -> DataFrame:
    """Explode each pre-aggregated row into one labeled row per panel."""
    entries = [
        struct(lit(panel).alias("panel"), label.alias("label"))
        for panel, label in labels.items()
    ]
    return agg_df.select(inline(array(*entries)), "revenue", "rows")


def _aggregate_panels(entries: DataFrame) -> DataFrame:
    return entries.groupBy("panel", "label").agg(
        measures.total_revenue(), F.sum("rows").alias("transaction_count")
    )


def build_executive_page(silver: DataFrame, years: Collection[int]) -> DataFrame:
    """Return a ``total`` row, one row per ``month`` and one per ``channel`` for the given years."""
    filtered = silver.filter(col("year").isin(list(years)))
    labels = {
        "total": lit("all"),
        "month": month_label(col("year"), col("month_num")),
        **_get_channel_panel_labels(silver),
    }
    entries = _explode_panels(
        _pre_aggregate(filtered, "year", "month_num", "sales_channel"), labels
    )
    # A zero-count placeholder ensures the total row exists even when no rows match the filter.
    empty_total = silver.sparkSession.sql(
        "SELECT 'total' AS panel, 'all' AS label, 0L AS rows"
    )
    average = rounded_ratio(col("total_revenue"), col("transaction_count")).cast(
        AMOUNT_TYPE
    )
    totals = _aggregate_panels(
        entries.unionByName(empty_total, allowMissingColumns=True)
    )
    return totals.withColumn("avg_order_value", average)


def build_revenue_page(silver: DataFrame, quarters: Collection[int]) -> DataFrame:
    """Return one row per ``category`` and one per ``city`` for the given quarters of all years."""
    agg_df = _pre_aggregate(
        silver.filter(col("quarter").isin(list(quarters))), "category", "city"
    )
    return _aggregate_panels(
        _explode_panels(agg_df, {"category": col("category"), "city": col("city")})
    )


def compute_revenue_shares(silver: DataFrame) -> DataFrame:
    """Compute the percentage of total revenue for each channel and each category."""
    labels = {**_get_channel_panel_labels(silver), "category": col("category")}
    totals = _aggregate_panels(
        _explode_panels(_pre_aggregate(silver, "sales_channel", "category"), labels)
    )
    panel_revenue = F.sum("total_revenue").over(Window.partitionBy("panel"))
    share = percent_share(col("total_revenue"), panel_revenue).alias("share_pct")
    return totals.select(
        col("panel").alias("dimension"), "label", "total_revenue", share
    )


def build_product_page(silver: DataFrame) -> DataFrame:
    """Return units sold and revenue per product, with its revenue share and rank in its category."""
    products = silver.groupBy("category", "product_name").agg(
        measures.units_sold(), measures.total_revenue()
    )
    return with_rank(products, "total_revenue", "product_name", ["category"]).select(
        *products.columns,
        col("group_total").cast(TOTAL_TYPE).alias("category_revenue"),
        percent_share(col("total_revenue"), col("group_total")).alias("share_pct"),
        col("rank").alias("category_rank"),
    )


def build_regional_page(
    city_metrics: DataFrame, city_directory: DataFrame
) -> DataFrame:
    """Enrich the gold city table with coordinates and each city's revenue rank in its region.

    Cities missing from the directory are kept and ranked together under a null region.
    """
    enriched = city_metrics.join(city_directory, "city", "left")
    return with_rank(
        enriched, "total_revenue", "city", ["country_name", "region_name"]
    ).select(
        "city",
        "country_name",
        "region_name",
        "latitude",
        "longitude",
        "total_revenue",
        "unique_customers",
        col("group_total").cast(TOTAL_TYPE).alias("region_revenue"),
        col("rank").alias("region_rank"),
    )


def build_slicer_cube(silver: DataFrame) -> DataFrame:
    """Compute revenue, transactions and exact distinct customers for every slicer grouping set.

    ``cube`` with a distinct count would shuffle each customer 16 times. Instead, pre-aggregated rows
    are shuffled by customer once, and each customer's first row in each group is flagged. Only
    additive measures are then expanded, so the number of groups does not grow with customer count.
    """
    slicers = [name for name in SLICERS if name in silver.columns]
    missing = {
        name: lit(None).cast("string") for name in SLICERS if name not in slicers
    }
    is_grouped = {
        name: bit_get("subset", lit(bit)) == 1 for bit, name in enumerate(slicers)
    }
    grouping_label = concat_ws(
        ",", *(when(flag, name) for name, flag in is_grouped.items())
    )
    is_first_occurrence = (bit_get("first_in", "subset") == 1) & col(
        "email_masked"
    ).isNotNull()
    metrics = (
        _with_first_occurrence_bitmask(
            _pre_aggregate(silver, *SLICERS, "email_masked"), slicers
        )
        .withColumn("subset", explode(sequence(lit(0), lit(2 ** len(slicers) - 1))))
        .withColumns(
            {name: when(flag, col(name)) for name, flag in is_grouped.items()} | missing
        )
        .groupBy("subset", *SLICERS)
        .agg(
            measures.total_revenue(),
            F.sum("rows").alias("transaction_count"),
            count_if(is_first_occurrence).alias("unique_customers"),
        )
    )
    grouped_by = (
        when(col("subset") == 0, "all").otherwise(grouping_label).alias("grouped_by")
    )
    return metrics.select(grouped_by, *metrics.drop("subset").columns)


def _with_first_occurrence_bitmask(df: DataFrame, slicers: Sequence[str]) -> DataFrame:
    """Add ``first_in``, with one bit per grouping set marking a customer's first row in a group.

    A sort covers every grouping set that is a prefix of its sort keys, so 6 sorts cover all 16 sets.
    """

    def get_prefix_masks(order: Sequence[str]) -> list[int]:
        return list(accumulate((1 << slicers.index(name) for name in order), initial=0))

    pending, prev_row = set(range(2 ** len(slicers))), col("_before")
    df = df.withColumn("first_in", lit(0))
    while pending:
        order = max(
            permutations(slicers),
            key=lambda cols: len(pending & set(get_prefix_masks(cols))),
        )
        customer_window = Window.partitionBy("email_masked").orderBy(*order, "rows")
        matches = (prev_row[name].eqNullSafe(col(name)) for name in order)
        seen_flags = zip(
            get_prefix_masks(order),
            accumulate(matches, and_, initial=prev_row.isNotNull()),
        )
        bits = [
            when(seen, 0).otherwise(1 << bit)
            for bit, seen in seen_flags
            if bit in pending
        ]
        df = df.withColumn("_before", lag(struct(*order)).over(customer_window))
        df = df.withColumn("first_in", sum(bits, col("first_in"))).drop("_before")
        pending -= set(get_prefix_masks(order))
    return df


def revenue_by_weekday(silver: DataFrame) -> DataFrame:
    """Pivot revenue by weekday per channel and payment method, with a column for undated rows."""
    days = [*(name.lower() for name in DAY_NAMES), "undated"]
    keys = ("sales_channel", "payment_method")
    require_columns(silver.columns, keys, "silver")
    pivoted = (
        silver.withColumn("day", coalesce(lower("day_of_week"), lit("undated")))
        .groupBy(*keys)
        .pivot("day", days)
        .sum("revenue")
    )
    row_total = sum(map(or_zero, days)).cast(TOTAL_TYPE).alias("total_revenue")
    return pivoted.select(*keys, *(or_zero(day).alias(day) for day in days), row_total)


def executive_summary_by_year(
    spark: SparkSession, data_dir: str, years: Collection[int] = (2023, 2024)
) -> DataFrame:
    """Build the executive page: KPIs, monthly trend and channel breakdown for the given years."""
    return build_executive_page(read_silver(spark, data_dir), years)


def revenue_analysis_by_quarter(
    spark: SparkSession, data_dir: str, quarters: Collection[int] = (1, 4)
) -> DataFrame:
    """Build the revenue page: revenue by category and by city for the given quarters."""
    return build_revenue_page(read_silver(spark, data_dir), quarters)


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue shares for the channel donut chart and the category treemap."""
    return compute_revenue_shares(read_silver(spark, data_dir))


def product_performance_treemap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product page: each product's revenue share and rank within its category."""
    return build_product_page(read_silver(spark, data_dir))


def regional_insights_map(
    spark: SparkSession, data_dir: str, tables_dir: str | None = None
) -> DataFrame:
    """Build the regional page: each city's coordinates and revenue rank within its region.

    If ``tables_dir`` is given, metrics are read from the city table published there, and
    ``data_dir`` only needs to contain the city directory.
    """
    if tables_dir:
        cities = read_committed(spark, join_path(tables_dir, BY_CITY.name))
    else:
        cities = BY_CITY.aggregate(read_silver(spark, data_dir))
    return build_regional_page(cities, read_city_directory(spark, data_dir))


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute metrics for every slicer combination so the dashboard only needs a lookup."""
    return build_slicer_cube(read_silver(spark, data_dir))


def weekday_payment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by weekday for each channel and payment method."""
    return revenue_by_weekday(read_silver(spark, data_dir))
