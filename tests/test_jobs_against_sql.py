"""Compare each job that can be expressed in SQL with its reference query run in DuckDB."""

from operator import attrgetter

import pytest

from tests.comparison import assert_matches_sql
from tillroll.incremental import expected_sql as incremental_sql
from tillroll.incremental import loads, price_history, upserts
from tillroll.plans import analyst, changes, gold, refresh, silver, stages
from tillroll.plans import expected_sql as plans_sql
from tillroll.quality import (
    accounting,
    dates,
    deliveries,
    keys,
    matching,
    privacy,
    profiles,
    samples,
)
from tillroll.quality import expected_sql as quality_sql
from tillroll.reports import (
    baskets,
    customers,
    dashboard,
    discounts,
    published,
    rankings,
    returns,
    trends,
)
from tillroll.reports import expected_sql as reports_sql
from tillroll.streaming import expected_sql as streaming_sql
from tillroll.streaming import monitors, sales, visits

LANDING_JOB_SQL = {
    stages.merge_feeds_distinct: plans_sql.DISTINCT_ROWS_WITH_COUNTS,
    stages.standardize_text: plans_sql.CLEAN_TEXT,
    stages.resolve_dates: plans_sql.RESOLVED_DATES,
    stages.mask_contacts: plans_sql.MASKED_CONTACTS,
    stages.backfill_price: plans_sql.BACKFILLED_PRICES,
    stages.line_revenue: plans_sql.LINE_REVENUES,
    stages.join_product_attributes: plans_sql.PRODUCT_ATTRIBUTES,
    silver.silver_transactions: plans_sql.SILVER_ROWS,
    silver.silver_csv_export: plans_sql.SILVER_ROWS,
    refresh.publish_layers: plans_sql.PUBLISHED_TABLES,
    refresh.publish_in_chosen_format: plans_sql.TABLES_IN_BOTH_FORMATS,
    changes.silver_changes_between_refreshes: incremental_sql.SILVER_DIFFERENCES,
    published.dashboard_from_published_tables: reports_sql.DASHBOARD_PANELS,
    accounting.run_quality_report: quality_sql.STAGE_COUNTS,
    accounting.rejected_rows_quarantine: quality_sql.REJECTED_ROWS,
    accounting.table_shape_audit: quality_sql.TABLE_SHAPES,
    profiles.feed_column_profile: quality_sql.COLUMN_PROFILES,
    profiles.category_value_counts: quality_sql.CATEGORY_COUNTS,
    profiles.heavy_hitter_keys: quality_sql.HOT_KEYS,
    profiles.price_outliers: quality_sql.PRICE_OUTLIERS,
    dates.date_format_audit: quality_sql.DATE_RULE_USAGE,
    dates.ambiguous_date_impact: quality_sql.DAY_FIRST_REVENUE_COMPARISON,
    keys.feed_reconciliation: quality_sql.RECONCILED_IDS,
    keys.product_key_audit: quality_sql.PRODUCT_KEY_STATUSES,
    matching.customer_identity_resolution: quality_sql.EMAIL_GROUPS,
    matching.city_spelling_groups: quality_sql.CITY_SPELLING_GROUPS,
    deliveries.source_silences: quality_sql.DELIVERY_GAPS,
    dashboard.regional_insights_map: reports_sql.REGIONAL_PAGE,
    returns.returns_by_product: reports_sql.RETURN_RATES,
    returns.returns_matched_to_purchases: reports_sql.MATCHED_RETURNS,
    returns.monthly_net_revenue: reports_sql.REVENUE_AFTER_RETURNS,
    loads.incremental_silver_load: incremental_sql.SILVER_WITH_ARRIVALS,
    loads.incremental_gold_monthly: incremental_sql.MONTHLY_GROWTH,
    upserts.transaction_upsert: incremental_sql.CURRENT_TRANSACTIONS,
    upserts.product_catalog_upsert: incremental_sql.CURRENT_PRODUCTS,
    price_history.product_price_history: incremental_sql.PRICE_PERIODS,
    price_history.backfill_price_as_of: incremental_sql.PRICES_ON_DAY_OF_SALE,
    sales.stream_silver_append: streaming_sql.ARRIVED_SILVER_ROWS,
    sales.stream_gold_by_city: streaming_sql.ARRIVED_REVENUE_BY_CITY,
    sales.stream_sliding_channel_revenue: streaming_sql.SLIDING_CHANNEL_REVENUE,
    monitors.stream_hourly_quality: streaming_sql.HOURLY_QUALITY,
    monitors.stream_late_rows: streaming_sql.LATE_ROWS,
    monitors.stream_cross_feed_match: streaming_sql.CROSS_FEED_PAIRS,
    visits.stream_customer_sessions: streaming_sql.CUSTOMER_VISITS,
}

SILVER_JOB_SQL = {
    gold.gold_revenue_by_category: plans_sql.REVENUE_BY_CATEGORY,
    gold.gold_revenue_by_city: plans_sql.REVENUE_BY_CITY,
    gold.gold_top_products: plans_sql.REVENUE_BY_PRODUCT,
    gold.gold_monthly_trend: plans_sql.REVENUE_BY_MONTH,
    gold.gold_revenue_by_channel: plans_sql.REVENUE_BY_CHANNEL,
    gold.kpi_summary: plans_sql.SUMMARY_METRICS,
    analyst.adhoc_sql_over_tables: plans_sql.ONLINE_SHARE_BY_CATEGORY,
    keys.duplicates_after_cleaning: quality_sql.DUPLICATE_SILVER_ROWS,
    samples.stage_preview: quality_sql.DATE_PREVIEW,
    dates.suspect_sale_dates: quality_sql.DAILY_VOLUME_SPIKES,
    privacy.masking_exposure_audit: quality_sql.REIDENTIFIABLE_CUSTOMERS,
    dashboard.executive_summary_by_year: reports_sql.EXECUTIVE_PAGE,
    dashboard.revenue_analysis_by_quarter: reports_sql.REVENUE_PAGE,
    dashboard.revenue_share: reports_sql.REVENUE_SHARES,
    dashboard.product_performance_treemap: reports_sql.PRODUCT_PAGE,
    dashboard.slicer_cube: reports_sql.SLICER_CUBE,
    dashboard.weekday_payment_matrix: reports_sql.REVENUE_BY_WEEKDAY,
    trends.revenue_mom_pct: reports_sql.MONTH_OVER_MONTH,
    trends.category_year_over_year: reports_sql.YEAR_OVER_YEAR,
    trends.daily_revenue_trend: reports_sql.DAILY_SERIES,
    trends.category_revenue_bridge: reports_sql.REVENUE_BRIDGE,
    rankings.top_ten_products: reports_sql.TOP_PRODUCTS,
    rankings.top_ten_cities: reports_sql.TOP_CITIES,
    rankings.top_products_per_city: reports_sql.TOP_PRODUCTS_BY_CITY,
    rankings.product_revenue_rank: reports_sql.PRODUCT_RANKS,
    rankings.product_abc_classes: reports_sql.PRODUCT_CLASSES,
    discounts.discount_cost_by_category: reports_sql.DISCOUNT_COSTS,
    discounts.discount_quantity_regression: reports_sql.QUANTITY_DISCOUNT_REGRESSION,
    customers.customer_value_scores: reports_sql.RFM_SCORES,
    customers.customer_cohort_retention: reports_sql.COHORT_RETENTION,
    customers.customer_channel_mix: reports_sql.CHANNEL_MIX,
    baskets.product_pairs_bought_together: reports_sql.PRODUCT_PAIRS,
    baskets.frequent_product_sets: reports_sql.PRODUCT_BUNDLES,
}

EXPECTED_SQL_BY_JOB = LANDING_JOB_SQL | SILVER_JOB_SQL

ORDERED_JOBS = {
    gold.gold_revenue_by_category,
    gold.gold_revenue_by_city,
    gold.gold_top_products,
    gold.gold_monthly_trend,
    gold.gold_revenue_by_channel,
    analyst.adhoc_sql_over_tables,
    profiles.category_value_counts,
}

parametrize_jobs = pytest.mark.parametrize(
    "job", EXPECTED_SQL_BY_JOB, ids=attrgetter("__name__")
)


@pytest.fixture(scope="module")
def awkward_silver(spark, awkward_tables, tmp_path_factory) -> str:
    silver_dir = str(tmp_path_factory.mktemp("awkward_silver"))
    silver.silver_transactions(spark, awkward_tables, silver_dir)
    return silver_dir


def assert_job_matches_sql(job, spark, data_dir, silver_dir=None):
    result_df = job(spark, silver_dir or data_dir)
    assert_matches_sql(
        result_df, EXPECTED_SQL_BY_JOB[job], data_dir, ordered=job in ORDERED_JOBS
    )


@parametrize_jobs
def test_matches_sql_on_typical_tables(job, spark, small_tables):
    assert_job_matches_sql(job, spark, small_tables)


@parametrize_jobs
@pytest.mark.usefixtures("as_on_a_cluster")
def test_matches_sql_on_edge_cases_without_broadcasts(
    job, spark, awkward_tables, awkward_silver
):
    assert_job_matches_sql(
        job, spark, awkward_tables, awkward_silver if job in SILVER_JOB_SQL else None
    )


@parametrize_jobs
def test_matches_sql_on_empty_tables(job, spark, empty_tables):
    assert_job_matches_sql(job, spark, empty_tables)


@parametrize_jobs
@pytest.mark.exhaustive
def test_matches_sql_in_non_utc_time_zone_without_ansi_mode(
    job, spark, awkward_tables, configure
):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    configure("spark.sql.ansi.enabled", False)
    assert_job_matches_sql(job, spark, awkward_tables)
