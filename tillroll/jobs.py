"""Job registry. Each job takes a SparkSession and an input directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.incremental import compaction, loads, price_history, upserts
from tillroll.models import (
    categories,
    forecast,
    prices,
    propensity,
    recommendations,
    segments,
)
from tillroll.plans import analyst, bronze, changes, gold, refresh, silver, stages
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
from tillroll.reports import (
    baskets,
    customers,
    dashboard,
    discounts,
    published,
    rankings,
    returns,
    sketches,
    trends,
)
from tillroll.streaming import monitors, sales, uploads, visits

Job = Callable[..., DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        # Workbooks and bronze
        bronze.bronze_workbook_ingest,
        bronze.workbook_cell_scan,
        bronze.workbook_header_check,
        bronze.workbook_type_inference,
        bronze.workbook_type_drift,
        bronze.workbook_lost_values,
        # Cleaning stages
        stages.merge_feeds_distinct,
        stages.standardize_text,
        stages.resolve_dates,
        stages.mask_contacts,
        stages.backfill_price,
        stages.line_revenue,
        stages.join_product_attributes,
        # Silver, gold and full refreshes
        silver.silver_transactions,
        silver.silver_csv_export,
        gold.gold_revenue_by_category,
        gold.gold_revenue_by_city,
        gold.gold_top_products,
        gold.gold_monthly_trend,
        gold.gold_revenue_by_channel,
        gold.kpi_summary,
        refresh.publish_layers,
        refresh.nightly_full_refresh,
        refresh.refresh_with_inferred_columns,
        refresh.publish_in_chosen_format,
        changes.silver_changes_between_refreshes,
        analyst.adhoc_sql_over_tables,
        # Data quality
        accounting.run_quality_report,
        accounting.rejected_rows_quarantine,
        accounting.table_shape_audit,
        profiles.feed_column_profile,
        profiles.category_value_counts,
        profiles.heavy_hitter_keys,
        profiles.price_outliers,
        dates.date_format_audit,
        dates.ambiguous_date_impact,
        keys.duplicates_after_cleaning,
        keys.feed_reconciliation,
        keys.product_key_audit,
        samples.stage_preview,
        samples.stratified_audit_sample,
        matching.customer_identity_resolution,
        matching.city_spelling_groups,
        dates.suspect_sale_dates,
        deliveries.source_silences,
        privacy.masking_exposure_audit,
        # Reports
        dashboard.executive_summary_by_year,
        dashboard.revenue_analysis_by_quarter,
        dashboard.revenue_share,
        dashboard.product_performance_treemap,
        dashboard.regional_insights_map,
        published.dashboard_from_published_tables,
        dashboard.slicer_cube,
        dashboard.weekday_payment_matrix,
        trends.revenue_mom_pct,
        trends.category_year_over_year,
        trends.daily_revenue_trend,
        trends.category_revenue_bridge,
        rankings.top_ten_products,
        rankings.top_ten_cities,
        rankings.top_products_per_city,
        rankings.product_revenue_rank,
        rankings.product_abc_classes,
        discounts.discount_cost_by_category,
        discounts.discount_quantity_regression,
        returns.returns_by_product,
        returns.returns_matched_to_purchases,
        returns.monthly_net_revenue,
        customers.customer_value_scores,
        customers.customer_cohort_retention,
        customers.customer_channel_mix,
        baskets.product_pairs_bought_together,
        baskets.frequent_product_sets,
        sketches.approx_unique_customers_by_city,
        sketches.rolling_customer_sketches,
        sketches.approx_order_value_quantiles,
        # Models
        categories.impute_unknown_category,
        prices.impute_missing_price,
        forecast.daily_revenue_forecast,
        segments.customer_segments,
        propensity.repeat_purchase_propensity,
        recommendations.product_recommendations,
        # Incremental loads
        loads.incremental_silver_load,
        loads.incremental_gold_monthly,
        compaction.silver_compaction,
        upserts.transaction_upsert,
        upserts.product_catalog_upsert,
        price_history.product_price_history,
        price_history.backfill_price_as_of,
        # Streaming
        uploads.stream_workbook_ingest,
        sales.stream_silver_append,
        sales.stream_gold_by_city,
        sales.stream_sliding_channel_revenue,
        monitors.stream_hourly_quality,
        monitors.stream_late_rows,
        monitors.stream_cross_feed_match,
        visits.stream_customer_sessions,
    )
}
