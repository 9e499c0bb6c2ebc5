"""Test model accuracy on held-out data and check that it does not leak into training."""

from datetime import date, timedelta
from math import isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, sha2, when

from tests.builders import NAN, create_df, sale, make_silver_row
from tests.comparison import assert_matches_sql, assert_same_rows
from tillroll import schemas
from tillroll.models import (
    categories,
    expected_sql,
    forecast,
    prices,
    propensity,
    recommendations,
    segments,
)
from tillroll.operators.selections import filter_complete_purchases
from tillroll.plans.silver import read_silver

JULY = date(2024, 7, 1)
OCTOBER = date(2024, 10, 1)

# Each reference query covers all output columns except the last, which is the model's estimate.
EXPECTED_SQL_BY_JOB = {
    categories.impute_unknown_category: expected_sql.LABELLED_PRODUCT_NAMES,
    prices.impute_missing_price: expected_sql.OBSERVED_MONTHLY_PRICES,
    forecast.daily_revenue_forecast: expected_sql.ACTUAL_DAILY_REVENUE,
    segments.customer_segments: expected_sql.CUSTOMER_FEATURES,
    propensity.repeat_purchase_propensity: expected_sql.REPEAT_PURCHASES,
}


def make_synthetic_silver(spark, day_offsets: range, seed: int):
    rng = Random(seed)
    rows = [
        make_silver_row(
            rng.randrange(99),
            str(JULY + timedelta(days=rng.choice(day_offsets))),
            email_masked=f"buyer {rng.randrange(60)}",
            product_id=rng.randrange(15),
        )
        for _ in range(300)
    ]
    return create_df(spark, rows, schemas.SILVER)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_observed_columns_match_sql_and_every_row_has_an_estimate(
    spark, request, job, tables
):
    data_dir = request.getfixturevalue(tables)
    result_df = job(spark, data_dir)
    estimate_col = result_df.columns[-1]
    assert_matches_sql(result_df.drop(estimate_col), EXPECTED_SQL_BY_JOB[job], data_dir)
    for (value,) in result_df.select(estimate_col).collect():
        assert isinstance(value, str) or (isfinite(value) and value >= 0)


def test_category_accuracy_on_held_out_names(spark, large_silver):
    predictions_pdf = categories.impute_unknown_category(spark, large_silver).toPandas()
    held_out_pdf = predictions_pdf[
        predictions_pdf.held_out & predictions_pdf.known_category.notna()
    ]
    assert len(held_out_pdf) >= 100
    assert (
        held_out_pdf.predicted_category == held_out_pdf.known_category
    ).mean() >= 0.75


def test_category_found_only_in_held_out_data_is_never_predicted(spark):
    rows = [make_silver_row(product_name=f"Lamp {number}") for number in range(40)]
    is_held_out = sha2("product_name", 256) < "3"
    silver_df = create_df(spark, rows, schemas.SILVER)
    silver_df = silver_df.withColumn(
        "category", when(is_held_out, "Secret").otherwise("Lighting")
    )
    predictions_df = categories.predict_categories(silver_df).select(
        "known_category", "predicted_category"
    )
    assert_same_rows(
        predictions_df.distinct(), [("Secret", "Lighting"), ("Lighting", "Lighting")]
    )


def test_price_accuracy_on_held_out_months(spark, large_tables):
    estimates_pdf = prices.impute_missing_price(spark, large_tables).toPandas()
    held_out_pdf = estimates_pdf[
        estimates_pdf.held_out & estimates_pdf.observed_price.notna()
    ]
    assert len(held_out_pdf) >= 1000 and (estimates_pdf.estimated_price > 0).all()
    assert (
        held_out_pdf.estimated_price / held_out_pdf.observed_price - 1
    ).abs().median() <= 0.1


def test_price_estimates_ignore_held_out_months_and_single_outlier(spark):
    price_by_month = {1: 10.0, 2: 10.0, 3: 1000.0, 4: NAN, 8: 77.0}
    rows = [
        sale(price=price, transaction_date=f"2024-0{month}-15")
        for month, price in price_by_month.items()
    ]
    rows.append(sale(product_id=2, price=55.0, transaction_date="2024-08-15"))
    estimates_df = prices.estimate_prices(
        create_df(spark, rows, schemas.TRANSACTION), JULY
    )
    held_out_df = estimates_df.where("held_out").select("product_id", "estimated_price")
    assert_same_rows(held_out_df, [(1, 10.0), (2, (10 * 10 * 1000) ** (1 / 3))])


def test_forecast_outperforms_trailing_year_mean_baseline(spark, large_silver):
    grouped_by_date = forecast.daily_revenue_forecast(spark, large_silver).groupBy(
        "sale_date"
    )
    totals_df = grouped_by_date.agg(
        F.sum("actual_revenue"), F.sum("forecast_revenue")
    ).drop("sale_date")
    actual, predicted = np.array(totals_df.collect(), float).T
    in_trailing_year = datediff(lit(OCTOBER), "transaction_date").between(1, 365)
    baseline = (
        read_silver(spark, large_silver)
        .where(in_trailing_year)
        .agg(F.sum("revenue") / 365)
        .first()[0]
    )
    assert abs(predicted - actual).sum() <= 0.75 * abs(float(baseline) - actual).sum()


def test_forecast_captures_sunday_closures(spark):
    days = (OCTOBER + timedelta(days=offset) for offset in range(-900, 28))
    rows = [make_silver_row(1500, str(day)) for day in days if day.weekday() < 6]
    placeholder_date_rows = [
        make_silver_row(day="2020-01-01"),
        make_silver_row(day="0001-01-01"),
    ] * 5
    silver_df = create_df(spark, rows + placeholder_date_rows, schemas.SILVER)
    for day in forecast.forecast_revenue(
        silver_df, OCTOBER, date(2024, 10, 28)
    ).collect():
        assert day.forecast_revenue == pytest.approx(float(day.actual_revenue), abs=75)


def test_forecast_uses_full_sales_history(spark):
    recent_df = make_synthetic_silver(spark, range(-400, 0), 1)
    old_df = make_synthetic_silver(spark, [-900], 2)
    recent_only_forecast, full_history_forecast = (
        forecast.forecast_revenue(silver_df, JULY, JULY).first().forecast_revenue
        for silver_df in (recent_df, recent_df.union(old_df))
    )
    assert recent_only_forecast != full_history_forecast


def test_repeat_purchase_propensity_meets_auc_threshold(spark, large_silver):
    customers_pdf = propensity.repeat_purchase_propensity(
        spark, large_silver
    ).toPandas()
    n_positive = customers_pdf.bought_again.sum()
    n_negative = (~customers_pdf.bought_again).sum()
    positive_ranks = customers_pdf.probability.rank()[customers_pdf.bought_again]
    assert (
        min(n_positive, n_negative) >= 100
        and customers_pdf.probability.between(0, 1).all()
    )
    assert (positive_ranks.sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    ) >= 0.75


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [
        (
            lambda silver_df: forecast.forecast_revenue(silver_df, JULY, OCTOBER),
            "actual_revenue",
        ),
        (
            lambda silver_df: propensity.predict_repeat_purchases(silver_df, JULY),
            "bought_again",
        ),
    ],
    ids=["forecast", "propensity"],
)
def test_rows_on_or_after_cutoff_do_not_leak_into_predictions(spark, predict, outcome):
    past_df = make_synthetic_silver(spark, range(-400, 0), 1)
    future_df = make_synthetic_silver(spark, range(30), 2)
    assert_same_rows(
        predict(past_df.union(future_df)).drop(outcome), predict(past_df).drop(outcome)
    )


def test_segments_are_compact_and_match_nearest_centroid(spark, large_silver):
    customers_pdf = segments.customer_segments(spark, large_silver).toPandas()
    log_rfm = np.log1p(
        customers_pdf[["recency_days", "transaction_count", "total_revenue"]].astype(
            float
        )
    )
    features = ((log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)).to_numpy()
    labels = customers_pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_customers_with_identical_features_share_a_segment(spark):
    rows = [make_silver_row(email_masked=name) for name in "abcdef"]
    clustered_df = segments.segment_customers(create_df(spark, rows, schemas.SILVER))
    assert clustered_df.groupBy("segment").count().collect() == [(0, 6)]


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark, large_silver):
    columns = ("email_masked", "product_id", "transaction_date")
    purchases_pdf = (
        filter_complete_purchases(read_silver(spark, large_silver))
        .select(*columns)
        .toPandas()
    )
    train_pdf = purchases_pdf[purchases_pdf.transaction_date < JULY]
    train_items = train_pdf.groupby("email_masked").product_id.agg(set)
    held_out_items = (
        purchases_pdf[purchases_pdf.transaction_date >= JULY]
        .groupby("email_masked")
        .product_id.agg(set)
    )
    buyer_counts = train_pdf.groupby("product_id").email_masked.nunique()
    popularity_ranking = sorted(
        buyer_counts.index,
        key=lambda product_id: (-buyer_counts[product_id], product_id),
    )

    def count_hits(recommended: dict) -> int:
        return sum(
            not held_out_items.get(buyer, set()).isdisjoint(recommended[buyer])
            for buyer in recommended
        )

    recommendations_pdf = recommendations.product_recommendations(
        spark, large_silver
    ).toPandas()
    recommended = (
        recommendations_pdf.groupby("email_masked").product_id.agg(set).to_dict()
    )
    assert all(
        len(recommended[buyer] - purchased) == 10
        for buyer, purchased in train_items.items()
    )
    best_sellers = {
        buyer: [
            key
            for key in popularity_ranking[: len(purchased) + 10]
            if key not in purchased
        ][:10]
        for buyer, purchased in train_items.items()
    }
    assert count_hits(recommended) > count_hits(best_sellers)


def test_recommends_up_to_ten_unpurchased_products_from_small_catalog(spark):
    purchases = {"all": range(13), "most": range(11), "one": [12]}
    rows = [
        make_silver_row(email_masked=name, product_id=key)
        for name in purchases
        for key in purchases[name]
    ]
    recommended = recommendations.recommend_products(
        create_df(spark, rows, schemas.SILVER)
    ).collect()
    assert sorted(
        row.product_id for row in recommended if row.email_masked != "one"
    ) == [11, 12]
    _, ranks, products, scores = zip(
        *sorted(r for r in recommended if r[0] == "one"), strict=True
    )
    assert ranks == tuple(range(1, 11)) and len(set(products) - {12}) == 10
    assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_materialize_each_email_hash_once(spark, monkeypatch):
    original_materialize = recommendations.materialize
    email_hashes = []

    def materialize_and_capture_hashes(df):
        df = original_materialize(df)
        email_hashes.extend(
            value for row in df.collect() for value in row if isinstance(value, str)
        )
        return df

    monkeypatch.setattr(recommendations, "materialize", materialize_and_capture_hashes)
    purchases = {"ada": [1, 2], "bo": [2, 3]}
    rows = [
        make_silver_row(email_masked=name, product_id=key)
        for name in purchases
        for key in purchases[name]
    ]
    recommended = recommendations.recommend_products(
        create_df(spark, rows, schemas.SILVER)
    ).collect()
    assert sorted(row[:3] for row in recommended) == [("ada", 1, 3), ("bo", 1, 1)]
    assert sorted(email_hashes) == ["ada", "bo"]


def test_empty_history_returns_no_recommendations(spark, empty_tables):
    assert recommendations.product_recommendations(spark, empty_tables).isEmpty()
