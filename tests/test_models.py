"""Tests that the models beat simple baselines on held-out data and do not leak data from after the cutoff."""

import random
import re
from collections import Counter
from datetime import date
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from cupel.models import jobs
from cupel.models.categories import predict_categories
from cupel.models.demand import forecast_units
from cupel.models.recommendations import recommend
from cupel.plain_sql import build_plain_sql
from cupel.schemas import SALES
from cupel.session import HOT_KEY_ROWS, TASK_ROWS, override_settings
from tests.support import (
    LARGE_TABLE_CONF,
    INPUT_SCHEMAS,
    assert_same_result,
    row_multiset,
    create_df,
    connect_duckdb,
)

CLEAN_SALES = f"({build_plain_sql('silver_crm_sales_details')})"
PURCHASES = f"""(
    SELECT DISTINCT
        sls_cust_id AS customer_id, upper(rtrim(sls_prd_key, ' ')) AS product_number,
        sls_order_dt < '2024-07-01' AS is_past
    FROM {CLEAN_SALES} WHERE sls_order_dt < '2025-01-01' AND customer_id IS NOT NULL AND product_number IS NOT NULL
)"""
MONTHLY_UNITS = f"""(
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, sum(quantity)::BIGINT AS units
    FROM ({build_plain_sql("gold_sales_wide")}) WHERE quantity > 0 AND category IS NOT NULL GROUP BY ALL
)"""


@pytest.fixture(params=["awkward_data", "empty_data"])
def odd_data(request):
    return request.getfixturevalue(request.param)


def test_customer_segments_form_compact_clusters(spark, medium_data):
    customers = jobs.customer_segments(spark, medium_data).toPandas()
    features = np.log1p(
        customers[["recency_days", "orders", "sales_amount"]].clip(lower=0)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (squared_distances.argmin(axis=1) + 1 == customers.segment).mean() >= 0.98
    assert (
        squared_distances[customers.index, customers.segment - 1].sum()
        <= 0.35 * features.size
    )


def test_category_prediction_is_accurate_on_held_out_products(spark, medium_data):
    held_out = (
        jobs.product_category_prediction(spark, medium_data)
        .where("role = 'test'")
        .toPandas()
    )
    assert len(held_out) >= 100
    assert (held_out.category == held_out.predicted_category).mean() >= 0.85


def test_forecast_beats_prior_year_mean_baseline(spark, medium_data):
    baseline_sql = f"SELECT category, sum(units) / 12 FROM {MONTHLY_UNITS} WHERE order_month BETWEEN '2023-07-01' AND '2024-06-01'"
    baseline_means = dict(
        connect_duckdb(medium_data).sql(f"{baseline_sql} GROUP BY ALL").fetchall()
    )
    rows = jobs.category_demand_forecast(spark, medium_data).collect()
    absolute_error = sum(abs(row.actual_units - row.forecast_units) for row in rows)
    assert absolute_error < 0.6 * sum(
        abs(row.actual_units - baseline_means[row.category]) for row in rows
    )


def run_forecast(spark, **histories):
    """Return a six-month forecast for each named series of monthly units. Every series ends in June 2024."""
    rows = [
        (
            name,
            date(
                (month_index := 2024 * 12 + 5 - months_ago) // 12,
                month_index % 12 + 1,
                1,
            ),
            units,
        )
        for name, history in histories.items()
        for months_ago, units in enumerate(reversed(history))
        if units
    ]
    monthly_df = create_df(
        spark, rows, "category string, order_month date, units bigint"
    )
    forecast_rows = sorted(forecast_units(monthly_df, date(2024, 7, 1), 6).collect())
    return {
        name: [row.forecast_units for row in forecast_rows if row.category == name]
        for name in histories
    }


def test_forecast_extrapolates_trend_despite_short_history_or_outlier_date(spark):
    trend = list(range(100, 2400, 100))
    seasonal_units = [10, 10, 10, 10, 10, 90] * 2
    forecasts = run_forecast(
        spark,
        ramp=trend,
        short=trend[10:],
        stray=[3, *[0] * 1400, *trend],
        seasonal=seasonal_units[3:] + seasonal_units,
    )
    for name in ("ramp", "short", "stray"):
        assert forecasts[name] == pytest.approx(range(2400, 3000, 100), rel=0.02)
    assert forecasts["seasonal"] == pytest.approx(seasonal_units[:6])


def test_oldest_months_affect_forecast(spark):
    forecasts = run_forecast(spark, flat=[100] * 42, once_higher=[300] * 6 + [100] * 36)
    assert forecasts["flat"] == pytest.approx([100] * 6)
    assert forecasts["once_higher"] != pytest.approx(forecasts["flat"], rel=0.01)


def test_missing_category_is_predicted_from_product_name(spark):
    rows = [
        (1, "Dome tent", "Shelter"),
        (2, "Gas stove", "Kitchen"),
        (3, "Big tent", None),
        (5, "Stove", "Unseen"),
    ]
    products_df = create_df(
        spark, rows, "product_key bigint, product_name string, category string"
    )
    predictions_df = predict_categories(
        products_df.selectExpr("*", "'Road' AS product_line", "0 AS cost")
    )
    assert [row.predicted_category for row in sorted(predictions_df.collect())] == [
        "Shelter",
        "Kitchen",
    ] * 2


def test_repeat_purchase_model_has_high_auc_and_is_calibrated(spark, medium_data):
    customers = jobs.repeat_purchase_model(spark, medium_data).toPandas()
    churned_scores, repeat_scores = (
        group.to_numpy() for _, group in customers.groupby("ordered_again").probability
    )
    assert (repeat_scores[:, None] > churned_scores).mean() >= 0.82
    assert customers.probability.mean() == pytest.approx(
        customers.ordered_again.mean(), abs=0.05
    )


def test_recommendations_beat_best_seller_baseline(spark, medium_data):
    conn = connect_duckdb(medium_data)
    conn.register(
        "recommended", jobs.product_recommendations(spark, medium_data).toArrow()
    )
    ((hits, baseline_hits),) = conn.sql(f"""
        WITH past AS (SELECT * FROM {PURCHASES} WHERE is_past),
        later AS (SELECT * FROM {PURCHASES} WHERE NOT is_past),
        best_sellers AS (
            SELECT * FROM (SELECT DISTINCT customer_id FROM past)
            JOIN (SELECT product_number, count(*) AS buyers FROM past GROUP BY ALL) ON true
            ANTI JOIN past USING (customer_id, product_number)
            QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, product_number) <= 5
        )
        SELECT
            (SELECT count(*) FROM recommended NATURAL JOIN later),
            (SELECT count(*) FROM best_sellers NATURAL JOIN later)""").fetchall()
    assert hits > 1.2 * baseline_hits


def test_recommends_remaining_products_to_customer_who_bought_most_of_catalog(
    spark, any_size
):
    order_lines = [(f"SO{index}", f"P{index:02}", 500) for index in range(40)] + [
        ("A", "x", 1),
        ("B", "y ", 1),
    ]
    recommendations_df = recommend(
        create_df(
            spark,
            order_lines,
            "sls_ord_num string, sls_prd_key string, sls_cust_id bigint",
        ),
        places=3,
    )
    assert row_multiset(recommendations_df) == row_multiset(
        [(500, 1, "X"), (500, 2, "Y"), (1, 1, "P00"), (1, 2, "P01"), (1, 3, "P02")]
    )


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (jobs.category_demand_forecast, ["actual_units"]),
        (jobs.repeat_purchase_model, ["ordered_again"]),
        (jobs.product_recommendations, []),
    ],
)
def test_orders_after_cutoff_do_not_leak_into_predictions(
    spark, small_data, tmp_path, job, outcome
):
    conn = connect_duckdb(small_data)
    for name in INPUT_SCHEMAS:
        cutoff_filter = "WHERE sls_order_dt < 20240701" if name == SALES else ""
        conn.execute(
            f"COPY (SELECT * FROM {name} {cutoff_filter}) TO '{Path(tmp_path, name)}.parquet'"
        )
    full_rows, truncated_rows = (
        sorted(job(spark, folder).drop(*outcome).collect())
        for folder in (small_data, str(tmp_path))
    )
    assert [row[:-1] for row in full_rows] == [row[:-1] for row in truncated_rows]
    assert [row[-1] for row in full_rows] == pytest.approx(
        [row[-1] for row in truncated_rows]
    )


def test_every_buyer_gets_a_segment_on_edge_case_data(spark, odd_data):
    segments_df = jobs.customer_segments(spark, odd_data)
    expected_sql = f"SELECT customer_id, recency_days, orders, sales_amount FROM ({build_plain_sql('customer_rfm')})"
    assert_same_result(
        segments_df.where("segment BETWEEN 1 AND 5").drop("segment"),
        connect_duckdb(odd_data).sql(expected_sql),
    )


def test_every_product_gets_a_training_set_category_on_edge_case_data(spark, odd_data):
    rows = jobs.product_category_prediction(spark, odd_data).collect()
    assert len(rows) == len(
        connect_duckdb(odd_data).sql(build_plain_sql("gold_dim_products")).fetchall()
    )
    assert {row.predicted_category for row in rows} <= {
        row.category for row in rows if row.role == "train"
    }


def test_every_category_gets_a_finite_forecast_on_edge_case_data(spark, odd_data):
    forecast_df = jobs.category_demand_forecast(spark, odd_data).where(
        "forecast_units BETWEEN 0 AND 1e18"
    )
    expected_sql = f"""
        SELECT category, order_month, coalesce(units, 0) AS actual_units
        FROM (SELECT DISTINCT category FROM {MONTHLY_UNITS} WHERE order_month < '2024-07-01')
        JOIN (SELECT make_date(2024, range, 1) AS order_month FROM range(7, 13)) ON true
        LEFT JOIN {MONTHLY_UNITS} USING (category, order_month)"""
    assert_same_result(
        forecast_df.drop("forecast_units"), connect_duckdb(odd_data).sql(expected_sql)
    )


def test_every_past_buyer_gets_a_probability_on_edge_case_data(spark, odd_data):
    predictions_df = jobs.repeat_purchase_model(spark, odd_data).where(
        "probability BETWEEN 0 AND 1"
    )
    expected_sql = f"""
        SELECT sls_cust_id AS customer_id, bool_or(sls_order_dt BETWEEN '2024-07-01' AND '2024-12-31') AS ordered_again
        FROM {CLEAN_SALES} WHERE customer_id IS NOT NULL GROUP BY ALL HAVING min(sls_order_dt) < '2024-07-01'"""
    assert_same_result(
        predictions_df.drop("probability"), connect_duckdb(odd_data).sql(expected_sql)
    )


def test_every_past_buyer_gets_up_to_five_unpurchased_products_on_edge_case_data(
    spark, odd_data, any_size
):
    purchases = set(
        connect_duckdb(odd_data)
        .sql(f"SELECT customer_id, product_number FROM {PURCHASES} WHERE is_past")
        .fetchall()
    )
    recommendations = sorted(jobs.product_recommendations(spark, odd_data).collect())
    for customer in {customer for customer, *_ in [*purchases, *recommendations]}:
        unpurchased = {
            product for _, product in purchases if (customer, product) not in purchases
        }
        customer_rows = [row for row in recommendations if row.customer_id == customer]
        assert [row.position for row in customer_rows] == list(
            range(1, min(5, len(unpurchased)) + 1)
        )
        assert len({row.product_number for row in customer_rows} & unpurchased) == len(
            customer_rows
        )


@pytest.mark.parametrize(
    "size",
    [{}, {**LARGE_TABLE_CONF, HOT_KEY_ROWS: "1000000"}],
    ids=["few_rules", "many_rules"],
)
def test_recommendation_candidates_are_scored_in_bounded_tasks_without_shuffle(
    spark, written_plans, monkeypatch, size
):
    rng = random.Random(0)
    catalog = [f"P{index:02}" for index in range(25)]
    orders = [(rng.randrange(40), rng.sample(catalog, 3)) for _ in range(90)]
    purchases = {(buyer, product) for buyer, basket in orders for product in basket}
    buyer_counts = Counter(product for _, product in purchases)
    order_counts = Counter(product for _, basket in orders for product in basket)
    pair_counts = Counter(
        pair for _, basket in orders for pair in permutations(basket, 2)
    )
    rule_scores = {
        (a, b): count * 1_000_000 // (order_counts[a] + 5)
        for (a, b), count in pair_counts.items()
        if count >= 2
    }

    expected = []
    for buyer in {buyer for buyer, _ in purchases}:
        purchased = [product for product in catalog if (buyer, product) in purchases]
        ranked_candidates = sorted(
            (-sum(rule_scores.get((a, b), 0) for a in purchased), -buyer_counts[b], b)
            for b in buyer_counts
            if b not in purchased
        )
        expected += [
            (buyer, position, product)
            for position, (*_, product) in enumerate(ranked_candidates[:5], start=1)
        ]

    monkeypatch.setattr("cupel.models.recommendations._RANKS_PER_ROW", 3)
    order_lines = [
        (f"SO{index}", product, buyer)
        for index, (buyer, basket) in enumerate(orders)
        for product in basket
    ]
    with override_settings(spark, {**size, TASK_ROWS: "100"}):
        recommendations_df = recommend(
            create_df(
                spark,
                order_lines,
                "sls_ord_num string, sls_prd_key string, sls_cust_id bigint",
            ),
            places=5,
        )
        assert row_multiset(recommendations_df) == row_multiset(expected)
    (scoring_plan,) = (plan for plan in written_plans if "row_number" in plan)
    assert not re.search(r"hashpartitioning\([^)]*offer", scoring_plan)
    assert (
        max(
            map(
                int,
                re.findall(r"hashpartitioning\(customer_id#\w+, (\d+)\)", scoring_plan),
            )
        )
        > 8
    )
