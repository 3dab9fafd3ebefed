"""Check that approximate aggregates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from cupel.plain_sql import build_plain_sql
from cupel.quality.jobs import approx_column_cardinality, approx_heavy_keys
from cupel.reports.jobs import approx_active_customers, approx_order_value_quantiles
from tests.support import connect_duckdb

CLEAN_SALES = f"({build_plain_sql('silver_crm_sales_details')})"


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, query):
    return connect_duckdb(data_dir).sql(query).fetchall()


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_column_cardinality(spark, data_dir):
    profile_sql = build_plain_sql("column_profile")
    exact_rows = run_exact_query(
        data_dir,
        f"SELECT table_name, column_name, row_count - null_count, distinct_count FROM ({profile_sql})",
    )
    for row, exact_row in zip(
        sorted(approx_column_cardinality(spark, data_dir).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert row[:3] == exact_row[:3]
        assert is_within_tolerance(row.distinct_estimate, exact_row[3])
        assert min(row.filled_count, 1) <= row.distinct_estimate <= row.filled_count


def test_active_customers(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        f"""
        WITH lines AS (
            SELECT date_trunc('month', sls_order_dt)::DATE AS month, sls_cust_id AS buyer
            FROM {CLEAN_SALES} WHERE month IS NOT NULL AND buyer IS NOT NULL
        )
        SELECT month, count(*), count(DISTINCT buyer), (
            SELECT count(DISTINCT buyer) FROM lines WHERE date_diff('month', month, this.month) BETWEEN 0 AND 11
        )
        FROM lines AS this GROUP BY month""",
    )
    for row, exact_row in zip(
        sorted(approx_active_customers(spark, data_dir).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert row[:2] == exact_row[:2]
        assert is_within_tolerance(row.month_customers, exact_row[2])
        assert is_within_tolerance(row.trailing_year_customers, exact_row[3])


def test_order_value_quantiles(spark, data_dir):
    orders_sql = f"""
        SELECT year(min(sls_order_dt)) AS year, sum(sls_sales) AS value FROM {CLEAN_SALES}
        WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num HAVING value IS NOT NULL"""
    values_by_year = dict(
        run_exact_query(
            data_dir,
            f"SELECT year, list(value ORDER BY value) FROM ({orders_sql}) GROUP BY year",
        )
    )
    rows = approx_order_value_quantiles(spark, data_dir).collect()
    assert {row[:2] for row in rows} == {
        (year, percentile)
        for year in values_by_year
        for percentile in (25, 50, 75, 90, 99)
    }
    for year, percentile, count, value in rows:
        min_rank = bisect_left(values_by_year[year], value) + 1
        max_rank = bisect_right(values_by_year[year], value)
        rank_tolerance = 0.001 * count + 1
        assert count == len(values_by_year[year])
        assert min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_heavy_keys(spark, data_dir):
    exact_counts = {
        (column, value): count
        for column in ("sls_cust_id", "sls_prd_key")
        for value, count in run_exact_query(
            data_dir,
            f"SELECT upper(rtrim({column}::TEXT, ' ')), count(*) FROM crm_sales_details GROUP BY ALL",
        )
    }
    total_rows = sum(exact_counts.values()) / 2
    estimates = {
        row[:2]: row.estimated_rows
        for row in approx_heavy_keys(spark, data_dir).collect()
    }
    assert estimates.keys() >= {
        key
        for key, count in exact_counts.items()
        if key[1] is not None and count >= 0.01 * total_rows
    }
    for key, estimate in estimates.items():
        assert key[1] is not None
        assert exact_counts[key] >= 0.005 * total_rows
        assert abs(estimate - exact_counts[key]) <= 0.001 * total_rows
