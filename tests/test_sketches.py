"""Tests that approximate reports match exact results within their stated error bounds."""

import pytest

from shelfcast import schemas
from shelfcast.operators import sketches
from shelfcast.plans import baskets, revenue
from tests.support import expected_pandas_df, make_df, run_sql, to_pandas


@pytest.fixture(params=["data", "odd_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(result_df, exact_table):
    """Assert that estimated distinct counts are within 5% or 2 of exact, whichever is larger.

    Each result row holds two key values, an exact total and an estimated distinct count.
    """
    estimated_counts = {tuple(row[:3]): row[3] for row in result_df.collect()}
    exact_counts = {
        tuple(row[:3]): row[3] for row in zip(*exact_table.to_pydict().values())
    }
    assert estimated_counts.keys() == exact_counts.keys()
    for key, count in exact_counts.items():
        assert abs(estimated_counts[key] - count) <= max(2, 0.05 * count), key


def test_approx_buyer_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        WITH bought AS (
            SELECT user_id, unnest(['product', 'aisle', 'department', 'all']) AS level,
                   unnest([product_id, aisle_id, department_id, NULL]) AS id
            FROM basket_lines_prior
            JOIN basket_orders USING (order_id) JOIN basket_products USING (product_id)
            WHERE eval_set = 'prior' AND user_id IS NOT NULL)
        SELECT level, id, count(*), count(DISTINCT user_id) FROM bought GROUP BY ALL"""
    assert_close_counts(
        baskets.approx_product_buyers(spark, folder), run_sql(folder, exact_sql)
    )


def test_approx_selling_item_counts_are_within_five_percent(spark, folder):
    exact_sql = """
        SELECT store_id, wm_yr_wk, sum(units_sold)::BIGINT, count(DISTINCT item_id)
        FROM daily_units JOIN retail_calendar USING (d)
        WHERE units_sold > 0 GROUP BY CUBE (store_id, wm_yr_wk)"""
    assert_close_counts(
        revenue.approx_selling_assortment(spark, folder), run_sql(folder, exact_sql)
    )


def assert_best_sellers(result_df, exact_counts):
    result_pdf = to_pandas(result_df).set_index("product_id")
    total_lines = exact_counts.sum()
    assert set(result_pdf.total_lines) == {total_lines}
    assert set(exact_counts[exact_counts >= 0.005 * total_lines].index) <= set(
        result_pdf.index
    )
    assert set(result_pdf.index) <= set(
        exact_counts[exact_counts >= 0.004 * total_lines].index
    )
    assert (
        result_pdf.estimated_lines - exact_counts[result_pdf.index]
    ).abs().max() <= 0.001 * total_lines


def test_best_sellers_match_exact_counts_within_tolerance(spark, folder):
    order_lines = run_sql(
        folder, "FROM basket_lines_prior UNION ALL FROM basket_lines_train"
    )
    exact_counts = order_lines["product_id"].drop_null().to_pandas().value_counts()
    assert_best_sellers(baskets.approx_best_sellers(spark, folder), exact_counts)


def test_best_sellers_stay_accurate_when_products_exceed_sketch_capacity(spark):
    product_id_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 600 IN (1, 2, 4) THEN -2
                      WHEN id % 600 IN (5, 7) THEN -3 ELSE id END AS product_id"""
    lines_df = spark.range(300_000, numPartitions=7).selectExpr(product_id_expr)
    assert_best_sellers(
        sketches.best_sellers(lines_df), to_pandas(lines_df).product_id.value_counts()
    )


def test_best_sellers_is_empty_when_all_product_ids_are_null(spark):
    assert sketches.best_sellers(
        make_df(spark, schemas.ORDER_LINES, [(1, None)])
    ).isEmpty()


def test_revenue_quantiles_are_observed_values_within_rank_error(spark, folder):
    fact_pdf = expected_pandas_df(folder, "weekly_fact_build").dropna(subset="revenue")
    revenue_by_group = dict(
        list(
            fact_pdf.fillna({"dept_id": "(none)"})
            .groupby(["store_id", "dept_id"])
            .revenue
        )
    )
    rows = revenue.approx_revenue_quantiles(spark, folder).fillna("(none)").collect()
    assert len(rows) == len(revenue_by_group)
    for row in rows:
        values = sorted(revenue_by_group[row.store_id, row.dept_id])
        n = len(values)
        assert (row.row_count, row.min_revenue, row.max_revenue) == (
            n,
            values[0],
            values[-1],
        )
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in sketches.QUANTILES.items():
            ranks = [rank for rank, value in enumerate(values, 1) if value == row[name]]
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.002 * n + 1
