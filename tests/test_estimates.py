"""Approximate distinct counts stay within 5% of the exact summaries."""

from strata.plans import dashboard, gold
from tests.conftest import sf_dir


def test_approx_order_counts_within_five_percent(spark):
    data = sf_dir("sf0.01")
    exact = {r.product_id: r.order_count for r in gold.product_sales_summary(spark, data).collect()}
    approx = {r.product_id: r.approx_order_count for r in dashboard.approx_product_order_count(spark, data).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_customers_within_five_percent(spark):
    data = sf_dir("sf0.01")
    exact = {(r.order_year, r.order_month): r.unique_customers for r in gold.monthly_sales_summary(spark, data).collect()}
    approx = {(r.order_year, r.order_month): r.approx_unique_customers
              for r in dashboard.approx_unique_customers_by_month(spark, data).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
