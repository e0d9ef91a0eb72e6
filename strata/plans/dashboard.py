"""Dashboard measures and audits over the star schema, as query entry points.

Each takes the raw extract folder, builds Silver and the star schema lazily
and returns one aggregate plan over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import cube, summaries
from strata.plans.gold import star_tables
from strata.plans.runs import run_time, write_and_read
from strata.plans.silver import silver_frames
from strata.sources.files import table_path
from strata.sources.storage import fresh_dir

# Filters of the dashboard's default slices.
SLICE_TITLES = ("Ms.",)
SLICE_CATEGORIES = ("Road Frames",)
SLICE_GENDERS = ("F",)


def _star(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    return star_tables(silver_frames(spark, raw_root), run_time())


def kpi_total_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    """Total net sales over all order lines, rounded once."""
    return summaries.kpi_total_sales(_star(spark, raw_root)["fact_sales"])


def kpi_product_count(spark: SparkSession, raw_root: str) -> DataFrame:
    """Number of products in the product dimension."""
    return summaries.kpi_product_count(_star(spark, raw_root)["dim_product"])


def customer_distribution(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customers per title."""
    return summaries.customer_distribution(silver_frames(spark, raw_root)["Customer"])


def category_breakdown(spark: SparkSession, raw_root: str) -> DataFrame:
    """Products sold and net sales per product category."""
    s = _star(spark, raw_root)
    return summaries.category_breakdown(s["fact_sales"], s["dim_product"])


def sales_by_category_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Units and net sales per product category and month."""
    s = _star(spark, raw_root)
    return summaries.sales_by_category_month(s["fact_sales"], s["dim_product"])


def slice_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sales lines of customers titled 'Ms.' buying products in 'Road Frames'."""
    s = _star(spark, raw_root)
    # The cleaned customers carry the title; the dimension would join addresses for nothing.
    customers = silver_frames(spark, raw_root)["Customer"]
    return summaries.slice_sales(s["fact_sales"], customers, s["dim_product"], SLICE_TITLES, SLICE_CATEGORIES)


def slice_sales_by_gender(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sales lines of customers who last stated the gender 'F' in their profile."""
    profiles = spark.read.parquet(f"{raw_root.rstrip('/')}/customer_profiles.parquet")
    return summaries.slice_sales_by_gender(_star(spark, raw_root)["fact_sales"], profiles, SLICE_GENDERS)


def dashboard_cube(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sales figures for every choice of customer title, gender and product category, written as Gold.

    The dashboard then looks up one row per choice instead of scanning all sales.
    """
    s = _star(spark, raw_root)
    profiles = spark.read.parquet(f"{raw_root.rstrip('/')}/customer_profiles.parquet")
    customers = silver_frames(spark, raw_root)["Customer"]
    figures = cube.dashboard_cube(s["fact_sales"], customers, profiles, s["dim_product"])
    return write_and_read(spark, figures, table_path(fresh_dir(spark, "gold-dashboard_cube"), "SalesLT", "dashboard_cube"))


def sales_overview_kpis(spark: SparkSession, raw_root: str) -> DataFrame:
    """One-row overview: total net sales and product, customer and category counts."""
    s = _star(spark, raw_root)
    return summaries.sales_overview_kpis(s["fact_sales"], s["dim_customer"], s["dim_product"])


def approx_product_order_count(spark: SparkSession, raw_root: str) -> DataFrame:
    """Estimated distinct orders per product."""
    return summaries.approx_product_order_count(_star(spark, raw_root)["fact_sales"])


def approx_unique_customers_by_month(spark: SparkSession, raw_root: str) -> DataFrame:
    """Estimated distinct customers per month."""
    return summaries.approx_unique_customers_by_month(_star(spark, raw_root)["fact_sales"])


def customer_cohorts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Active customers, orders and net sales per first-order month and later month."""
    return summaries.customer_cohorts(_star(spark, raw_root)["fact_sales"])


def product_price_drift(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order lines sold away from the list price, per product and month."""
    s = _star(spark, raw_root)
    return summaries.product_price_drift(s["fact_sales"], s["dim_product"])


def order_status_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders and total due per month and order status, to follow open and cancelled orders."""
    from strata.operators.star import fact_orders

    header = silver_frames(spark, raw_root)["SalesOrderHeader"]
    return summaries.order_status_summary(fact_orders(header, run_time()))


def orders_without_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver orders that have no Silver order line."""
    s = silver_frames(spark, raw_root)
    return summaries.orders_without_lines(s["SalesOrderHeader"], s["SalesOrderDetail"])


def order_total_reconciliation(spark: SparkSession, raw_root: str) -> DataFrame:
    """Orders whose subtotal disagrees with the sum of their lines."""
    s = silver_frames(spark, raw_root)
    return summaries.order_total_reconciliation(s["SalesOrderHeader"], s["SalesOrderDetail"])


def fact_orphan_keys(spark: SparkSession, raw_root: str) -> DataFrame:
    """Fact lines whose customer, product or date is missing from its dimension."""
    s = _star(spark, raw_root)
    return summaries.fact_orphan_keys(s["fact_sales"], s["dim_customer"], s["dim_product"], s["dim_date"])
