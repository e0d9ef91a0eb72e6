"""Questions about customers, products and past reports, as query entry points.

Each takes the raw extract folder.  Tables that a question reads several times are
stored in the shared folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import baskets, forecast, history, matching, scores, summaries
from strata.plans.gold import star_tables
from strata.plans.runs import run_time, write_and_read
from strata.plans.silver import raw_frames, silver_frames
from strata.sources.files import table_path
from strata.sources.storage import fresh_dir


def _star(spark: SparkSession, raw_root: str) -> dict[str, DataFrame]:
    return star_tables(silver_frames(spark, raw_root), run_time())


def match_duplicate_customers(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each Silver customer with the person it stands for, found by names and contacts."""
    names = silver_frames(spark, raw_root)["Customer"].select("customer_id", "first_name", "last_name", "email_address", "phone")
    return matching.match_customers(write_and_read(spark, names, fresh_dir(spark, "customer-names")))


def dim_product_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every version of every product with its period of validity, written as Gold and read back."""
    versions = history.product_history(raw_frames(spark, raw_root)["Product"])
    return write_and_read(spark, versions, table_path(fresh_dir(spark, "gold-history"), "SalesLT", "dim_product_history"))


def monthly_sales_restatement(spark: SparkSession, raw_root: str) -> DataFrame:
    """Net sales per month as reported on the 5th of the next month, and as known now."""
    raw = raw_frames(spark, raw_root)
    return history.monthly_restatement(raw["SalesOrderHeader"], raw["SalesOrderDetail"])


def explain_sales_gap(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw order lines and their amounts per month and outcome, from replaced and invalid to counted."""
    raw = raw_frames(spark, raw_root)
    return history.sales_gap(raw["SalesOrderHeader"], raw["SalesOrderDetail"])


def product_profit(spark: SparkSession, raw_root: str) -> DataFrame:
    """Net sales, cost, freight share and profit of every product sold."""
    versions = history.product_history(raw_frames(spark, raw_root)["Product"])
    return history.product_profit(_star(spark, raw_root)["fact_sales"], versions)


def products_bought_together(spark: SparkSession, raw_root: str) -> DataFrame:
    """Pairs of products that share orders, with the lift over chance."""
    contents = _star(spark, raw_root)["fact_sales"].select("sales_order_id", "product_id").distinct()
    return baskets.products_bought_together(write_and_read(spark, contents, fresh_dir(spark, "order-contents")))


def category_demand_forecast(spark: SparkSession, raw_root: str) -> DataFrame:
    """Units each product category sells per month: a tested past year and the coming one."""
    s = _star(spark, raw_root)
    sales = summaries.sales_by_category_month(s["fact_sales"], s["dim_product"])
    return forecast.category_forecast(write_and_read(spark, sales, fresh_dir(spark, "category-months")))


def customer_value_scores(spark: SparkSession, raw_root: str) -> DataFrame:
    """Recency, frequency and value scores of every customer with sales."""
    totals = scores.customer_totals(_star(spark, raw_root)["fact_sales"])
    return scores.customer_value_scores(write_and_read(spark, totals, fresh_dir(spark, "customer-totals")))
