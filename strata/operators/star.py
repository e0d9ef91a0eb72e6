"""Star-schema builders: dimensions and facts from snake-cased Silver frames."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions import dates, money
from strata.operators.clean import stamp_gold
from strata.operators.joins import chosen_addresses, with_product_lookups

DIM_CUSTOMER_COLUMNS = (
    "customer_id", "title", "first_name", "middle_name", "last_name", "company_name",
    "email_address", "phone", "address_line_1", "address_line_2", "city",
    "state_province", "country_region", "postal_code", "gold_processed_at",
)

FACT_SALES_COLUMNS = (
    "sales_order_detail_id", "sales_order_id", "customer_id", "product_id", "order_date",
    "due_date", "ship_date", "status", "order_qty", "unit_price", "unit_price_discount",
    "sub_total", "tax_amt", "freight", "total_due", "gross_sales_amount", "discount_amount",
    "net_sales_amount", "order_year", "order_month", "order_quarter", "order_date_key",
    "gold_processed_at",
)


def dim_customer(customer: DataFrame, bridge: DataFrame, address: DataFrame, at: datetime) -> DataFrame:
    """Every Silver customer with at most one address (see chosen_addresses)."""
    chosen = chosen_addresses(bridge, address).alias("x")
    c = customer.alias("c")
    joined = c.join(chosen, F.col("c.customer_id") == F.col("x.customer_id"), "left")
    out = joined.select(
        F.col("c.customer_id"),
        F.col("c.title"),
        F.col("c.first_name"),
        F.col("c.middle_name"),
        F.col("c.last_name"),
        F.col("c.company_name"),
        F.col("c.email_address"),
        F.col("c.phone"),
        F.col("x.address_line1").alias("address_line_1"),
        F.col("x.address_line2").alias("address_line_2"),
        F.col("x.city"),
        F.col("x.state_province"),
        F.col("x.country_region"),
        F.col("x.postal_code"),
    )
    return stamp_gold(out, at)


def dim_product(product: DataFrame, category: DataFrame, model: DataFrame, at: datetime) -> DataFrame:
    """Every Silver product with category and model; dangling ids become NULL."""
    joined = with_product_lookups(product, category, model)
    out = joined.select(
        "product_id",
        F.col("name").alias("product_name"),
        "product_number",
        "color",
        "standard_cost",
        "list_price",
        "size",
        "weight",
        F.col("lk_category_id").alias("product_category_id"),
        F.col("lk_category_name").alias("product_category"),
        F.col("lk_model_id").alias("product_model_id"),
        F.col("lk_model_name").alias("product_model"),
    )
    return stamp_gold(out, at)


def order_date_bounds(header: DataFrame) -> DataFrame:
    """One row: the earliest and latest order date (both NULL without headers)."""
    return header.agg(
        F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date")
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """One row per day from min_date to max_date, both included; none if NULL.

    The bounds stay a one-row DataFrame, so nothing passes through the driver.
    """
    return bounds.select(
        F.explode(
            F.sequence(
                F.to_date("min_date"), F.to_date("max_date"), F.expr("INTERVAL 1 DAY")
            )
        ).alias("full_date")
    )


def dim_date(header: DataFrame) -> DataFrame:
    """Gap-free calendar over the order dates of the Silver headers."""
    d = F.col("full_date")
    return date_spine(order_date_bounds(header)).select(
        d,
        dates.date_key(d).alias("date_key"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        F.month(d).cast("int").alias("month"),
        dates.month_name(d).alias("month_name"),
        dates.iso_week(d).alias("week_of_year"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        dates.day_name(d).alias("day_name"),
        dates.is_weekend(d).alias("is_weekend"),
    )


def line_amounts(qty: str = "order_qty", price: str = "unit_price", rate: str = "unit_price_discount") -> dict:
    """Gross, discount and net amount columns of an order line, exact and unrounded."""
    q, p, r = F.col(qty), F.col(price), F.col(rate)
    return {
        "gross_sales_amount": money.gross_amount(q, p),
        "discount_amount": money.discount_amount(q, p, r),
        "net_sales_amount": money.net_amount(q, p, r),
    }


def line_sales_amounts(detail: DataFrame) -> DataFrame:
    """Amounts of every Silver order line, orphans included."""
    return detail.select(
        "sales_order_id",
        "sales_order_detail_id",
        *[c.alias(n) for n, c in line_amounts().items()],
    )


def order_period_keys(header: DataFrame) -> DataFrame:
    """Calendar parts and yyyyMMdd key of every order's date."""
    return header.select(
        "sales_order_id",
        *[c.alias(n) for n, c in dates.period_parts(F.col("order_date")).items()],
    )


def fact_sales(detail: DataFrame, header: DataFrame, at: datetime) -> DataFrame:
    """One row per order line whose order exists, with header attributes and amounts.

    Header amounts repeat on each line and must not be summed from this table;
    fact_orders holds them once per order.
    """
    d = detail.select(
        "sales_order_detail_id", "sales_order_id", "product_id", "order_qty",
        "unit_price", "unit_price_discount",
    ).alias("d")
    h = header.select(
        "sales_order_id", "customer_id", "order_date", "due_date", "ship_date", "status",
        "sub_total", "tax_amt", "freight", "total_due",
    ).alias("h")
    joined = d.join(h, F.col("d.sales_order_id") == F.col("h.sales_order_id"), "inner").select(
        "d.sales_order_detail_id", "d.sales_order_id", "h.customer_id", "d.product_id",
        "h.order_date", "h.due_date", "h.ship_date", "h.status", "d.order_qty",
        "d.unit_price", "d.unit_price_discount", "h.sub_total", "h.tax_amt", "h.freight",
        "h.total_due",
    )
    out = joined.withColumns(line_amounts()).withColumns(
        dates.period_parts(F.col("order_date"))
    )
    return stamp_gold(out, at).select(*FACT_SALES_COLUMNS)


def fact_orders(header: DataFrame, at: datetime) -> DataFrame:
    """One row per Silver order with its header amounts and date keys."""
    out = header.select(
        "sales_order_id", "customer_id", "order_date", "due_date", "ship_date", "status",
        "sub_total", "tax_amt", "freight", "total_due",
    ).withColumns(dates.period_parts(F.col("order_date")))
    return stamp_gold(out, at)


def dim_seller(supplier: DataFrame, at: datetime) -> DataFrame:
    """One row per seller key; repeats keep the smallest name, then balance."""
    rank = Window.partitionBy("s_suppkey").orderBy(
        F.col("s_name").asc_nulls_last(), F.col("s_acctbal").asc_nulls_last()
    )
    best = (
        supplier.where(F.col("s_suppkey").isNotNull())
        .withColumn("__rank", F.row_number().over(rank))
        .where(F.col("__rank") == 1)
    )
    out = best.select(
        F.col("s_suppkey").cast("bigint").alias("seller_id"),
        F.trim(F.col("s_name")).alias("seller_name"),
        F.col("s_nationkey").cast("int").alias("nation_id"),
        F.col("s_acctbal").cast("double").alias("account_balance"),
    )
    return stamp_gold(out, at)
