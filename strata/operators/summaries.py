"""Gold summaries, dashboard measures and audit counts over the star schema.

Aggregations run before joins wherever the join key is the grouping key, so
hot customers or products are folded by partial aggregation before any
shuffle, and only one row per key meets the dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import round_money

# Relative standard deviation for approximate distinct counts; 1% keeps
# estimates well inside a 5% tolerance.
APPROX_RSD = 0.01


_MEASURES = {"sum": F.sum, "avg": F.avg, "max": F.max, "min": F.min, "count": F.count}


def grouped_measures(df: DataFrame, keys: Sequence[str], measures: dict[str, tuple[str, str]],
                     rounded: Sequence[str] = ()) -> DataFrame:
    """Grouped sums, means, maxima, minima and counts: ``{output: (function, column)}``.

    Outputs named in ``rounded`` are rounded half-up to 2 places after aggregating.
    """
    aggs = []
    for out, (fn, col) in measures.items():
        expr = _MEASURES[fn](col)
        aggs.append((round_money(expr) if out in rounded else expr).alias(out))
    return df.groupBy(*keys).agg(*aggs)


def grouped_count_distinct(df: DataFrame, keys: Sequence[str], cols: dict[str, str]) -> DataFrame:
    """Exact distinct counts of non-NULL values per group: ``{output: column}``."""
    return df.groupBy(*keys).agg(*[F.countDistinct(c).alias(o) for o, c in cols.items()])


def customer_sales_summary(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer with sales: distinct orders, units, net total, mean line value, last order.

    Totals are computed before names are attached, so an unknown (or NULL)
    customer keeps its totals with NULL names.
    """
    totals = fact.groupBy("customer_id").agg(
        F.countDistinct("sales_order_id").alias("total_orders"),
        F.sum("order_qty").cast("bigint").alias("total_units_purchased"),
        round_money(F.sum("net_sales_amount")).alias("total_sales"),
        round_money(F.avg("net_sales_amount")).alias("average_line_value"),
        F.max("order_date").alias("last_order_date"),
    )
    return with_customer_names(totals, dim_customer)


def with_customer_names(totals: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Customer totals with the names and places of known customers."""
    names = dim_customer.select(
        "customer_id", "first_name", "last_name", "company_name", "city", "country_region"
    ).alias("n")
    return totals.alias("t").join(names, F.col("t.customer_id") == F.col("n.customer_id"), "left").select(
        F.col("t.customer_id"),
        "n.first_name", "n.last_name", "n.company_name", "n.city", "n.country_region",
        "t.total_orders", "t.total_units_purchased", "t.total_sales",
        "t.average_line_value", "t.last_order_date",
    )


def product_totals(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per product: units, distinct orders and unrounded gross, discount and net sums.

    ``within`` is as in customer_month_totals.
    """
    return fact.groupBy(*within, "product_id").agg(
        F.sum("order_qty").cast("bigint").alias("units_sold"),
        F.countDistinct("sales_order_id").alias("order_count"),
        F.sum("gross_sales_amount").alias("gross_sum"),
        F.sum("discount_amount").alias("discount_sum"),
        F.sum("net_sales_amount").alias("net_sum"),
    )


def product_sales_summary(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product with sales: units, orders, rounded gross, discount and net sales.

    Aggregates first and joins the dimension after; equal to joining first
    because product_id is the dimension's key, and a hot product meets the
    join as one row.
    """
    return with_product_names(product_totals(fact), dim_product)


def with_product_names(totals: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Product totals, rounded, with the names and categories of known products."""
    names = dim_product.select("product_id", "product_name", "product_category").alias("p")
    return totals.alias("t").join(names, F.col("t.product_id") == F.col("p.product_id"), "left").select(
        F.col("t.product_id"),
        "p.product_name",
        "p.product_category",
        "t.units_sold",
        "t.order_count",
        round_money(F.col("t.gross_sum")).alias("gross_sales"),
        round_money(F.col("t.discount_sum")).alias("discount_amount"),
        round_money(F.col("t.net_sum")).alias("net_sales"),
    )


def order_totals(fact: DataFrame) -> DataFrame:
    """One row per order of the fact: its period, customer, units and net sum.

    Period and customer come from the order header, so they are fixed per
    sales_order_id and grouping by them adds no rows.
    """
    return fact.groupBy("order_year", "order_month", "sales_order_id", "customer_id").agg(
        F.sum("order_qty").alias("units"), F.sum("net_sales_amount").alias("net")
    )


def monthly_sales_summary(fact: DataFrame) -> DataFrame:
    """Per month with sales: orders, distinct customers, units and net sales, in calendar order.

    Lines are folded to orders first, so the month level needs only one
    distinct count (customers) instead of two over every line.
    """
    per_order = order_totals(fact)
    return (
        per_order.groupBy("order_year", "order_month")
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.countDistinct("customer_id").alias("unique_customers"),
            F.sum("units").cast("bigint").alias("units_sold"),
            round_money(F.sum("net")).alias("net_sales"),
        )
        .orderBy("order_year", "order_month")
    )


def customer_month_totals(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Partial totals per customer and month, from which both summaries below can be made.

    ``within`` names columns that no order crosses, such as a range of order ids,
    so totals of several such parts add up.
    """
    return fact.groupBy(*within, "order_year", "order_month", "customer_id").agg(
        F.countDistinct("sales_order_id").alias("orders"), F.count(F.lit(1)).alias("lines"), F.sum("order_qty").cast("bigint").alias("units"),
        F.sum("net_sales_amount").alias("net"), F.max("order_date").alias("last_order_date"),
    )


def monthly_summary_of_totals(totals: DataFrame) -> DataFrame:
    """What monthly_sales_summary gives, from partial totals."""
    return totals.groupBy("order_year", "order_month").agg(
        F.sum("orders").alias("total_orders"), F.countDistinct("customer_id").alias("unique_customers"),
        F.sum("units").alias("units_sold"), round_money(F.sum("net")).alias("net_sales"),
    )


def customer_summary_of_totals(totals: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """What customer_sales_summary gives, from partial totals."""
    # These types leave room for the digits that decide how a mean is rounded.
    mean = F.sum("net").cast("decimal(28,6)") / F.sum("lines").cast("decimal(10,0)")
    summed = totals.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"), F.sum("units").alias("total_units_purchased"), round_money(F.sum("net")).alias("total_sales"),
        round_money(mean).alias("average_line_value"), F.max("last_order_date").alias("last_order_date"),
    )
    return with_customer_names(summed, dim_customer)


def product_summary_of_totals(totals: DataFrame, dim_product: DataFrame) -> DataFrame:
    """What product_sales_summary gives, from product_totals of parts of the fact."""
    names = ("units_sold", "order_count", "gross_sum", "discount_sum", "net_sum")
    return with_product_names(totals.groupBy("product_id").agg(*[F.sum(n).alias(n) for n in names]), dim_product)


def order_status_summary(fact_orders: DataFrame) -> DataFrame:
    """Per month and order status: orders and their total due, from the order fact.

    Header amounts are counted once per order here; the line fact repeats them.
    """
    return fact_orders.groupBy("order_year", "order_month", "status").agg(
        F.count(F.lit(1)).alias("order_count"),
        round_money(F.sum("total_due")).alias("total_due"),
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first order, followed month by month.

    One row per (cohort month, order month) with lines: active customers,
    their distinct orders and net sales rounded once.  Lines are folded per
    customer and month before the first-order month is joined back, so a hot
    customer meets the join as one row per month; lines without a customer
    have no cohort and are left out.
    """
    known = fact.where(F.col("customer_id").isNotNull())
    monthly = known.groupBy("customer_id", "order_year", "order_month").agg(
        F.countDistinct("sales_order_id").alias("orders"), F.sum("net_sales_amount").alias("net")
    )
    # yyyyMM as one integer keeps the minimum a fixed-width hash aggregate
    first = monthly.groupBy(F.col("customer_id").alias("__c")).agg(
        F.min(F.col("order_year") * 100 + F.col("order_month")).alias("__first")
    )
    joined = monthly.join(first, monthly["customer_id"] == first["__c"], "inner")
    return joined.groupBy(
        (F.col("__first") / 100).cast("int").alias("cohort_year"), (F.col("__first") % 100).cast("int").alias("cohort_month"),
        "order_year", "order_month",
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        round_money(F.sum("net")).alias("net_sales"),
    )


def product_price_drift(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product and month with lines: how many lines sold away from the list price.

    Only products of the dimension with a list price are reported.  Lines are
    folded per product, month and unit price first, so a hot product meets the
    dimension as one row per price it sold at.
    """
    prices = fact.groupBy("product_id", "order_year", "order_month", "unit_price").agg(
        F.count(F.lit(1)).alias("__lines")
    )
    listed = dim_product.where(F.col("list_price").isNotNull()).select(
        F.col("product_id").alias("__p"), "list_price"
    )
    joined = prices.join(listed, prices["product_id"] == listed["__p"], "inner")
    return joined.groupBy("product_id", "order_year", "order_month", "list_price").agg(
        F.sum("__lines").cast("bigint").alias("lines"),
        F.sum(F.when(F.col("unit_price") != F.col("list_price"), F.col("__lines")).otherwise(0))
        .cast("bigint").alias("off_list_lines"),
        F.min("unit_price").alias("min_unit_price"),
        F.max("unit_price").alias("max_unit_price"),
    )


def kpi_total_sales(fact: DataFrame) -> DataFrame:
    """One row: net sales over all lines, rounded once; NULL without lines."""
    return fact.agg(round_money(F.sum("net_sales_amount")).alias("total_sales"))


def kpi_product_count(dim_product: DataFrame) -> DataFrame:
    """One row: the number of distinct products in the dimension."""
    return dim_product.agg(F.countDistinct("product_id").alias("product_count"))


def customer_distribution(dim_customer: DataFrame, by: str = "title") -> DataFrame:
    """Customers per value of ``by``, NULL being one group."""
    return dim_customer.groupBy(by).agg(F.count(F.lit(1)).alias("customer_count"))


def _with_category(per_product: DataFrame, dim_product: DataFrame) -> DataFrame:
    names = dim_product.select(
        F.col("product_id").alias("d_product_id"), "product_category"
    )
    return per_product.join(names, F.col("product_id") == F.col("d_product_id"), "left")


def category_breakdown(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product category among fact lines: products sold and net sales.

    Lines are summed per product before the dimension join; each product then
    counts once in its category (NULL for unknown products or no category).
    """
    per_product = fact.groupBy("product_id").agg(F.sum("net_sales_amount").alias("net"))
    return (
        _with_category(per_product, dim_product)
        .groupBy("product_category")
        .agg(
            F.countDistinct("product_id").alias("product_count"),
            round_money(F.sum("net")).alias("net_sales"),
        )
    )


def sales_by_category_month(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Units and net sales per product category and month."""
    per_product = fact.groupBy("product_id", "order_year", "order_month").agg(
        F.sum("order_qty").alias("units"), F.sum("net_sales_amount").alias("net")
    )
    return (
        _with_category(per_product, dim_product)
        .groupBy("product_category", "order_year", "order_month")
        .agg(
            F.sum("units").cast("bigint").alias("units_sold"),
            round_money(F.sum("net")).alias("net_sales"),
        )
    )


def slice_sales(
    fact: DataFrame,
    dim_customer: DataFrame,
    dim_product: DataFrame,
    titles: Sequence[str] = (),
    categories: Sequence[str] = (),
    **filters: Sequence,
) -> DataFrame:
    """Fact rows restricted by dimension attributes, each row at most once.

    ``titles`` restricts dim_customer.title and ``categories``
    dim_product.product_category; further keyword filters name any column of
    either dimension.  Matching is exact and NULL never matches; an empty list
    restricts nothing.  Semi joins keep fact rows unchanged and never repeat
    them.
    """
    customer_filters = {"title": list(titles)}
    product_filters = {"product_category": list(categories)}
    for column, values in filters.items():
        if column in dim_customer.columns:
            customer_filters[column] = list(values)
        elif column in dim_product.columns:
            product_filters[column] = list(values)
        else:
            raise ValueError(f"no dimension column named {column!r}")
    out = fact
    for dim, key, conds in (
        (dim_customer, "customer_id", customer_filters),
        (dim_product, "product_id", product_filters),
    ):
        active = {c: v for c, v in conds.items() if v}
        if not active:
            continue
        keep = dim
        for column, values in active.items():
            keep = keep.where(F.col(column).isin(values))
        keys = keep.select(F.col(key).alias("__key")).where(F.col("__key").isNotNull())
        out = out.join(keys, out[key] == keys["__key"], "left_semi")
    return out


def slice_sales_by_gender(fact: DataFrame, profiles: DataFrame, genders: Sequence[str]) -> DataFrame:
    """Fact rows of customers whose latest profile states one of ``genders``, each at most once.

    Spaces around the stated gender are ignored; case is not.  A latest profile
    without a gender matches nothing, whatever earlier ones said.  An empty list
    restricts nothing.
    """
    if not genders:
        return fact
    # max_by keeps a NULL gender when the latest row has one.
    latest = profiles.groupBy(F.col("CustomerID").alias("__key")).agg(F.max_by("Gender", "ModifiedDate").alias("__gender"))
    keys = latest.where(F.trim("__gender").isin(*genders)).select("__key")
    return fact.join(keys, fact["customer_id"] == keys["__key"], "left_semi")


def sales_overview_kpis(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> DataFrame:
    """One row: total net sales, product, customer and category counts.

    Each measure is a one-row aggregate of its own table; the three rows are
    stacked and folded, so no join pairs rows.
    """
    sales = fact.agg(F.sum("net_sales_amount").alias("s")).select(
        "s", F.lit(None).cast("bigint").alias("p"), F.lit(None).cast("bigint").alias("c"),
        F.lit(None).cast("bigint").alias("k"),
    )
    products = dim_product.agg(
        F.countDistinct("product_id").alias("p"), F.countDistinct("product_category").alias("k")
    ).select(F.lit(None).cast(sales.schema["s"].dataType).alias("s"), "p",
             F.lit(None).cast("bigint").alias("c"), "k")
    customers = dim_customer.agg(F.countDistinct("customer_id").alias("c")).select(
        F.lit(None).cast(sales.schema["s"].dataType).alias("s"),
        F.lit(None).cast("bigint").alias("p"), "c", F.lit(None).cast("bigint").alias("k"),
    )
    return sales.unionByName(products).unionByName(customers).agg(
        round_money(F.sum("s")).alias("total_sales"),
        F.max("p").alias("product_count"),
        F.max("c").alias("customer_count"),
        F.max("k").alias("category_count"),
    )


def approx_product_order_count(fact: DataFrame) -> DataFrame:
    """Per product with lines: HyperLogLog estimate of its distinct orders.

    These sketches start as short lists and grow with what they hold, so the
    many products with few orders cost little in memory and shuffle.
    """
    sketch = F.hll_sketch_agg("sales_order_id", F.lit(14))
    return fact.groupBy("product_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("approx_order_count"))


def approx_unique_customers_by_month(fact: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per month with lines: HyperLogLog++ estimate of distinct non-NULL customers."""
    return fact.groupBy("order_year", "order_month").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_unique_customers")
    )


def orders_without_lines(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Silver orders with no Silver line, which the sales fact leaves out.

    Lines are folded to distinct order ids before the anti join, so the
    shuffle carries orders, not lines.
    """
    lines = detail.select(F.col("sales_order_id").alias("__order")).distinct()
    return header.join(lines, header["sales_order_id"] == lines["__order"], "left_anti").select(
        "sales_order_id", "customer_id", "order_date", "total_due"
    )


def order_total_reconciliation(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Orders whose subtotal differs from the rounded sum of their lines' net amounts."""
    q, p, r = F.col("order_qty"), F.col("unit_price"), F.col("unit_price_discount")
    lines = detail.groupBy(F.col("sales_order_id").alias("__order")).agg(
        round_money(F.sum(q * p * (F.lit(1) - r))).alias("line_net_total")
    )
    joined = header.join(lines, header["sales_order_id"] == lines["__order"], "inner")
    return joined.where(~F.col("sub_total").eqNullSafe(F.col("line_net_total"))).select(
        "sales_order_id",
        "sub_total",
        "line_net_total",
        (F.col("sub_total") - F.col("line_net_total")).cast("decimal(38,4)").alias("difference"),
    )


def fact_orphan_keys(
    fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Fact lines whose customer, product or date key is missing from its dimension.

    Lines are counted per key first (partial aggregation folds hot keys before
    the shuffle), then only the per-key counts meet each dimension in an anti
    join; a NULL key never matches, so it counts as missing.
    """

    def missing(key: str, dim: DataFrame, dim_key: str, check: str) -> DataFrame:
        per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("__n"))
        keys = dim.select(F.col(dim_key).alias("__k"))
        absent = per_key.join(keys, per_key[key] == keys["__k"], "left_anti")
        return absent.agg(F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("line_count")).select(
            F.lit(check).alias("check_name"), "line_count"
        )

    return (
        missing("customer_id", dim_customer, "customer_id", "customer_missing")
        .unionByName(missing("product_id", dim_product, "product_id", "product_missing"))
        .unionByName(missing("order_date_key", dim_date, "date_key", "date_missing"))
    )
