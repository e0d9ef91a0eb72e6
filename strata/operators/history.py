"""Reading tables as they were: versions of rows and their periods of validity.

A raw table holds every version of a row that a copy has seen, each with the time it
was made.  A version is valid from then until the next one of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import net_amount, round_money
from strata.functions.text import quote_identifier
from strata.operators import clean, dedup, quality
from strata.specs import SALES_SPECS, TableSpec

UNTIL = "__until"


def valid_versions(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Cleaned versions of each key, with the next version's time in ``__until`` (NULL for the latest).

    Rows with a NULL in the key are dropped, and versions of one key and time
    count once.  A version that breaks a rule of the table ends the one before it
    and is left out itself.
    """
    changed, keys = spec.latest_by[0], [quote_identifier(k) for k in spec.keys]
    cleaned = clean.parse_date_columns(clean.trim_strings(raw)).dropna(subset=list(spec.keys))
    # Both steps below look at one key at a time, so they share this shuffle.
    once = dedup.dedup_by_key(cleaned.repartition(*keys), (*spec.keys, changed), latest_by=())
    following = F.lead(changed).over(Window.partitionBy(*keys).orderBy(changed))
    return quality.apply_rules(once.withColumn(UNTIL, following), spec.rules)


def product_history(product: DataFrame) -> DataFrame:
    """Every valid version of each raw product with its period; ``valid_to`` is exclusive."""
    return valid_versions(product, SALES_SPECS["Product"]).select(
        F.col("ProductID").alias("product_id"), F.col("Name").alias("product_name"), F.col("ProductNumber").alias("product_number"),
        F.col("StandardCost").alias("standard_cost"), F.col("ListPrice").alias("list_price"),
        F.col("ModifiedDate").alias("valid_from"), F.col(UNTIL).alias("valid_to"), F.col(UNTIL).isNull().alias("is_current"),
    )


def monthly_restatement(header: DataFrame, detail: DataFrame, report_day: int = 5) -> DataFrame:
    """Net sales per month as first reported and as known now, from raw headers and order lines.

    A month is first reported at the start of day ``report_day`` of the month
    after it.  Each header version then says at which moments its order counts
    for its month: at that month's report, now, or both.  One join with the line
    versions known at those moments gives both totals of all months.
    """
    h = valid_versions(header, SALES_SPECS["SalesOrderHeader"])
    month = F.trunc(F.col("OrderDate").cast("date"), "MM")
    due = F.date_add(F.add_months(month, 1), report_day - 1).cast("timestamp_ntz")
    reported = (F.col("ModifiedDate") < due) & (F.col(UNTIL).isNull() | (F.col(UNTIL) >= due))
    moments = F.explode(F.array_compact(F.array(
        F.when(reported, F.struct(due.alias("as_of"))), F.when(F.col(UNTIL).isNull(), F.struct(F.lit(None).cast("timestamp_ntz").alias("as_of"))),
    )))
    counted = h.select(
        F.col("SalesOrderID").alias("__order"), F.year(month).alias("order_year"), F.month(month).alias("order_month"), moments.alias("__at")
    ).select("*", F.col("__at.as_of").alias("__as_of"))
    d = valid_versions(detail, SALES_SPECS["SalesOrderDetail"]).select(
        "SalesOrderID", "ModifiedDate", UNTIL, net_amount(F.col("OrderQty"), F.col("UnitPrice"), F.col("UnitPriceDiscount")).alias("__net"))
    known = F.when(F.col("__as_of").isNull(), F.col(UNTIL).isNull()).otherwise(
        (F.col("ModifiedDate") < F.col("__as_of")) & (F.col(UNTIL).isNull() | (F.col(UNTIL) >= F.col("__as_of"))))
    total = lambda side: round_money(F.coalesce(F.sum(F.when(side, F.col("__net"))), F.lit(0)))
    return d.join(counted, (d["SalesOrderID"] == counted["__order"]) & known).groupBy("order_year", "order_month").agg(
        total(F.col("__as_of").isNotNull()).alias("reported_net_sales"), total(F.col("__as_of").isNull()).alias("current_net_sales"),
    ).withColumn("difference", (F.col("current_net_sales") - F.col("reported_net_sales")).cast("decimal(38,2)"))


def product_profit(fact: DataFrame, history: DataFrame) -> DataFrame:
    """What each product of the sales fact earns after its cost at the time of sale and its share of freight.

    A line costs what the product's latest version not after the order date says,
    or its first version if all are later.  An order's freight is shared among
    its lines by quantity.  Lines are folded per product and day before they meet
    the versions, so a hot product meets them as one row a day.
    """
    per_order = fact.groupBy("sales_order_id", "product_id", "order_date").agg(
        F.sum("order_qty").alias("qty"), F.sum("net_sales_amount").alias("net"), F.max("freight").alias("freight"))
    shared = Window.partitionBy("sales_order_id")
    share = F.col("freight").cast("double") * F.col("qty") / F.sum("qty").over(shared)
    daily = per_order.withColumn("share", share).groupBy("product_id", "order_date").agg(
        F.sum("qty").alias("qty"), F.sum("net").alias("net"), F.sum("share").alias("share"))
    versions = Window.partitionBy("product_id").orderBy("valid_from")
    cost = history.select(
        F.col("product_id").alias("__product"), F.col("standard_cost"),
        F.when(F.lag("valid_from").over(versions).isNotNull(), F.col("valid_from")).alias("__from"), F.lead("valid_from").over(versions).alias("__to"),
    )
    then = (F.col("__from").isNull() | (F.col("__from") <= F.col("order_date"))) & (F.col("__to").isNull() | (F.col("__to") > F.col("order_date")))
    sold = daily.join(cost, (F.col("product_id") == F.col("__product")) & then, "left")
    return sold.groupBy("product_id").agg(
        F.sum("qty").cast("bigint").alias("units_sold"),
        round_money(F.sum("net")).alias("net_sales"),
        F.when(F.max("__product").isNotNull(), round_money(F.sum(F.col("qty") * F.col("standard_cost")))).alias("product_cost"),
        F.sum("share").alias("freight_share"),
    ).withColumn("profit", (F.col("net_sales") - F.col("product_cost")).cast("double") - F.col("freight_share"))


def sales_gap(header: DataFrame, detail: DataFrame) -> DataFrame:
    """What became of every raw order line on its way to the sales fact: lines and net amount per month and outcome.

    Outcomes, of which the first that applies counts: ``invalid`` without a key,
    ``replaced`` by another row of the key, ``invalid`` by the table's rules,
    ``order missing``, ``order invalid``, and ``counted`` for lines in the fact.
    The month is that of the order's latest version, whether valid or not.
    """
    spec, orders = SALES_SPECS["SalesOrderDetail"], SALES_SPECS["SalesOrderHeader"]
    lines = clean.parse_date_columns(clean.trim_strings(detail))
    amount = F.coalesce(net_amount(F.col("OrderQty"), F.col("UnitPrice"), F.col("UnitPriceDiscount")), F.lit(0))
    key = [F.col(quote_identifier(k)) for k in spec.keys]
    whole = key[0].isNotNull() & key[1].isNotNull()
    sound = F.expr(" AND ".join(rule.sql() for rule in spec.rules))
    own = lambda df, outcome: df.select("SalesOrderID", outcome.alias("__own"), amount.alias("__net"))
    # Lines without a key need no rank, so they don't gather in one task for it.
    keyed = lines.where(whole).withColumn("__rank", dedup.rank_in_key(lines, spec.keys, spec.latest_by))
    traced = own(keyed, F.when(F.col("__rank") > 1, "replaced").when(~sound, "invalid")).unionByName(own(lines.where(~whole), F.lit("invalid")))
    h = dedup.dedup_by_key(clean.parse_date_columns(clean.trim_strings(header)).dropna(subset=list(orders.keys)), orders.keys, orders.latest_by)
    h = h.select(
        F.col("SalesOrderID").alias("__order"), F.year("OrderDate").alias("order_year"), F.month("OrderDate").alias("order_month"),
        F.expr(" AND ".join(rule.sql() for rule in orders.rules)).alias("__valid"))
    outcome = F.coalesce("__own", F.when(F.col("__order").isNull(), "order missing").when(~F.col("__valid"), "order invalid").otherwise("counted"))
    return traced.join(h, F.col("SalesOrderID") == F.col("__order"), "left").groupBy("order_year", "order_month", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("line_count"), round_money(F.sum("__net")).alias("net_amount"))
