"""Which products are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of an order that meet in one task; larger orders are dealt out in parts of about this size.
PART = 1000


def product_pairs(contents: DataFrame, part: int = PART) -> DataFrame:
    """Pairs of different products (``product_id_a`` the smaller) with the orders that hold both.

    ``contents`` has each product of an order once.  The products of a very large
    order are split into parts, and every two parts meet under a key of their
    own, so its pairs are made by many tasks.
    """
    sizes = contents.groupBy(F.col("sales_order_id").alias("__order")).count().where(F.col("count") > part)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / part)
    dealt = contents.join(sizes, F.col("sales_order_id") == F.col("__order"), "left").select(
        "sales_order_id", "product_id", F.pmod(F.xxhash64("product_id"), parts).alias("part"), F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)).alias("other"))
    cells = dealt.select("sales_order_id", "product_id", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
    # Products of one part meet in that part's own cell only.
    pairs = cells.alias("a").join(cells.alias("b"), F.expr(
        "a.sales_order_id = b.sales_order_id AND a.low = b.low AND a.high = b.high AND a.product_id < b.product_id AND (a.low = a.high OR a.part <> b.part)"))
    return pairs.groupBy(F.col("a.product_id").alias("product_id_a"), F.col("b.product_id").alias("product_id_b")).agg(
        F.count(F.lit(1)).alias("orders_together"))


def products_bought_together(contents: DataFrame) -> DataFrame:
    """Product pairs with their orders, the orders of each product, and the lift over chance.

    ``contents`` (sales_order_id and product_id, each pair once) is read several times, so it should be a stored table.
    """
    orders = contents.select("sales_order_id").distinct().count()
    held = contents.groupBy("product_id").agg(F.count(F.lit(1)).alias("held"))
    a = held.select(F.col("product_id").alias("product_id_a"), F.col("held").alias("orders_a"))
    b = held.select(F.col("product_id").alias("product_id_b"), F.col("held").alias("orders_b"))
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return product_pairs(contents).join(a, "product_id_a").join(b, "product_id_b").select(
        "product_id_a", "product_id_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
