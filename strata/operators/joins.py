"""Join operators of the star schema and a size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ADDRESS_COLUMNS = (
    "address_line1",
    "address_line2",
    "city",
    "state_province",
    "country_region",
    "postal_code",
)


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only if it holds at most ``max_rows`` rows.

    The bound is checked with a limited count, one small job that stops as soon
    as the bound is exceeded; beyond it the frame is returned unmarked and the
    join stays a shuffle join, which AQE may still convert from measured sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def join_customer_addresses(customer: DataFrame, bridge: DataFrame, address: DataFrame) -> DataFrame:
    """Every customer with every bridge row, addresses attached where they exist.

    Inputs are snake-cased Silver frames.  A customer without bridge rows gives
    one row of NULLs; an address that dangles leaves the address side NULL.
    """
    c = customer.select("customer_id").alias("c")
    b = bridge.select(
        "customer_id", F.col("address_id").alias("bridge_address_id"), "address_type"
    ).alias("b")
    a = address.select(
        "address_id", "city", "state_province", "country_region", "postal_code"
    ).alias("a")
    return (
        c.join(b, F.col("c.customer_id") == F.col("b.customer_id"), "left")
        .join(a, F.col("b.bridge_address_id") == F.col("a.address_id"), "left")
        .select(
            F.col("c.customer_id"),
            F.col("b.bridge_address_id"),
            F.col("b.address_type"),
            F.col("a.address_id"),
            F.col("a.city"),
            F.col("a.state_province"),
            F.col("a.country_region"),
            F.col("a.postal_code"),
        )
    )


def chosen_addresses(bridge: DataFrame, address: DataFrame) -> DataFrame:
    """One address per customer among the bridge rows that match an address.

    The lowest matching address_id wins, so the choice is repeatable.  The
    inner join drops dangling bridge rows before the choice, so a customer
    with any valid address always gets one.  ``row_number() = 1`` is cut per
    map task before the shuffle, which bounds the work of a customer with many
    addresses.
    """
    b = bridge.select("customer_id", "address_id").alias("b")
    a = address.select("address_id", *ADDRESS_COLUMNS).alias("a")
    matched = b.join(a, F.col("b.address_id") == F.col("a.address_id"), "inner").select(
        F.col("b.customer_id").alias("customer_id"),
        F.col("a.address_id").alias("address_id"),
        *[F.col(f"a.{c}").alias(c) for c in ADDRESS_COLUMNS],
    )
    rank = Window.partitionBy("customer_id").orderBy(F.col("address_id").asc())
    return (
        matched.where(F.col("customer_id").isNotNull())
        .withColumn("__rank", F.row_number().over(rank))
        .where(F.col("__rank") == 1)
        .drop("__rank")
    )


def one_address_per_customer(customer: DataFrame, bridge: DataFrame, address: DataFrame) -> DataFrame:
    """Each Silver customer with its chosen address id, city and country, or NULLs."""
    chosen = chosen_addresses(bridge, address).alias("x")
    c = customer.select("customer_id").alias("c")
    return c.join(chosen, F.col("c.customer_id") == F.col("x.customer_id"), "left").select(
        F.col("c.customer_id"),
        F.col("x.address_id"),
        F.col("x.city"),
        F.col("x.country_region"),
    )


# Lookup tables of the product dimension stay small (tens or hundreds of rows);
# above this bound they are joined by shuffle instead of broadcast.
LOOKUP_BROADCAST_ROWS = 100_000


def product_lookups(category: DataFrame, model: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Category and model lookups, broadcast when their size bound holds."""
    cat = category.select(
        F.col("product_category_id").alias("lk_category_id"),
        F.col("name").alias("lk_category_name"),
    )
    mod = model.select(
        F.col("product_model_id").alias("lk_model_id"),
        F.col("name").alias("lk_model_name"),
    )
    return bounded_broadcast(cat, LOOKUP_BROADCAST_ROWS), bounded_broadcast(mod, LOOKUP_BROADCAST_ROWS)


def with_product_lookups(product: DataFrame, category: DataFrame, model: DataFrame) -> DataFrame:
    """Products left-joined to their category and model; lookup ids come from the lookup side."""
    cat, mod = product_lookups(category, model)
    return product.join(
        cat, F.col("product_category_id") == F.col("lk_category_id"), "left"
    ).join(mod, F.col("product_model_id") == F.col("lk_model_id"), "left")


def join_product_lookups(product: DataFrame, category: DataFrame, model: DataFrame) -> DataFrame:
    """Product ids with the category and model ids and names taken from the lookups."""
    return with_product_lookups(product, category, model).select(
        "product_id",
        F.col("lk_category_id").alias("product_category_id"),
        F.col("lk_category_name").alias("category_name"),
        F.col("lk_model_id").alias("product_model_id"),
        F.col("lk_model_name").alias("model_name"),
    )


def join_order_lines(detail: DataFrame, header: DataFrame) -> DataFrame:
    """Inner join of order lines and headers; orphan lines and empty orders drop out."""
    d = detail.select("sales_order_id", "sales_order_detail_id", "product_id", "order_qty").alias("d")
    h = header.select("sales_order_id", "customer_id", "order_date").alias("h")
    return d.join(h, F.col("d.sales_order_id") == F.col("h.sales_order_id"), "inner").select(
        F.col("d.sales_order_id"),
        F.col("d.sales_order_detail_id"),
        F.col("h.customer_id"),
        F.col("h.order_date"),
        F.col("d.product_id"),
        F.col("d.order_qty"),
    )
