"""Silver to Gold: the star schema, its summaries, and query entry points over it.

The job writes dimensions and the fact first and reads them back for the
summaries, so the fact join is evaluated once per run and each table is
written by one action that also counts its rows.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators import joins, star, summaries
from strata.plans.runs import LazyFrames, read_commit, run_concurrently, run_time, write_and_read, write_commit
from strata.plans.silver import silver_frames
from strata.sources import extracts, files
from strata.sources.storage import fresh_dir

GOLD_TABLES = (
    "dim_customer", "dim_product", "dim_date", "fact_sales",
    "customer_sales_summary", "product_sales_summary", "monthly_sales_summary",
)


def star_tables(silver, at: datetime) -> LazyFrames:
    """Dimensions and fact over snake-cased Silver frames, each planned on first use."""
    return LazyFrames({
        "dim_customer": lambda: star.dim_customer(silver["Customer"], silver["CustomerAddress"], silver["Address"], at),
        "dim_product": lambda: star.dim_product(silver["Product"], silver["ProductCategory"], silver["ProductModel"], at),
        "dim_date": lambda: star.dim_date(silver["SalesOrderHeader"]),
        "fact_sales": lambda: star.fact_sales(silver["SalesOrderDetail"], silver["SalesOrderHeader"], at),
    })


def summary_tables(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame) -> dict[str, DataFrame]:
    """The three summaries over (written) fact and dimension tables."""
    return {
        "customer_sales_summary": summaries.customer_sales_summary(fact, dim_customer),
        "product_sales_summary": summaries.product_sales_summary(fact, dim_product),
        "monthly_sales_summary": summaries.monthly_sales_summary(fact),
    }


def write_gold_table(spark, df, gold_root, schema, name, run_id, fmt) -> int:
    """Write one Gold table unless this run already committed it; return its rows written."""
    record = read_commit(spark, gold_root, run_id, name)
    if record is not None:
        return int(record["rows_written"])
    obs = Observation()
    files.overwrite_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), files.table_path(gold_root, schema, name), fmt)
    rows = int(obs.get["rows"])
    write_commit(spark, gold_root, run_id, name, {"table_name": name, "rows_written": rows})
    return rows


def build_gold(
    spark: SparkSession,
    silver: dict[str, DataFrame],
    gold_root: str,
    schema: str = "SalesLT",
    at: datetime | None = None,
    run_id: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Write the seven Gold tables from snake-cased Silver frames; report rows written.

    A rerun with the same ``run_id`` after a stop skips tables already
    committed and replaces any partly written one whole.
    """
    at = at or run_time()
    run_id = run_id or uuid.uuid4().hex
    def write_all(tables: dict[str, DataFrame]) -> dict[str, int]:
        return run_concurrently({
            name: (lambda name=name, df=df: write_gold_table(spark, df, gold_root, schema, name, run_id, fmt))
            for name, df in tables.items()
        })

    counts = write_all(dict(star_tables(silver, at)))

    def read(name):
        return files.scan_table(spark, gold_root, schema, name, fmt)

    counts.update(write_all(summary_tables(read("fact_sales"), read("dim_customer"), read("dim_product"))))
    return spark.createDataFrame(
        [(n, counts[n]) for n in GOLD_TABLES], "table_name string, rows_written bigint"
    )


def read_silver_tables(spark: SparkSession, silver_root: str, schema: str = "SalesLT", fmt: str = "parquet") -> dict[str, DataFrame]:
    """The eight Silver sales tables, snake-cased, lineage columns dropped."""
    from strata.operators.clean import drop_lineage

    return {
        t: drop_lineage(files.scan_silver(spark, silver_root, schema, t, fmt)) for t in extracts.SALES_TABLES
    }


def silver_to_gold(
    spark: SparkSession,
    silver_root: str,
    gold_root: str,
    schema: str = "SalesLT",
    at: datetime | None = None,
    run_id: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read the Silver sales tables and write the seven Gold tables."""
    return build_gold(spark, read_silver_tables(spark, silver_root, schema, fmt), gold_root, schema, at, run_id, fmt)


# Query entry points: (spark, raw extract folder) -> DataFrame.


def _gold_query(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    root = fresh_dir(spark, f"gold-{name}")
    return write_and_read(spark, df, files.table_path(root, "SalesLT", name))


def _star(spark: SparkSession, raw_root: str) -> tuple[dict, dict]:
    silver = silver_frames(spark, raw_root)
    return silver, star_tables(silver, run_time())


def dim_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Customer dimension written as Gold and read back."""
    _, s = _star(spark, raw_root)
    return _gold_query(spark, "dim_customer", s["dim_customer"])


def dim_product(spark: SparkSession, raw_root: str) -> DataFrame:
    """Product dimension written as Gold and read back."""
    _, s = _star(spark, raw_root)
    return _gold_query(spark, "dim_product", s["dim_product"])


def dim_date(spark: SparkSession, raw_root: str) -> DataFrame:
    """Calendar dimension written as Gold and read back."""
    _, s = _star(spark, raw_root)
    return _gold_query(spark, "dim_date", s["dim_date"])


def fact_sales(spark: SparkSession, raw_root: str) -> DataFrame:
    """Sales fact written as Gold and read back."""
    _, s = _star(spark, raw_root)
    return _gold_query(spark, "fact_sales", s["fact_sales"])


def customer_sales_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per-customer totals written as Gold and read back."""
    _, s = _star(spark, raw_root)
    df = summaries.customer_sales_summary(s["fact_sales"], s["dim_customer"])
    return _gold_query(spark, "customer_sales_summary", df)


def product_sales_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per-product totals written as Gold and read back."""
    _, s = _star(spark, raw_root)
    df = summaries.product_sales_summary(s["fact_sales"], s["dim_product"])
    return _gold_query(spark, "product_sales_summary", df)


def monthly_sales_summary(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per-month totals written as Gold and read back in calendar order."""
    _, s = _star(spark, raw_root)
    written = _gold_query(spark, "monthly_sales_summary", summaries.monthly_sales_summary(s["fact_sales"]))
    return written.orderBy("order_year", "order_month")


def fact_orders(spark: SparkSession, raw_root: str) -> DataFrame:
    """Order fact, one row per Silver order, written as Gold and read back."""
    silver = silver_frames(spark, raw_root)
    return _gold_query(spark, "fact_orders", star.fact_orders(silver["SalesOrderHeader"], run_time()))


def dim_seller(spark: SparkSession, raw_root: str) -> DataFrame:
    """Seller dimension from the supplied supplier table, written as Gold and read back."""
    supplier = spark.read.parquet(f"{raw_root.rstrip('/')}/supplier.parquet")
    return _gold_query(spark, "dim_seller", star.dim_seller(supplier, run_time()))


def join_customer_addresses(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every Silver customer with every address its bridge rows point to."""
    s = silver_frames(spark, raw_root)
    return joins.join_customer_addresses(s["Customer"], s["CustomerAddress"], s["Address"])


def one_address_per_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each Silver customer with the single address chosen for it."""
    s = silver_frames(spark, raw_root)
    return joins.one_address_per_customer(s["Customer"], s["CustomerAddress"], s["Address"])


def join_product_lookups(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver products with category and model ids and names from the lookups."""
    s = silver_frames(spark, raw_root)
    return joins.join_product_lookups(s["Product"], s["ProductCategory"], s["ProductModel"])


def join_order_lines(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver order lines paired with their Silver headers."""
    s = silver_frames(spark, raw_root)
    return joins.join_order_lines(s["SalesOrderDetail"], s["SalesOrderHeader"])


def line_sales_amounts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Gross, discount and net amount of every Silver order line."""
    return star.line_sales_amounts(silver_frames(spark, raw_root)["SalesOrderDetail"])


def order_period_keys(spark: SparkSession, raw_root: str) -> DataFrame:
    """Calendar parts and date key of every Silver order."""
    return star.order_period_keys(silver_frames(spark, raw_root)["SalesOrderHeader"])


def order_date_bounds(spark: SparkSession, raw_root: str) -> DataFrame:
    """First and last Silver order date."""
    return star.order_date_bounds(silver_frames(spark, raw_root)["SalesOrderHeader"])


def monthly_sales_from_raw(header: DataFrame, detail: DataFrame, at: datetime | None = None) -> DataFrame:
    """Clean raw order headers and lines, build the sales fact and summarise it per month.

    For order data from any system once it is shaped like the sales source's
    SalesOrderHeader and SalesOrderDetail tables.
    """
    from strata.operators.clean import drop_lineage, snake_case_columns
    from strata.plans.silver import clean_table
    from strata.specs import SALES_SPECS

    at = at or run_time()
    h = snake_case_columns(drop_lineage(clean_table(header, SALES_SPECS["SalesOrderHeader"], at)))
    d = snake_case_columns(drop_lineage(clean_table(detail, SALES_SPECS["SalesOrderDetail"], at)))
    return summaries.monthly_sales_summary(star.fact_sales(d, h, at))


def silver_to_gold_query(spark: SparkSession, raw_root: str) -> DataFrame:
    """Write Silver from the raw extracts, then build and write the seven Gold tables."""
    from strata.plans.silver import bronze_to_silver, land_extracts

    root = fresh_dir(spark, "lake")
    land_extracts(spark, raw_root, f"{root}/bronze")
    bronze_to_silver(spark, f"{root}/bronze", f"{root}/silver", ("SalesLT",))
    return silver_to_gold(spark, f"{root}/silver", f"{root}/gold")
