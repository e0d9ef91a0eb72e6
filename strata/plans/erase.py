"""Erasing long-inactive customers from every layer of a lake.

The rows of erased customers leave Bronze, Silver and Gold by rewriting the tables
that hold them, so no stored file keeps a copy.  Orders stay, and so do all sales
totals; the customer summary loses the names and places beside them.

The erased ids are kept in the lake's ``erased`` folder.  They are stored before the
first row is deleted, so a stopped run is completed by the next one, and refreshes
leave these rows out of what they copy from the source, which may still hold them.
That also goes for a customer who comes back under an old id.
"""

from __future__ import annotations

import json
import uuid
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import merge
from strata.plans.gold import silver_to_gold
from strata.plans.runs import run_concurrently, run_time
from strata.plans.silver import bronze_to_silver, land_extracts
from strata.sources import files
from strata.sources.storage import delete_path, fresh_dir, path_exists, read_text_file, write_text_file

ACTIVE_SINCE = date(2023, 1, 1)
# The erased ids that decide over the rows of each source table.
ERASED_BY = {"Customer": "CustomerID", "CustomerAddress": "CustomerID", "Address": "AddressID"}
IDS_SCHEMA = "id bigint, erased_at timestamp"
PERSONAL_SUMMARY_COLUMNS = ("first_name", "last_name", "company_name", "city", "country_region")
REPORT_SCHEMA = "layer string, table_name string, rows_deleted bigint"


def erased_ids(spark: SparkSession, lake_root: str, column: str) -> DataFrame:
    """Every id erased so far, as ``__erased``; ``column`` is CustomerID or AddressID."""
    path = f"{lake_root.rstrip('/')}/erased/{column}"
    ids = spark.read.parquet(path) if path_exists(spark, path) else spark.createDataFrame([], IDS_SCHEMA)
    return ids.select(F.col("id").alias("__erased")).distinct()


def without_erased(spark: SparkSession, df: DataFrame, lake_root: str, schema: str, table: str) -> DataFrame:
    """Rows of a source table that don't belong to an erased customer or address."""
    column = ERASED_BY.get(table) if schema == "SalesLT" else None
    if column is None or not path_exists(spark, f"{lake_root.rstrip('/')}/erased/{column}"):
        return df
    return df.join(erased_ids(spark, lake_root, column), F.col(column) == F.col("__erased"), "left_anti")


class SourceWithoutErased:
    """A source whose tables lack the rows erased from a lake."""

    def __init__(self, spark: SparkSession, source, lake_root: str):
        self.spark, self.source, self.lake_root = spark, source, lake_root

    def tables(self) -> DataFrame:
        return self.source.tables()

    def read(self, schema: str, table: str) -> DataFrame | None:
        df = self.source.read(schema, table)
        return None if df is None else without_erased(self.spark, df, self.lake_root, schema, table)


def inactive_customers(customer: DataFrame, orders: DataFrame, since: date) -> DataFrame:
    """Ids of customers without an order dated ``since`` or later.

    ``customer`` holds raw customers and ``orders`` snake-cased Silver order headers.
    """
    active = orders.where(F.col("order_date") >= F.lit(since)).select(F.col("customer_id").alias("__active")).distinct()
    ids = customer.where("CustomerID IS NOT NULL").select(F.col("CustomerID").alias("id")).distinct()
    return ids.join(active, F.col("id") == F.col("__active"), "left_anti")


def addresses_of_only(customers: DataFrame, bridge: DataFrame) -> DataFrame:
    """Ids of addresses that raw bridge rows link to the given customers and to nobody else."""
    links = bridge.join(customers.withColumn("__given", F.lit(True)), F.col("CustomerID") == F.col("id"), "left")
    others = F.max(F.col("__given").isNull())
    return links.groupBy("AddressID").agg(others.alias("__others")).where("NOT __others").select(F.col("AddressID").alias("id"))


def _finish_open_rewrite(spark: SparkSession, record: str) -> None:
    """Complete a table's rewrite that was stopped after its new content had been staged."""
    rewrite = json.loads(read_text_file(spark, record) or "null")
    if rewrite:
        staged = spark.read.format(rewrite["format"]).load(rewrite["staging"])
        files.overwrite_table(staged, rewrite["path"], rewrite["format"])
        write_text_file(spark, record, "null")


def _change_rows(spark: SparkSession, lake_root: str, path: str, key: str, ids: DataFrame, fmt: str,
                 replaced: dict[str, Column] | None = None) -> int:
    """Delete the rows of a stored table whose ``key`` is among ``ids``, or replace columns of theirs; returns their number.

    A table without such rows is left as it is.  In tables stored in buckets only
    the buckets of such rows are rewritten.
    """
    record = f"{lake_root}/_erasing/{uuid.uuid5(uuid.NAMESPACE_URL, path).hex}.json"
    _finish_open_rewrite(spark, record)
    bucketed = merge.BUCKET in spark.read.format(fmt).load(path).columns
    if bucketed:
        merge.finish_open_merge(spark, path)
    stored = spark.read.format(fmt).load(path)
    hit = stored.join(ids, F.col(key) == F.col("__erased"), "left_semi")
    if replaced:
        hit = hit.where(" OR ".join(f"{c} IS NOT NULL" for c in replaced))
    found = hit.select(F.col(merge.BUCKET) if bucketed else F.lit(0).alias(merge.BUCKET)).groupBy(merge.BUCKET).count().collect()
    if not found:
        return 0
    if replaced:
        marked = stored.join(ids, F.col(key) == F.col("__erased"), "left")
        known = F.col("__erased").isNull()
        fresh = marked.withColumns({c: F.when(known, F.col(c)).otherwise(new) for c, new in replaced.items()}).drop("__erased")
    else:
        fresh = stored.join(ids, F.col(key) == F.col("__erased"), "left_anti")
    fresh = fresh.select(*stored.columns)
    if bucketed:
        touched = [r[0] for r in found]
        merge.replace_buckets(spark, path, fresh.where(F.col(merge.BUCKET).isin(touched)), touched)
    else:
        staging = f"{lake_root}/_erasing/{uuid.uuid4().hex}"
        files.overwrite_table(fresh, staging, fmt)
        write_text_file(spark, record, json.dumps({"staging": staging, "path": path, "format": fmt}))
        _finish_open_rewrite(spark, record)
        delete_path(spark, staging)
    return sum(r["count"] for r in found)


def erase_inactive_customers(spark: SparkSession, lake_root: str, since: date = ACTIVE_SINCE,
                             at: datetime | None = None, fmt: str = "parquet") -> DataFrame:
    """Erase the customers without an order since a date, and the addresses that only they have.

    ``fmt`` is the format of Silver and Gold.  Returns layer, table_name and
    rows_deleted of every table that holds customers or addresses.
    """
    at, lake_root = at or run_time(), lake_root.rstrip("/")
    bronze, silver, gold = (f"{lake_root}/{layer}" for layer in ("bronze", "silver", "gold"))
    orders = files.scan_silver(spark, silver, "SalesLT", "SalesOrderHeader", fmt)
    customers = inactive_customers(files.scan_bronze(spark, bronze, "SalesLT", "Customer"), orders, since)
    addresses = addresses_of_only(customers, files.scan_bronze(spark, bronze, "SalesLT", "CustomerAddress"))
    # Addresses first: a run stopped in between finds the same customers again.
    for column, ids in (("AddressID", addresses), ("CustomerID", customers)):
        ids.withColumn("erased_at", F.lit(at)).write.mode("append").parquet(f"{lake_root}/erased/{column}")

    def change(path: str, key: str, column: str, fmt: str, replaced: dict[str, Column] | None = None):
        return lambda: _change_rows(spark, lake_root, path, key, erased_ids(spark, lake_root, column), fmt, replaced)

    tasks = {}
    for table, column in ERASED_BY.items():
        tasks["bronze", table] = change(files.bronze_path(bronze, "SalesLT", table), column, column, "parquet")
        tasks["silver", table] = change(files.table_path(silver, "SalesLT", table), column, column, fmt)
    tasks["gold", "dim_customer"] = change(files.table_path(gold, "SalesLT", "dim_customer"), "customer_id", "CustomerID", fmt)
    nameless = {c: F.lit(None) for c in PERSONAL_SUMMARY_COLUMNS}
    summary = change(files.table_path(gold, "SalesLT", "customer_sales_summary"), "customer_id", "CustomerID", fmt, nameless)
    deleted = run_concurrently(tasks | {("gold", "customer_sales_summary"): summary})
    return spark.createDataFrame([(*name, deleted[name]) for name in tasks], REPORT_SCHEMA)


def erase_inactive_customers_query(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build all layers from the raw extracts, then erase the customers without an order since 2023."""
    root = fresh_dir(spark, "lake")
    land_extracts(spark, raw_root, f"{root}/bronze")
    bronze_to_silver(spark, f"{root}/bronze", f"{root}/silver", ("SalesLT",))
    silver_to_gold(spark, f"{root}/silver", f"{root}/gold")
    return erase_inactive_customers(spark, root)
