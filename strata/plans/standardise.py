"""Single-table standardisation and validation steps as query entry points.

Each reads one raw extract and applies one Silver step alone, so the step can
be inspected and tested on the raw data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import clean, dedup, quality
from strata.plans.runs import run_time
from strata.sources import extracts


def _raw(spark: SparkSession, raw_root: str, table: str, schema: str = "SalesLT") -> DataFrame:
    return extracts.read_extract(spark, raw_root, schema, table)


def trim_strings(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw customers with every text column trimmed of ASCII spaces."""
    return clean.trim_strings(_raw(spark, raw_root, "Customer"))


def parse_date_columns(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw products with date text columns parsed to timestamps (bad text -> NULL)."""
    return clean.parse_date_columns(_raw(spark, raw_root, "Product"))


def trim_postal_code(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw addresses with postal codes as trimmed text."""
    return clean.trim_postal_code(_raw(spark, raw_root, "Address"))


def add_lineage(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw order headers stamped with run time and Bronze source."""
    return clean.add_lineage(_raw(spark, raw_root, "SalesOrderHeader"), "SalesLT", "SalesOrderHeader", run_time())


def snake_case_columns(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw order headers with snake-case column names."""
    return clean.snake_case_columns(_raw(spark, raw_root, "SalesOrderHeader"))


def dedup_by_key(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw order lines reduced to the latest row per (SalesOrderID, SalesOrderDetailID)."""
    return dedup.dedup_by_key(_raw(spark, raw_root, "SalesOrderDetail"), ("SalesOrderID", "SalesOrderDetailID"))


def dedup_rows(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw error log without whole-row repeats."""
    return dedup.dedup_rows(_raw(spark, raw_root, "ErrorLog", "dbo"))


def validate_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw customers passing the customer rules, repeats kept."""
    return quality.validate_customer(_raw(spark, raw_root, "Customer"))


def validate_product(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw products passing the product rules, repeats kept."""
    return quality.validate_product(_raw(spark, raw_root, "Product"))


def validate_address(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw addresses passing the address rules, postal codes trimmed."""
    return quality.validate_address(_raw(spark, raw_root, "Address"))


def validate_order_header(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw order headers passing the header rules, repeats kept."""
    return quality.validate_order_header(_raw(spark, raw_root, "SalesOrderHeader"))


def validate_order_detail(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw order lines passing the line rules, repeats kept."""
    return quality.validate_order_detail(_raw(spark, raw_root, "SalesOrderDetail"))


def validate_product_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw product categories passing their rules."""
    return quality.validate_product_category(_raw(spark, raw_root, "ProductCategory"))


def validate_product_model(spark: SparkSession, raw_root: str) -> DataFrame:
    """Raw product models passing their rules."""
    return quality.validate_product_model(_raw(spark, raw_root, "ProductModel"))
