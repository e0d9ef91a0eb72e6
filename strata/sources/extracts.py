"""The raw extract folder: one Parquet file per source table, as a full copy lands them.

A source table SalesLT.<Name> is stored as ``sales_<name>.parquet``, the name in
snake case with the ``sales_`` prefix written once (SalesOrderDetail is
``sales_order_detail``), and a dbo table as ``<name>.parquet``.  The source's
catalog is stored beside them as ``catalog_tables`` and ``catalog_schemas``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.functions.text import snake_case
from strata.sources.storage import path_exists

# File-name prefix of each source schema in an extract folder.
SCHEMA_FILE_PREFIX = {"SalesLT": "sales_", "dbo": ""}

# The eight sales tables Gold is built from, and every table Silver cleans.
SALES_TABLES = (
    "Customer", "Address", "CustomerAddress", "Product", "ProductCategory",
    "ProductModel", "SalesOrderHeader", "SalesOrderDetail",
)
SILVER_SOURCES = tuple(("SalesLT", t) for t in SALES_TABLES) + (("dbo", "ErrorLog"),)


def extract_name(schema: str, table: str) -> str | None:
    """File stem of a source table in an extract folder, or None for other schemas."""
    prefix = SCHEMA_FILE_PREFIX.get(schema)
    if prefix is None:
        return None
    name = snake_case(table)
    return name if name.startswith(prefix) else prefix + name


def extract_path(root: str, schema: str, table: str) -> str | None:
    name = extract_name(schema, table)
    return None if name is None else f"{root.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, root: str, schema: str, table: str) -> DataFrame:
    """Read one source table from an extract folder with its stored schema."""
    path = extract_path(root, schema, table)
    if path is None:
        raise ValueError(f"{schema}.{table} has no file in an extract folder")
    return spark.read.parquet(path)


def try_read_extract(spark: SparkSession, root: str, schema: str, table: str) -> DataFrame | None:
    """Like read_extract, but None when the source lacks the table."""
    path = extract_path(root, schema, table)
    if path is None or not path_exists(spark, path):
        return None
    return spark.read.parquet(path)


def read_catalog(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The source catalog of an extract folder: (tables, schemas)."""
    base = root.rstrip("/")
    return (
        spark.read.parquet(f"{base}/catalog_tables.parquet"),
        spark.read.parquet(f"{base}/catalog_schemas.parquet"),
    )
