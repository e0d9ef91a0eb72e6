"""Source to views: catalog listing, landing Bronze, the full refresh and view publishing."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans.erase import SourceWithoutErased
from strata.plans.gold import silver_to_gold
from strata.plans.runs import read_commit, run_concurrently, run_time, write_commit
from strata.plans.silver import bronze_to_silver
from strata.sources import catalog, extracts, files, jdbc, views
from strata.sources.storage import fresh_dir
from strata.specs import SALES_SPECS


class ExtractSource:
    """A source database given as an extract folder: tables plus its catalog."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def tables(self) -> DataFrame:
        t, s = extracts.read_catalog(self.spark, self.root)
        return catalog.list_source_tables(t, s)

    def read(self, schema: str, table: str) -> DataFrame | None:
        return extracts.try_read_extract(self.spark, self.root, schema, table)


class JdbcSource:
    """A source database reached over JDBC; the catalog query depends on the vendor.

    Tables with a known key are read as ``slices`` ranges of its first column, over as many connections.
    """

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None,
                 catalog_query: str = catalog.SQLSERVER_CATALOG_QUERY, slices: int = 16):
        self.spark, self.url, self.properties, self.catalog_query = spark, url, dict(properties or {}), catalog_query
        self.slices = slices

    def tables(self) -> DataFrame:
        return jdbc.list_jdbc_tables(self.spark, self.url, self.catalog_query, self.properties)

    def read(self, schema: str, table: str) -> DataFrame | None:
        keys = SALES_SPECS[table].keys if schema == "SalesLT" and table in SALES_SPECS else ()
        return jdbc.scan_jdbc_table(
            self.spark, self.url, schema, table, self.properties, keys[0] if keys else None, self.slices)


INGEST_SCHEMA = "schema_name string, table_name string, rows_copied bigint, landed boolean"


def ingest_all_tables(spark: SparkSession, source, bronze_root: str, run_id: str | None = None) -> DataFrame:
    """Copy every catalogued table present at the source to Bronze; report per table.

    The table list is catalog metadata (one row per table) and is the only
    thing brought to the driver; each copy is one write that counts its rows.
    A rerun with the same ``run_id`` keeps the copies that the run had finished.
    """
    listed = [(r.schema_name, r.table_name) for r in source.tables().collect()]

    def copy(schema: str, table: str) -> tuple:
        name = f"{schema}.{table}"
        done = read_commit(spark, bronze_root, run_id, name) if run_id else None
        if done:
            return (schema, table, done["rows_copied"], True)
        df = source.read(schema, table)
        if df is None:
            return (schema, table, None, False)
        obs = Observation()
        files.write_bronze(df.observe(obs, F.count(F.lit(1)).alias("rows")), bronze_root, schema, table)
        rows = int(obs.get["rows"])
        if run_id:
            write_commit(spark, bronze_root, run_id, name, {"rows_copied": rows})
        return (schema, table, rows, True)

    done = run_concurrently({f"{s}\x00{t}": (lambda s=s, t=t: copy(s, t)) for s, t in listed})
    return spark.createDataFrame([done[f"{s}\x00{t}"] for s, t in listed], INGEST_SCHEMA)


def full_refresh(spark: SparkSession, source, lake_root: str, run_id: str | None = None,
                 database: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Land, clean, model and publish: each stage starts after the previous one succeeded.

    A rerun with the same ``run_id`` goes on from the tables already landed,
    even if the source has changed since.  With ``database`` the views outlast
    the session.  ``fmt`` is the table format of Silver and Gold.  Customers
    erased from the lake are not copied again.  Returns view_name and row_count of the published Gold views.
    """
    at = run_time()
    bronze, silver, gold = (f"{lake_root.rstrip('/')}/{layer}" for layer in ("bronze", "silver", "gold"))
    ingest_all_tables(spark, SourceWithoutErased(spark, source, lake_root), bronze, run_id)
    bronze_to_silver(spark, bronze, silver, ("SalesLT", "dbo"), at, run_id, fmt)
    silver_to_gold(spark, silver, gold, "SalesLT", at, run_id, fmt)
    return views.publish_views(spark, gold, "SalesLT", database, fmt)


# Query entry points: (spark, raw extract folder) -> DataFrame.


def list_source_tables(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every user table of the source: schema_name, table_name."""
    t, s = extracts.read_catalog(spark, raw_root)
    return catalog.list_source_tables(t, s)


def list_schema_tables(spark: SparkSession, raw_root: str) -> DataFrame:
    """Tables of the SalesLT schema: SchemaName, TableName."""
    t, s = extracts.read_catalog(spark, raw_root)
    return catalog.list_schema_tables(t, s, "SalesLT")


def ingest_all_tables_query(spark: SparkSession, raw_root: str) -> DataFrame:
    """Copy every catalogued table of the extract source to a new Bronze layer."""
    return ingest_all_tables(spark, ExtractSource(spark, raw_root), f"{fresh_dir(spark, 'lake')}/bronze")


def land_bronze_table(spark: SparkSession, raw_root: str) -> DataFrame:
    """Land SalesLT.SalesOrderHeader in Bronze with Status as int, then read it back."""
    root = fresh_dir(spark, "bronze")
    df = extracts.read_extract(spark, raw_root, "SalesLT", "SalesOrderHeader")
    path = files.write_bronze(df, root, "SalesLT", "SalesOrderHeader", {"Status": "int"})
    return spark.read.parquet(path)


# Slices for the parallel read of the largest source table.
PARALLEL_SLICES = 8


def parallel_source_read(spark: SparkSession, raw_root: str) -> DataFrame:
    """The order lines read as range slices of SalesOrderID; every row exactly once."""
    df = extracts.read_extract(spark, raw_root, "SalesLT", "SalesOrderDetail")
    return jdbc.read_sliced(df, "SalesOrderID", PARALLEL_SLICES)


def publish_gold_views(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build Gold from the raw extracts, then publish one view per Gold table."""
    from strata.plans.gold import build_gold
    from strata.plans.silver import silver_frames

    root = fresh_dir(spark, "lake")
    build_gold(spark, silver_frames(spark, raw_root), f"{root}/gold")
    return views.publish_views(spark, f"{root}/gold", "SalesLT")


def full_refresh_query(spark: SparkSession, raw_root: str) -> DataFrame:
    """Full refresh from the extract source into a new lake folder."""
    return full_refresh(spark, ExtractSource(spark, raw_root), fresh_dir(spark, "lake"))
