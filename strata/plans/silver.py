"""Bronze to Silver: trim, parse dates, keep the latest row per key, validate, stamp lineage.

Deduplication runs before validation, so a key whose latest row is invalid
leaves Silver even if an older version was valid.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.operators import clean, dedup, quality
from strata.plans.runs import LazyFrames, read_commit, run_concurrently, run_time, write_and_read, write_commit
from strata.sources import extracts, files
from strata.sources.storage import fresh_dir
from strata.specs import SALES_SPECS, TableSpec, spec_for


def before_rules(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The Silver steps before validation: trim text, parse date text, deduplicate."""
    out = clean.parse_date_columns(clean.trim_strings(df))
    if spec.keys:
        return dedup.dedup_by_key(out, spec.keys, spec.latest_by)
    return dedup.dedup_rows(out)


def clean_table(df: DataFrame, spec: TableSpec, at: datetime) -> DataFrame:
    """A raw table cleaned into its Silver form, lineage columns included."""
    return clean.add_lineage(quality.validate(before_rules(df, spec), spec), spec.schema, spec.table, at)


def clean_frames(raw: Mapping[str, DataFrame], at: datetime | None = None) -> LazyFrames:
    """Snake-cased Silver frames of raw sales tables, given by table name, each planned on first use.

    Lineage columns are dropped: they never reach Gold.
    """
    at = at or run_time()

    def build(table: str) -> DataFrame:
        return clean.snake_case_columns(clean.drop_lineage(clean_table(raw[table], SALES_SPECS[table], at)))

    return LazyFrames({t: (lambda t=t: build(t)) for t in raw})


def raw_frames(spark: SparkSession, raw_root: str) -> LazyFrames:
    """The eight sales tables of an extract folder, each read on first use."""
    return LazyFrames({
        t: (lambda t=t: extracts.read_extract(spark, raw_root, SALES_SPECS[t].schema, t)) for t in extracts.SALES_TABLES
    })


def silver_frames(spark: SparkSession, raw_root: str, at: datetime | None = None) -> LazyFrames:
    """Snake-cased Silver frames of the eight sales tables, built from raw extracts on first use."""
    return clean_frames(raw_frames(spark, raw_root), at)


def _silver_query(spark: SparkSession, raw_root: str, schema: str, table: str) -> DataFrame:
    spec = spec_for(schema, table)
    cleaned = clean_table(extracts.read_extract(spark, raw_root, schema, table), spec, run_time())
    root = fresh_dir(spark, f"silver-{table}")
    return write_and_read(spark, cleaned, files.table_path(root, schema, table))


def silver_customer(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver customers: trimmed, latest row per CustomerID, names required; written and read back."""
    return _silver_query(spark, raw_root, "SalesLT", "Customer")


def silver_address(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver addresses: latest row per AddressID, city required, postal code as trimmed text."""
    return _silver_query(spark, raw_root, "SalesLT", "Address")


def silver_customer_address(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver customer-address bridge: latest row per (CustomerID, AddressID)."""
    return _silver_query(spark, raw_root, "SalesLT", "CustomerAddress")


def silver_product(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver products: date text parsed, latest row per ProductID, valid name and prices."""
    return _silver_query(spark, raw_root, "SalesLT", "Product")


def silver_product_category(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver product categories: latest row per id, name required."""
    return _silver_query(spark, raw_root, "SalesLT", "ProductCategory")


def silver_product_model(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver product models: latest row per id, name required."""
    return _silver_query(spark, raw_root, "SalesLT", "ProductModel")


def silver_order_header(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver order headers: latest row per order, order date present, amounts not negative."""
    return _silver_query(spark, raw_root, "SalesLT", "SalesOrderHeader")


def silver_order_detail(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver order lines: latest row per line key, valid keys, quantity and prices."""
    return _silver_query(spark, raw_root, "SalesLT", "SalesOrderDetail")


def silver_error_log(spark: SparkSession, raw_root: str) -> DataFrame:
    """Silver error log: trimmed, whole-row repeats removed, no rules."""
    return _silver_query(spark, raw_root, "dbo", "ErrorLog")


def read_silver_snake_case(spark: SparkSession, raw_root: str) -> DataFrame:
    """The Silver customer table as written, read back with snake-case column names."""
    root = fresh_dir(spark, "silver-snake")
    spec = SALES_SPECS["Customer"]
    cleaned = clean_table(extracts.read_extract(spark, raw_root, "SalesLT", "Customer"), spec, run_time())
    files.overwrite_table(cleaned, files.table_path(root, "SalesLT", "Customer"))
    return files.scan_silver(spark, root, "SalesLT", "Customer")


def silver_reject_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per table and rule, the deduplicated rows the Silver rules drop."""
    out = None
    for table, spec in SALES_SPECS.items():
        if not spec.rules:
            continue
        survivors = before_rules(extracts.read_extract(spark, raw_root, spec.schema, table), spec)
        part = quality.reject_counts(survivors, spec)
        out = part if out is None else out.unionByName(part)
    return out


def address_country_variants(spark: SparkSession, raw_root: str) -> DataFrame:
    """City and country spellings in Silver addresses that differ only in case or spacing."""
    spec = SALES_SPECS["Address"]
    addresses = clean_table(extracts.read_extract(spark, raw_root, "SalesLT", "Address"), spec, run_time())
    return quality.spelling_variants(addresses, ["City", "CountryRegion"])


def duplicate_key_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """Per raw keyed table: rows, distinct keys, repeated keys and conflicting keys."""
    out = None
    for table, spec in SALES_SPECS.items():
        raw = extracts.read_extract(spark, raw_root, spec.schema, table)
        part = quality.duplicate_key_profile(raw, table, spec.keys)
        out = part if out is None else out.unionByName(part)
    return out


REPORT_SCHEMA = (
    "schema_name string, table_name string, source_rows bigint, kept_rows bigint, removed_rows bigint"
)


def clean_one(
    spark: SparkSession, bronze_root: str, silver_root: str, schema: str, table: str, at: datetime, fmt: str = "parquet"
) -> dict:
    """Clean one Bronze table into Silver with one write; counts are observed during it."""
    spec = spec_for(schema, table)
    kept_obs = Observation()
    raw = files.scan_bronze(spark, bronze_root, schema, table)
    cleaned = clean_table(raw, spec, at).observe(kept_obs, F.count(F.lit(1)).alias("rows"))
    files.overwrite_table(cleaned, files.table_path(silver_root, schema, table), fmt)
    # Parquet footers hold the count.  Spark drops the observation from the plan of an empty table.
    source_rows = raw.count()
    kept_rows = int(kept_obs.get["rows"]) if source_rows else 0
    return {
        "schema_name": schema,
        "table_name": table,
        "source_rows": source_rows,
        "kept_rows": kept_rows,
        "removed_rows": source_rows - kept_rows,
    }


def bronze_to_silver(
    spark: SparkSession,
    bronze_root: str,
    silver_root: str,
    schemas: Sequence[str] = ("SalesLT", "dbo"),
    at: datetime | None = None,
    run_id: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Clean every Bronze table of ``schemas`` into Silver and report counts per table.

    Tables are found from the layer's folders.  Each table is written by one
    action that also observes its counts; a commit record follows each write.
    Rerunning with the same ``run_id`` after a stop skips committed tables and
    replaces any partly written one whole.
    """
    at = at or run_time()
    run_id = run_id or uuid.uuid4().hex
    found = [(r.schema_name, r.table_name) for r in files.discover_layer_tables(spark, bronze_root, schemas).collect()]

    def one(schema: str, table: str) -> dict:
        name = f"{schema}.{table}"
        record = read_commit(spark, silver_root, run_id, name)
        if record is None:
            record = clean_one(spark, bronze_root, silver_root, schema, table, at, fmt)
            write_commit(spark, silver_root, run_id, name, record)
        return record

    records = run_concurrently({f"{s}.{t}": (lambda s=s, t=t: one(s, t)) for s, t in found})
    rows = [
        tuple(records[f"{s}.{t}"][k] for k in ("schema_name", "table_name", "source_rows", "kept_rows", "removed_rows"))
        for s, t in found
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def land_extracts(spark: SparkSession, raw_root: str, bronze_root: str) -> None:
    """Land the nine cleaned source tables of an extract folder in Bronze unchanged."""
    run_concurrently({
        f"{schema}.{table}": (
            lambda schema=schema, table=table: files.write_bronze(
                extracts.read_extract(spark, raw_root, schema, table), bronze_root, schema, table)
        )
        for schema, table in extracts.SILVER_SOURCES
    })


def bronze_to_silver_query(spark: SparkSession, raw_root: str) -> DataFrame:
    """Land the raw extracts as Bronze, then run the Silver cleaning over every table found."""
    root = fresh_dir(spark, "lake")
    land_extracts(spark, raw_root, f"{root}/bronze")
    return bronze_to_silver(spark, f"{root}/bronze", f"{root}/silver")
