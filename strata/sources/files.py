"""The lake's file layout: landing Bronze, overwriting tables, discovery and raw file reads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import new_guid, quote_identifier, snake_case_names
from strata.sources.storage import child_folders


def bronze_path(root: str, schema: str, table: str) -> str:
    """Bronze location of a source table: {root}/{schema}/{table}/{schema}.{table}.parquet."""
    return f"{root.rstrip('/')}/{schema}/{table}/{schema}.{table}.parquet"


def table_path(root: str, schema: str, table: str) -> str:
    """Silver or Gold location of a table: {root}/{schema}/{table}."""
    return f"{root.rstrip('/')}/{schema}/{table}"


def with_casts(df: DataFrame, casts: Mapping[str, str] | None) -> DataFrame:
    """Convert the listed columns' types; names, order and other columns stay."""
    if not casts:
        return df
    missing = [c for c in casts if c not in df.columns]
    if missing:
        raise ValueError(f"cannot cast absent columns {missing}")
    return df.withColumns({c: F.col(quote_identifier(c)).cast(t) for c, t in casts.items()})


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Replace the rows and the schema stored at ``path``; nothing of an earlier write stays."""
    writer = df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_bronze(df: DataFrame, root: str, schema: str, table: str, casts: Mapping[str, str] | None = None) -> str:
    """Land a source table unchanged (apart from listed type casts) at its Bronze path."""
    return overwrite_table(with_casts(df, casts), bronze_path(root, schema, table))


def scan_bronze(spark: SparkSession, root: str, schema: str, table: str) -> DataFrame:
    """Read a Bronze table, all Parquet files under its folder, with their stored schema."""
    return spark.read.option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/{schema}/{table}")


def scan_table(spark: SparkSession, root: str, schema: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a Silver or Gold table.

    Tables kept by keyed merges hold rejected winners and a bucket column;
    those rows and helper columns are hidden here, so every reader sees only
    the table's valid rows.
    """
    df = spark.read.format(fmt).load(table_path(root, schema, table))
    if "_rejected" in df.columns:
        df = df.where(~F.col("_rejected")).drop("_rejected")
    return df.drop("_bucket")


def scan_silver(spark: SparkSession, root: str, schema: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read a Silver table with its columns renamed to snake case, as Gold consumes it."""
    df = scan_table(spark, root, schema, table, fmt)
    return df.toDF(*snake_case_names(df.columns))


def discover_layer_tables(spark: SparkSession, root: str, schemas: Sequence[str]) -> DataFrame:
    """One row per child folder of each schema folder of a layer: schema_name, table_name.

    Empty folders count; plain files do not.  Only folder names are listed.
    """
    rows = [(s, t) for s in schemas for t in child_folders(spark, f"{root.rstrip('/')}/{s}")]
    return spark.createDataFrame(rows, "schema_name string, table_name string")


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read CSV exports with a header line and a declared schema, never inferred.

    Unquoted empty fields are NULL and quoted empty fields are ''; spaces,
    tabs, quotes, commas and line breaks inside quoted fields survive.
    """
    # Spark turns a field equal to nullValue into NULL, and a quoted empty field
    # would equal the default (''); a control character that exports never
    # contain keeps '' apart from NULL, while unquoted empty fields stay NULL.
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("nullValue", "\u0001")
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .csv(path)
    )


def write_csv(df: DataFrame, path: str) -> str:
    """Write CSV that scan_csv reads back unchanged (values are never trimmed)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
        .csv(path)
    )
    return path


def append_rows(
    spark: SparkSession,
    rows: DataFrame,
    target: str,
    id_col: str,
    guid_col: str,
    modified_col: str,
    at: datetime,
) -> DataFrame:
    """Append rows to a Parquet table, generating id, GUID and modification time.

    Ids are assigned above the target's current largest id: the largest id is
    one scalar read from the target, and each new row adds its distinct
    monotonically increasing number.  GUIDs are random version-4 UUIDs.
    Returns the appended rows as read back from the target.
    """
    existing = spark.read.parquet(target)
    top = existing.agg(F.max(id_col)).first()[0]
    base = 0 if top is None else int(top)
    columns = existing.columns
    id_type = existing.schema[id_col].dataType
    new = rows.withColumns(
        {
            id_col: (F.lit(base + 1) + F.monotonically_increasing_id()).cast(id_type),
            guid_col: new_guid(),
            modified_col: F.lit(at).cast(existing.schema[modified_col].dataType),
        }
    ).select(*[quote_identifier(c) for c in columns])
    new.write.mode("append").parquet(target)
    return spark.read.parquet(target).where(
        (F.col(id_col) > F.lit(base)) & (F.col(modified_col) == F.lit(at).cast(existing.schema[modified_col].dataType))
    )
