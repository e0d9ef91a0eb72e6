"""Source catalog queries: which tables the source database holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def list_source_tables(tables: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every catalogued table whose schema exists: schema_name, table_name as stored."""
    t = tables.select("schema_id", F.col("name").alias("table_name"))
    s = schemas.select(F.col("schema_id").alias("s_id"), F.col("name").alias("schema_name"))
    return t.join(s, t["schema_id"] == s["s_id"], "inner").select("schema_name", "table_name")


def list_schema_tables(tables: DataFrame, schemas: DataFrame, schema: str) -> DataFrame:
    """Tables of one schema, matched exactly (case-sensitive): SchemaName, TableName."""
    s = schemas.where(F.col("name") == F.lit(schema)).select(
        F.col("schema_id").alias("s_id"), F.col("name").alias("SchemaName")
    )
    t = tables.select("schema_id", F.col("name").alias("TableName"))
    return t.join(s, t["schema_id"] == s["s_id"], "inner").select("SchemaName", "TableName")


# Catalog query for SQL Server sources; other databases pass their own.
SQLSERVER_CATALOG_QUERY = (
    "SELECT s.name AS schema_name, t.name AS table_name "
    "FROM sys.tables t INNER JOIN sys.schemas s ON t.schema_id = s.schema_id"
)
