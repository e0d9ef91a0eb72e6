"""Relational sources over JDBC, and range slicing for parallel reads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datetime import datetime

from strata.functions.text import new_guid, quote_identifier


def range_slices(column: str, lower: int, upper: int, n: int) -> list[str]:
    """SQL predicates splitting ``column`` into ``n`` ranges between two bounds.

    The first slice also holds NULLs and values below ``lower``, the last values
    at or above its start, so every row lands in exactly one slice whatever the
    bounds are.
    """
    if n < 1:
        raise ValueError("slice count must be at least 1")
    col = quote_identifier(column)
    if n == 1 or upper <= lower:
        return ["1 = 1"]
    stride = max((upper - lower) // n, 1)
    starts = [lower + i * stride for i in range(1, n)]
    starts = [s for s in starts if s < upper] or [upper]
    preds = [f"{col} < {starts[0]} OR {col} IS NULL"]
    for lo, hi in zip(starts, starts[1:]):
        preds.append(f"{col} >= {lo} AND {col} < {hi}")
    preds.append(f"{col} >= {starts[-1]}")
    return preds


def read_sliced(df: DataFrame, column: str, n: int) -> DataFrame:
    """Read a table as ``n`` range slices of ``column``, estimating bounds from the data.

    The bounds are two scalars taken by one aggregate; rows outside them fall
    in the first or last slice.
    """
    lo, hi = df.agg(F.min(column), F.max(column)).first()
    if lo is None:
        return df
    preds = range_slices(column, int(lo), int(hi) + 1, n)
    out = None
    for p in preds:
        part = df.where(F.expr(p))
        out = part if out is None else out.unionAll(part)
    return out


def _sql_name(*parts: str) -> str:
    """A possibly qualified name in standard SQL quotes."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


def scan_jdbc_table(
    spark: SparkSession,
    url: str,
    schema: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    slices: int = 1,
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Read every row and column of one source table over JDBC.

    With a partition column, the read runs as ``slices`` range queries in
    parallel, each its own task; NULL keys go to the first slice.
    """
    props = dict(properties or {})
    name = _sql_name(schema, table)
    if partition_column and slices > 1:
        if bounds is None:
            row = (
                spark.read.jdbc(
                    url,
                    f"(SELECT MIN({_sql_name(partition_column)}) AS lo, MAX({_sql_name(partition_column)}) AS hi FROM {name}) b",
                    properties=props,
                ).first()
            )
            bounds = (row["lo"] or 0, (row["hi"] or 0) + 1)
        preds = range_slices(partition_column, bounds[0], bounds[1], slices)
        preds = [p.replace("`", '"') for p in preds]
        return spark.read.jdbc(url, name, predicates=preds, properties=props)
    return spark.read.jdbc(url, name, properties=props)


def list_jdbc_tables(spark: SparkSession, url: str, catalog_query: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Run the source's catalog query: one row per (schema_name, table_name)."""
    return spark.read.jdbc(url, f"({catalog_query}) catalog", properties=dict(properties or {}))


def append_rows_jdbc(
    rows: DataFrame,
    url: str,
    schema: str,
    table: str,
    guid_col: str,
    modified_col: str,
    at: datetime,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append rows to a source table over JDBC with a new GUID and modification time each.

    The id column is left out, so the database assigns it (an identity
    column); every task inserts its own partition in batches.
    """
    out = rows.withColumns({guid_col: new_guid(), modified_col: F.lit(at)})
    out.write.mode("append").jdbc(url, _sql_name(schema, table), properties=dict(properties or {}))
