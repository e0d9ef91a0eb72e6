"""Standardisation operators applied on the way from Bronze to Silver and Gold."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.dates import parse_timestamp_text
from strata.functions.text import quote_identifier, snake_case_names, text_trim

LINEAGE_COLUMNS = ("_processed_at", "_source_schema", "_source_table", "_source_layer")


def _col(name: str) -> Column:
    return F.col(quote_identifier(name))


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim ASCII spaces from both ends of every top-level string column."""
    fields = df.schema.fields
    if not any(isinstance(f.dataType, T.StringType) for f in fields):
        return df
    # One projection written as SQL text: a single call, whatever the width.
    return df.selectExpr(*[
        f"trim({quote_identifier(f.name)}) AS {quote_identifier(f.name)}"
        if isinstance(f.dataType, T.StringType) else quote_identifier(f.name)
        for f in fields
    ])


def date_text_columns(df: DataFrame) -> list[str]:
    """String columns whose lower-cased name contains 'date'."""
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and "date" in f.name.lower()
    ]


def parse_date_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Turn date text columns into timestamps; unparseable text becomes NULL.

    By default every string column whose name contains 'date' is converted;
    typed columns are left alone.  Pass ``columns`` to choose them explicitly.
    """
    names = date_text_columns(df) if columns is None else list(columns)
    if not names:
        return df
    return df.withColumns({n: parse_timestamp_text(_col(n)) for n in names})


def trim_text_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Store the given columns as trimmed text whatever their type; absent ones are skipped."""
    present = [c for c in columns if c in df.columns]
    if not present:
        return df
    return df.withColumns({c: text_trim(_col(c)) for c in present})


def trim_postal_code(df: DataFrame, column: str = "PostalCode") -> DataFrame:
    """Postal codes as trimmed text; leading zeros and inner spacing stay."""
    return trim_text_columns(df, [column])


def add_lineage(df: DataFrame, schema: str, table: str, at: datetime) -> DataFrame:
    """Append the processing time and the Bronze source of every row."""
    def text(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

    stamp = at.astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return df.selectExpr(
        "*",
        f"CAST(TIMESTAMP_LTZ '{stamp}+00:00' AS TIMESTAMP) AS _processed_at",
        f"{text(schema)} AS _source_schema",
        f"{text(table)} AS _source_table",
        "'bronze' AS _source_layer",
    )


def drop_lineage(df: DataFrame) -> DataFrame:
    """Remove Silver lineage columns, in either naming, so they never reach Gold."""
    names = set(LINEAGE_COLUMNS) | {c.lstrip("_") for c in LINEAGE_COLUMNS}
    return df.drop(*[c for c in df.columns if c in names])


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case; a collision raises ValueError."""
    return df.toDF(*snake_case_names(df.columns))


def project_columns(df: DataFrame, mapping: "dict[str, str] | list[tuple[str, str]]") -> DataFrame:
    """Select, order and rename columns: each (source, target) pair in order.

    A source may be qualified by a join alias, such as 'a.address_line1'.
    """
    pairs = list(mapping.items()) if isinstance(mapping, dict) else list(mapping)
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])


def stamp_gold(df: DataFrame, at: datetime) -> DataFrame:
    """Append gold_processed_at, one run time on every row."""
    return df.withColumn("gold_processed_at", F.lit(at).cast("timestamp"))
