"""Deduplication: latest row per key, or whole-row distinct."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import quote_identifier

_RANK = "__strata_rank"


def _orderable(dt: T.DataType) -> bool:
    if isinstance(dt, (T.MapType, T.VariantType)):
        return False
    if isinstance(dt, T.ArrayType):
        return _orderable(dt.elementType)
    if isinstance(dt, T.StructType):
        return all(_orderable(f.dataType) for f in dt.fields)
    return True


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    latest_by: Sequence[str] = ("ModifiedDate",),
    tie_break: Sequence[str] = ("rowguid",),
) -> DataFrame:
    """Keep one row per key: the one with the largest ``latest_by`` values.

    NULL key values group together.  Key columns absent from ``df`` are ignored;
    with none present the input is returned unchanged.  Remaining ties are broken
    by the ``tie_break`` columns, then every other orderable column, ascending
    with NULLs last, so the survivor does not depend on partitioning.  ``row_number() = 1`` lets Spark insert a partial group limit
    before the shuffle, so a hot key is cut to one row per map task first.
    """
    present = [k for k in keys if k in df.columns]
    if not present:
        return df
    return df.withColumn(_RANK, rank_in_key(df, present, latest_by, tie_break)).where(F.col(_RANK) == 1).drop(_RANK)


def rank_in_key(
    df: DataFrame, keys: Sequence[str], latest_by: Sequence[str] = ("ModifiedDate",), tie_break: Sequence[str] = ("rowguid",)
) -> Column:
    """Place of each row among those of its key; the first is the one that dedup_by_key keeps."""
    latest = [c for c in latest_by if c in df.columns and c not in keys]
    first = [c for c in tie_break if c in df.columns and c not in keys and c not in latest]
    ties = first + [
        f.name
        for f in df.schema.fields
        if f.name not in keys and f.name not in latest and f.name not in first
        and _orderable(f.dataType)
    ]
    order = [f"{quote_identifier(c)} DESC NULLS LAST" for c in latest]
    order += [f"{quote_identifier(c)} ASC NULLS LAST" for c in ties]
    # One SQL expression for the whole window keeps plan building cheap on the driver.
    return F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(quote_identifier(k) for k in keys)} "
        f"ORDER BY {', '.join(order)})"
    )


def dedup_rows(df: DataFrame) -> DataFrame:
    """Whole-row distinct, NULL equal to NULL; partial aggregation merges repeats map-side."""
    return df.distinct()
