"""Date and time expressions: text parsing, calendar parts and date keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date text, optionally followed by a space or 'T' and a time of day.
ISO_DATE_TEXT = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?\z"


def parse_timestamp_text(c: Column) -> Column:
    """Timestamp in the session time zone from ISO text; any other text gives NULL.

    The pattern guard keeps shorter forms such as '2021' or '2021-03', which a
    plain cast would accept, from parsing; try_to_timestamp turns impossible
    dates such as 2021-02-30 into NULL instead of failing.
    """
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_timestamp(c))


def date_key(ts: Column) -> Column:
    """Integer yyyyMMdd key of a date or timestamp (2021-01-04 gives 20210104)."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def period_parts(ts: Column, prefix: str = "order_") -> dict[str, Column]:
    """Calendar year, month, quarter and date key of a timestamp, as named columns."""
    return {
        f"{prefix}year": F.year(ts).cast("int"),
        f"{prefix}month": F.month(ts).cast("int"),
        f"{prefix}quarter": F.quarter(ts).cast("int"),
        f"{prefix}date_key": date_key(ts),
    }


def month_name(d: Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    """Full English day name ('Monday')."""
    return F.date_format(d, "EEEE")


def iso_week(d: Column) -> Column:
    """ISO-8601 week number (Monday-based; 2021-01-03 is week 53)."""
    return F.weekofyear(d).cast("int")


def is_weekend(d: Column) -> Column:
    """True on Saturday and Sunday only."""
    return F.dayofweek(d).isin(1, 7)
