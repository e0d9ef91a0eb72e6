"""Text expressions and column-name conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_trim(c: Column) -> Column:
    """Remove ASCII spaces (U+0020) at both ends; tabs and other white space stay."""
    return F.trim(c)


def text_trim(c: Column) -> Column:
    """Text form of any value, trimmed of ASCII spaces; a number becomes its digits."""
    return F.trim(c.cast("string"))


def snake_case(name: str) -> str:
    """Convert a PascalCase column name to snake case.

    An underscore goes before every capital that follows a character that is not
    a capital, everything is lower-cased, then leading underscores are dropped.
    Digits and runs of capitals are not split: CustomerID -> customer_id,
    HTTPServer -> httpserver, Order_Date -> order__date.
    """
    starts = (c.isupper() and not before.isupper() for before, c in zip("A" + name, name))
    return "".join("_" + c if start else c for start, c in zip(starts, name)).lower().lstrip("_")


def snake_case_names(names: list[str]) -> list[str]:
    """Snake-case every name; raise ValueError naming the first collision."""
    seen: dict[str, str] = {}
    result = []
    for name in names:
        new = snake_case(name)
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {name!r} both rename to {new!r}"
            )
        seen[new] = name
        result.append(new)
    return result


def quote_identifier(name: str) -> str:
    """Backquote an identifier for Spark SQL, doubling embedded backquotes."""
    return "`" + name.replace("`", "``") + "`"


def new_guid() -> Column:
    """A random version-4 GUID as 8-4-4-4-12 hexadecimal text, new for every row."""
    return F.expr("uuid()")
