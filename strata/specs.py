"""Table specifications: keys, quality rules and survivor order per source table.

Keys and rules are data, not code, so the cleaning job, the reject report and
the duplicate profile all read the same definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

RULE_KINDS = ("not_null", "null_or_non_negative", "non_negative", "positive")


@dataclass(frozen=True)
class Rule:
    """A row predicate on one column; rows failing it are dropped from Silver."""

    column: str
    kind: str

    def __post_init__(self) -> None:
        if self.kind not in RULE_KINDS:
            raise ValueError(f"unknown rule kind {self.kind!r}")

    @property
    def name(self) -> str:
        return f"{self.column} {self.kind}"

    def sql(self) -> str:
        """The rule as a SQL predicate, true exactly when a row satisfies it."""
        c = "`" + self.column.replace("`", "``") + "`"
        return {
            "not_null": f"{c} IS NOT NULL",
            "null_or_non_negative": f"({c} IS NULL OR {c} >= 0)",
            "non_negative": f"({c} IS NOT NULL AND {c} >= 0)",
            "positive": f"({c} IS NOT NULL AND {c} > 0)",
        }[self.kind]

    def passes(self) -> Column:
        """Column that is true exactly when a row satisfies the rule (never NULL)."""
        c = F.col(f"`{self.column}`")
        if self.kind == "not_null":
            return c.isNotNull()
        if self.kind == "null_or_non_negative":
            return c.isNull() | (c >= 0)
        if self.kind == "non_negative":
            return c.isNotNull() & (c >= 0)
        return c.isNotNull() & (c > 0)


@dataclass(frozen=True)
class TableSpec:
    """How one source table is cleaned into Silver.

    keys: the declared key; empty means whole-row deduplication.
    rules: quality rules applied to the survivors of deduplication.
    latest_by: columns whose largest value marks the surviving row of a key.
    text_columns: columns standardised as trimmed text after validation.
    """

    schema: str
    table: str
    keys: tuple[str, ...] = ()
    rules: tuple[Rule, ...] = ()
    latest_by: tuple[str, ...] = ("ModifiedDate",)
    text_columns: tuple[str, ...] = field(default=())

    @property
    def qualified_name(self) -> str:
        return f"{self.schema}.{self.table}"


def _rules(kind: str, *columns: str) -> tuple[Rule, ...]:
    return tuple(Rule(c, kind) for c in columns)


# The sales source's tables: keys and quality rules of each (rule order is the report order).
SALES_SPECS: dict[str, TableSpec] = {
    "Customer": TableSpec(
        "SalesLT", "Customer", ("CustomerID",),
        _rules("not_null", "CustomerID", "FirstName", "LastName"),
    ),
    "Product": TableSpec(
        "SalesLT", "Product", ("ProductID",),
        _rules("not_null", "ProductID", "Name")
        + _rules("null_or_non_negative", "ListPrice", "StandardCost"),
    ),
    "Address": TableSpec(
        "SalesLT", "Address", ("AddressID",),
        _rules("not_null", "AddressID", "City"),
        text_columns=("PostalCode",),
    ),
    "CustomerAddress": TableSpec("SalesLT", "CustomerAddress", ("CustomerID", "AddressID")),
    "SalesOrderHeader": TableSpec(
        "SalesLT", "SalesOrderHeader", ("SalesOrderID",),
        _rules("not_null", "SalesOrderID", "OrderDate")
        + _rules("non_negative", "TotalDue", "SubTotal", "TaxAmt", "Freight"),
    ),
    "SalesOrderDetail": TableSpec(
        "SalesLT", "SalesOrderDetail", ("SalesOrderID", "SalesOrderDetailID"),
        _rules("not_null", "SalesOrderID", "SalesOrderDetailID", "ProductID")
        + _rules("positive", "OrderQty")
        + _rules("non_negative", "UnitPrice", "UnitPriceDiscount"),
    ),
    "ProductCategory": TableSpec(
        "SalesLT", "ProductCategory", ("ProductCategoryID",),
        _rules("not_null", "ProductCategoryID", "Name"),
    ),
    "ProductModel": TableSpec(
        "SalesLT", "ProductModel", ("ProductModelID",),
        _rules("not_null", "ProductModelID", "Name"),
    ),
}

# Tables of the dbo schema: no declared key, so whole-row repeats are removed.
DBO_SPECS: dict[str, TableSpec] = {
    "ErrorLog": TableSpec("dbo", "ErrorLog"),
}


def spec_for(schema: str, table: str) -> TableSpec:
    """Spec of a table; keys and rules are chosen by table name, case-sensitively.

    A table with no declared spec gets whole-row deduplication and no rules.
    """
    known = SALES_SPECS.get(table) or DBO_SPECS.get(table)
    if known is None:
        return TableSpec(schema, table)
    return TableSpec(schema, table, known.keys, known.rules, known.latest_by, known.text_columns)
