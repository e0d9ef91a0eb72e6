"""Quality rules: filtering, per-rule reject counts and duplicate-key profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.operators.clean import trim_text_columns
from strata.specs import SALES_SPECS, Rule, TableSpec


def applicable_rules(df: DataFrame, rules: Sequence[Rule]) -> list[Rule]:
    """Rules whose column is present; names match case-sensitively."""
    names = set(df.columns)
    return [r for r in rules if r.column in names]


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep rows passing every applicable rule; rules on absent columns are skipped."""
    active = applicable_rules(df, rules)
    if not active:
        return df
    return df.where(" AND ".join(r.sql() for r in active))


def require_not_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any listed column."""
    return apply_rules(df, [Rule(c, "not_null") for c in cols])


def require_null_or_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are NULL or zero or above."""
    return apply_rules(df, [Rule(c, "null_or_non_negative") for c in cols])


def require_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are zero or above; NULL fails."""
    return apply_rules(df, [Rule(c, "non_negative") for c in cols])


def require_positive(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep rows whose listed columns are above zero; zero and NULL fail."""
    return apply_rules(df, [Rule(c, "positive") for c in cols])


def validate(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply a table's rules, then standardise its text columns."""
    return trim_text_columns(apply_rules(df, spec.rules), spec.text_columns)


def validate_customer(df: DataFrame) -> DataFrame:
    """Customers with an id, first name and last name."""
    return validate(df, SALES_SPECS["Customer"])


def validate_product(df: DataFrame) -> DataFrame:
    """Products with an id and name whose prices are NULL or not negative."""
    return validate(df, SALES_SPECS["Product"])


def validate_address(df: DataFrame) -> DataFrame:
    """Addresses with an id and city; postal codes trimmed as text."""
    return validate(df, SALES_SPECS["Address"])


def validate_order_header(df: DataFrame) -> DataFrame:
    """Orders with an id and order date and no missing or negative amount."""
    return validate(df, SALES_SPECS["SalesOrderHeader"])


def validate_order_detail(df: DataFrame) -> DataFrame:
    """Order lines with ids and product, positive quantity, prices not negative."""
    return validate(df, SALES_SPECS["SalesOrderDetail"])


def validate_product_category(df: DataFrame) -> DataFrame:
    """Product categories with an id and name."""
    return validate(df, SALES_SPECS["ProductCategory"])


def validate_product_model(df: DataFrame) -> DataFrame:
    """Product models with an id and name."""
    return validate(df, SALES_SPECS["ProductModel"])


def row_count_report(before: DataFrame, after: DataFrame, schema: str, table: str) -> DataFrame:
    """One row: schema_name, table_name, source_rows, kept_rows, removed_rows.

    Jobs observe these counts on their single write instead; this form is for
    comparing any two frames.
    """
    src = before.agg(F.count(F.lit(1)).alias("source_rows"))
    kept = after.agg(F.count(F.lit(1)).alias("kept_rows"))
    both = src.select("source_rows", F.lit(None).cast("bigint").alias("kept_rows")).unionByName(
        kept.select(F.lit(None).cast("bigint").alias("source_rows"), "kept_rows")
    ).agg(F.max("source_rows").alias("source_rows"), F.max("kept_rows").alias("kept_rows"))
    return both.select(
        F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), "source_rows", "kept_rows",
        (F.col("source_rows") - F.col("kept_rows")).alias("removed_rows"),
    )


def reject_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per rule of ``spec``: table_name, rule, rejected_rows.

    Counts every row of ``df`` failing the rule, so a row failing several rules
    counts under each.  One aggregation pass computes all counts; rules on
    absent columns report 0.
    """
    present = set(df.columns)
    sums = []
    for i, rule in enumerate(spec.rules):
        if rule.column in present:
            sums.append(F.count(F.when(~rule.passes(), 1)).alias(f"r{i}"))
        else:
            sums.append(F.lit(0).cast("bigint").alias(f"r{i}"))
    wide = df.agg(*sums)
    entries = F.array(
        *[
            F.struct(F.lit(rule.name).alias("rule"), F.col(f"r{i}").alias("rejected_rows"))
            for i, rule in enumerate(spec.rules)
        ]
    )
    return wide.select(F.inline(entries)).select(
        F.lit(spec.table).alias("table_name"), "rule", F.col("rejected_rows").cast("bigint")
    )


def duplicate_key_profile(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Profile repeated and conflicting keys of one raw table.

    Returns one row: table_name, total_rows, distinct_keys, repeated_keys
    (keys on more than one row) and conflicting_keys (keys whose rows are not
    all identical).  NULL is a key value like any other.  Two aggregations with
    map-side combining: whole rows first, then keys, so a hot key or a hot
    repeated row is merged before any shuffle.
    """
    key_cols = [F.col(quote_identifier(k)) for k in keys]
    variants = df.groupBy(*[F.col(quote_identifier(c)) for c in df.columns]).agg(
        F.count(F.lit(1)).alias("__n")
    )
    per_key = variants.groupBy(*key_cols).agg(
        F.sum("__n").alias("__rows"), F.count(F.lit(1)).alias("__variants")
    )
    return per_key.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.count(F.when(F.col("__rows") > 1, 1)).cast("bigint").alias("repeated_keys"),
        F.count(F.when(F.col("__variants") > 1, 1)).cast("bigint").alias("conflicting_keys"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Values that differ only in letter case or white space, per column.

    One row per column and normalised value (lower case, runs of white space
    made one space, ends trimmed) with more than one stored spelling:
    column_name, normalised_value, spellings (distinct stored values) and
    rows.  Values are folded per spelling first, so a common value meets the
    shuffle as one row per map task.
    """
    out = None
    for c in columns:
        per_value = df.where(F.col(quote_identifier(c)).isNotNull()).groupBy(
            F.col(quote_identifier(c)).alias("value")
        ).agg(F.count(F.lit(1)).alias("n"))
        normalised = F.lower(F.trim(F.regexp_replace("value", r"\s+", " ")))
        part = (
            per_value.groupBy(normalised.alias("normalised_value"))
            .agg(F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("rows"))
            .where(F.col("spellings") > 1)
            .select(F.lit(c).alias("column_name"), "normalised_value", "spellings", "rows")
        )
        out = part if out is None else out.unionByName(part)
    return out
