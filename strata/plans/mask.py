"""A copy of Silver for analysts and testers in which nobody can be recognised.

Names, contact details, account numbers and customer ids get substitutes.  Equal
values get equal ones and customer ids the same ones in every table, so joins, counts
and sales totals stay as they are.  Everything else is copied unchanged.

Substitutes depend on a secret.  Whoever lacks it can't find out which value one
stands for, not even by trying likely values.  It is never written to the copy, but
Spark shows it in the plans of the session that masks, so keep that session's event
log from the readers of the copy, too.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import quote_identifier
from strata.operators.mask import IdMask, masked_text
from strata.plans.runs import run_concurrently
from strata.plans.silver import bronze_to_silver, land_extracts
from strata.sources import extracts, files
from strata.sources.storage import fresh_dir

CUSTOMER_ID = "CustomerID"
MASKED = {
    "Customer": (CUSTOMER_ID, "FirstName", "MiddleName", "LastName", "CompanyName", "EmailAddress", "Phone", "PasswordHash", "PasswordSalt"),
    "CustomerAddress": (CUSTOMER_ID,),
    "Address": ("AddressLine1", "AddressLine2"),
    "SalesOrderHeader": (CUSTOMER_ID, "AccountNumber", "CreditCardApprovalCode", "Comment"),
}


def _all_rows(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, frames)


def mask_silver(spark: SparkSession, silver_root: str, copy_root: str, secret: str, schema: str = "SalesLT", fmt: str = "parquet") -> None:
    """Write masked copies of the eight Silver sales tables under ``copy_root``.

    The same secret gives texts the same substitutes in every copy.  Those of customer
    ids also depend on the smallest and the largest id, so they can change once ids are added.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 characters, or it can be guessed")
    if copy_root.rstrip("/") == silver_root.rstrip("/"):
        raise ValueError("the copy needs a folder of its own")
    tables = {t: files.scan_table(spark, silver_root, schema, t, fmt) for t in extracts.SALES_TABLES}
    ids = _all_rows([tables[t].select(CUSTOMER_ID) for t, columns in MASKED.items() if CUSTOMER_ID in columns])
    low, high = ids.agg(F.min(CUSTOMER_ID), F.max(CUSTOMER_ID)).first()
    masked_id = IdMask(secret, CUSTOMER_ID, low or 0, high or 0)

    def masked(name: str) -> DataFrame:
        df = tables[name]
        present = [c for c in MASKED.get(name, ()) if c in df.columns]
        odd = [c for c in present if c != CUSTOMER_ID and not isinstance(df.schema[c].dataType, T.StringType)]
        if odd:
            raise ValueError(f"{name} has masked columns that hold no text: {odd}")
        return df.withColumns({c: masked_id(c) if c == CUSTOMER_ID else masked_text(secret, c) for c in present})

    run_concurrently({t: (lambda t=t: files.overwrite_table(masked(t), files.table_path(copy_root, schema, t), fmt)) for t in tables})


def masking_report(spark: SparkSession, silver_root: str, copy_root: str, schema: str = "SalesLT", fmt: str = "parquet") -> DataFrame:
    """Per masked column of a copy: its values, the distinct ones, and how many values the original column also holds.

    The last must be 0.  Both sides are counted per value first, then compared by one grouping.
    """
    def values(root: str, copied: bool) -> DataFrame:
        parts = []
        for name, columns in MASKED.items():
            df = files.scan_table(spark, root, schema, name, fmt)
            cells = [F.struct(F.lit(c).alias("column_name"), F.col(quote_identifier(c)).cast("string").alias("value")) for c in columns]
            parts.append(df.select(F.lit(name).alias("table_name"), F.inline(F.array(*cells))))
        return _all_rows(parts).withColumn("copied", F.lit(copied))

    both = values(copy_root, True).unionAll(values(silver_root, False))
    per_value = both.groupBy("table_name", "column_name", "value").agg(
        F.count_if(F.col("copied") & F.col("value").isNotNull()).alias("n"), (~F.every("copied")).alias("original"))
    return per_value.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("value_count"), F.count_if(F.col("n") > 0).alias("distinct_count"),
        F.coalesce(F.sum(F.when(F.col("original"), F.col("n"))), F.lit(0)).cast("bigint").alias("original_count"),
    )


def mask_customer_data(spark: SparkSession, raw_root: str) -> DataFrame:
    """Build Silver from the raw extracts, write a masked copy under a new secret and report on its columns."""
    root = fresh_dir(spark, "masked")
    land_extracts(spark, raw_root, f"{root}/bronze")
    bronze_to_silver(spark, f"{root}/bronze", f"{root}/silver", ("SalesLT",))
    mask_silver(spark, f"{root}/silver", f"{root}/copy", secrets.token_hex(32))
    return masking_report(spark, f"{root}/silver", f"{root}/copy")
