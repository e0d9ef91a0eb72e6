"""Serving views over Gold tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.sources.storage import child_folders

_PLAIN_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def checked_identifier(name: str) -> str:
    """Quote a view name after checking it is a plain identifier."""
    if not _PLAIN_NAME.match(name):
        raise ValueError(f"{name!r} is not a plain identifier")
    return quote_identifier(name)


def publish_views(
    spark: SparkSession, root: str, schema: str = "SalesLT", database: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Create or replace one view per Gold table folder, named after the folder.

    Views read the folder at query time, and are recreated on every call so a
    rewritten table's new columns show.  Without ``database`` they are
    temporary views of this session.  Returns view_name and row_count per view.
    """
    base = f"{root.rstrip('/')}/{schema}"
    counts = None
    for table in child_folders(spark, base):
        view = checked_identifier(table)
        path = f"{base}/{table}".replace("`", "``")
        target = f"{checked_identifier(database)}.{view}" if database else view
        kind = "VIEW" if database else "TEMPORARY VIEW"
        # Tables that are refreshed in parts are stored in buckets; readers needn't know.
        bucketed = "_bucket" in spark.read.format(fmt).load(f"{base}/{table}").columns
        columns = "* EXCEPT (_bucket)" if bucketed else "*"
        spark.sql(f"CREATE OR REPLACE {kind} {target} AS SELECT {columns} FROM {fmt}.`{path}`")
        one = spark.table(target).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("view_name"), "row_count"
        )
        counts = one if counts is None else counts.unionByName(one)
    if counts is None:
        return spark.createDataFrame([], "view_name string, row_count bigint")
    return counts
