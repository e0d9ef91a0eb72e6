"""A whole refresh that copies only what is new at the source.

For each source table the lake records the latest modification time copied so far.
The next run reads rows from that time on, adds the new ones to Bronze as one more
batch, merges them into the keyed Silver tables and refreshes what they touch in Gold.

The record is written last.  A run that was stopped is therefore repeated by the next
one, which replaces its batches; merging a row twice changes nothing.  Rows deleted at
the source stay; ``merge.sync_silver`` finds those by comparing full copies.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.operators.clean import add_lineage, drop_lineage
from strata.plans import incremental, merge
from strata.plans.erase import SourceWithoutErased
from strata.plans.runs import run_concurrently, run_time
from strata.plans.silver import clean_table
from strata.sources import extracts, files, views
from strata.sources.storage import path_exists, read_text_file, write_text_file
from strata.specs import TableSpec, spec_for

RECORD_FILE = "changes.json"
# Tables whose rows carry their time in another column than ModifiedDate.
TIME_COLUMNS = {"dbo.ErrorLog": "ErrorTime"}
REPORT_SCHEMA = "schema_name string, table_name string, rows_copied bigint"


def new_rows(source: DataFrame, copied: DataFrame, time_column: str, reached: str | None) -> DataFrame:
    """Rows of ``source`` that are not in ``copied``, which holds all rows before the time ``reached`` and none after it.

    Rows of exactly that time and rows without a time may be new or known, so these
    few are compared whole, repeats included.  Later rows are all new and pass without
    a shuffle.  Older rows are not read.
    """
    if reached is None:
        return source.exceptAll(copied)
    time = F.col(quote_identifier(time_column))
    last = F.lit(reached).cast(source.schema[time_column].dataType)
    unclear = time.isNull() | (time == last)
    return source.where(time > last).unionAll(source.where(unclear).exceptAll(copied.where(unclear)))


def add_distinct_rows(spark: SparkSession, batch: DataFrame, path: str, spec: TableSpec, at: datetime) -> None:
    """Clean a batch of a table without a key and append the rows that the table doesn't hold yet."""
    cleaned = clean_table(batch, spec, at)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        files.overwrite_table(cleaned, path)
        return
    unknown = drop_lineage(cleaned).subtract(drop_lineage(spark.read.parquet(path)))
    add_lineage(unknown, spec.schema, spec.table, at).write.mode("append").parquet(path)


def _copy_changes(spark: SparkSession, source, bronze: str, schema: str, table: str, record: Mapping) -> tuple[DataFrame, int, str | None]:
    """Write one table's new rows to Bronze as this run's batch; return it, its rows and the time reached."""
    name, batch = f"{schema}.{table}", f"batch-{record['runs'] + 1:06d}"
    time_column = TIME_COLUMNS.get(name, "ModifiedDate")
    rows, reached = source.read(schema, table), record["reached"].get(name)
    if rows is None:
        raise ValueError(f"the source has no table {name}")
    if name in record["reached"]:
        copied = files.scan_bronze(spark, bronze, schema, table)
        # A stopped run may have left a batch of the same name, which this one replaces.
        copied = copied.where(~F.col("_metadata.file_path").contains(f"/{batch}/"))
        rows = new_rows(rows, copied.select(*[quote_identifier(c) for c in rows.columns]), time_column, reached)
    path = f"{files.bronze_path(bronze, schema, table)}/{batch}"
    written = spark.read.parquet(files.overwrite_table(rows, path))
    count, latest = written.agg(F.count(F.lit(1)), F.max(quote_identifier(time_column)).cast("string")).first()
    return written, count, max(filter(None, (reached, latest)), default=None)


def refresh_from_changes(spark: SparkSession, source, lake_root: str, database: str | None = None) -> DataFrame:
    """Bring all layers and views up to date with the rows that are new at the source.

    The first run copies everything.  Layers equal those of a full refresh, as long
    as no row was deleted at the source.  Returns the rows copied per source table.
    """
    lake, at = lake_root.rstrip("/"), run_time()
    bronze, gold, record_path = f"{lake}/bronze", f"{lake}/gold", f"{lake}/{RECORD_FILE}"
    record = json.loads(read_text_file(spark, record_path) or '{"runs": 0, "reached": {}, "width": null}')
    source = SourceWithoutErased(spark, source, lake)
    copied = run_concurrently({
        f"{s}.{t}": (lambda s=s, t=t: _copy_changes(spark, source, bronze, s, t, record)) for s, t in extracts.SILVER_SOURCES
    })

    first = record["runs"] == 0
    if not record["width"]:
        # Stored before any table is, so that a repeated first run divides all tables alike.
        record["width"] = merge.choose_width(copied["SalesLT.SalesOrderDetail"][0], "SalesOrderID")
        write_text_file(spark, record_path, json.dumps(record))
    changed = [(s, t) for s, t in extracts.SILVER_SOURCES if first or copied[f"{s}.{t}"][1]]

    def merge_batch(schema: str, table: str) -> None:
        batch, spec, path = copied[f"{schema}.{table}"][0], spec_for(schema, table), files.table_path(f"{lake}/silver", schema, table)
        if spec.keys:
            merge.merge_into_keyed_table(spark, batch, path, spec, at, record["width"])
        else:
            add_distinct_rows(spark, batch, path, spec, at)

    run_concurrently({f"{s}.{t}": (lambda s=s, t=t: merge_batch(s, t)) for s, t in changed})
    silver = {t: files.table_path(f"{lake}/silver", "SalesLT", t) for t in extracts.SALES_TABLES}
    batches = {t: copied[f"{s}.{t}"][0] for s, t in changed if t in silver}
    if first:
        incremental.build_bucketed_gold(spark, silver, gold, at)
    elif batches:
        incremental.refresh_gold(spark, silver, gold, batches, at)
    views.publish_views(spark, gold, "SalesLT", database)

    record |= {"runs": record["runs"] + 1, "reached": {name: reached for name, (_, _, reached) in copied.items()}}
    write_text_file(spark, record_path, json.dumps(record))
    rows = [(s, t, copied[f"{s}.{t}"][1]) for s, t in extracts.SILVER_SOURCES]
    return spark.createDataFrame(rows, REPORT_SCHEMA)
