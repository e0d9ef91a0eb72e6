"""Streams of raw order-line files merged into Silver, and monthly totals kept current.

Both jobs read files with a declared schema (never inferred), so new files
cannot change the stream's shape.  Each micro-batch is merged by key into a
keyed Silver table; merges are idempotent, so a batch replayed after a
restart from the checkpoint changes nothing, and late rows (older than rows
already seen) lose to the newer version exactly as in a full reload.  No
watermark is used: lateness never drops a row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.operators import summaries
from strata.operators.clean import drop_lineage, snake_case_columns
from strata.operators.star import fact_sales
from strata.plans import merge
from strata.plans.runs import run_time
from strata.sources.files import overwrite_table
from strata.sources.storage import delete_path, read_text_file, write_text_file
from strata.specs import SALES_SPECS

LINES = SALES_SPECS["SalesOrderDetail"]
# Written beside the totals once they are whole.
WHOLE_FILE = "_whole.json"


def order_line_stream(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Raw order-line Parquet files arriving under ``folder``, read with ``schema``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_order_lines_to_silver(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    silver_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging arriving order-line files into the keyed Silver order lines."""

    def upsert(batch: DataFrame, epoch_id: int) -> None:
        merge.merge_into_keyed_table(batch.sparkSession, batch, silver_path, LINES, run_time())

    writer = order_line_stream(spark, folder, schema, files_per_batch).writeStream.foreachBatch(upsert)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def monthly_totals_for(lines: DataFrame, headers: DataFrame, months: DataFrame | None, at: datetime) -> DataFrame:
    """Monthly sales summary of the given months (all months when None).

    ``lines`` are Silver order lines and ``headers`` Silver headers, both in
    source column names.
    """
    h = snake_case_columns(drop_lineage(headers))
    if months is not None:
        h = h.join(
            months,
            (F.year("order_date") == months["m_year"]) & (F.month("order_date") == months["m_month"]),
            "left_semi",
        )
    d = snake_case_columns(drop_lineage(lines))
    return summaries.monthly_sales_summary(fact_sales(d, h, at))


def _totals_are_whole(spark: SparkSession, path: str) -> bool:
    return read_text_file(spark, f"{path}/{WHOLE_FILE}") == "true"


def _replace_totals(spark: SparkSession, totals: DataFrame, path: str) -> None:
    """Replace the totals; until that is finished they are marked as not whole."""
    write_text_file(spark, f"{path}/{WHOLE_FILE}", "false")
    overwrite_table(totals, path)
    write_text_file(spark, f"{path}/{WHOLE_FILE}", "true")


def _replace_parts(spark: SparkSession, silver_path: str, headers: DataFrame, path: str,
                   touched: list[int] | None, at: datetime) -> list[tuple[int, int]]:
    """Make the partial totals of the touched order ranges (all when None) anew; returns their months, old and new."""
    width = merge.table_width(spark, silver_path)
    order_range = merge.bucket_of("sales_order_id", width)
    lines = snake_case_columns(drop_lineage(merge.read_keyed_table(spark, silver_path, touched)))
    h = snake_case_columns(drop_lineage(headers))
    if touched is not None:
        h = h.where(order_range.isin(touched))
    parts = summaries.customer_month_totals(fact_sales(lines, h, at).withColumn(merge.BUCKET, order_range), [merge.BUCKET])
    month = ["order_year", "order_month"]
    if touched is None:
        overwrite_table(parts, path, partition_by=[merge.BUCKET])
        if not merge.bucket_numbers(spark, path):
            overwrite_table(parts.limit(0), path)
        return []
    # Months are bounded by the calendar span of the orders, so they may be collected.
    stored = lambda: spark.read.parquet(path).where(F.col(merge.BUCKET).isin(touched)).select(*month).distinct().collect()
    before = stored()
    merge.replace_buckets(spark, path, parts, touched)
    return sorted({tuple(r) for r in before + stored()})


def stream_monthly_sales(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    headers: DataFrame,
    silver_path: str,
    totals_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start keeping monthly sales totals current while order-line files arrive.

    Per micro-batch: merge the lines into the keyed Silver order lines, make the
    partial totals per customer and month anew for the order ranges the merge
    touched, and add up the partial totals of the months in these ranges.  Other
    ranges of the lines aren't read, and other months carry over.  Partial totals
    are kept beside the totals.  If a stop left the totals without the mark of a
    finished write, all months are made anew.
    """
    totals_path = totals_path.rstrip("/")
    parts_path = f"{totals_path}_parts"

    def refresh(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        at = run_time()
        whole = _totals_are_whole(session, totals_path)
        touched = merge.merge_into_keyed_table(session, batch, silver_path, LINES, at)
        if whole and not touched:
            return
        write_text_file(session, f"{totals_path}/{WHOLE_FILE}", "false")
        months = _replace_parts(session, silver_path, headers, parts_path, touched if whole else None, at)
        parts = session.read.parquet(parts_path)
        if whole:
            month_df = session.createDataFrame(months, "order_year int, order_month int")
            parts = parts.join(month_df, ["order_year", "order_month"], "left_semi")
        fresh = summaries.monthly_summary_of_totals(parts)
        if whole:
            kept = session.read.parquet(totals_path).join(month_df, ["order_year", "order_month"], "left_anti")
            fresh = kept.unionByName(fresh)
        staging = f"{totals_path}_staging_{epoch_id}"
        overwrite_table(fresh, staging)
        _replace_totals(session, session.read.parquet(staging), totals_path)
        delete_path(session, staging)

    return (
        order_line_stream(spark, folder, schema, files_per_batch)
        .writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
