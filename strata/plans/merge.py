"""Keyed Silver tables maintained by merges instead of full reloads.

A keyed table stores, per key, the latest version seen (after trimming and
date parsing) with a ``_rejected`` flag for versions that break the table's
rules.  Keeping rejected winners is what makes merges exact: a late, older
row can never resurrect a key whose latest version was invalid.

The table is partitioned by ``_bucket``, a range of ``width`` values of the
key's first column, so a merge reads and rewrites only the ranges its batch
touches (dynamic partition overwrite).  Ids grow with time, so new rows open new
ranges at the end and leave the older ones alone, however large the table gets.
Tables whose first key column is the same (order headers and lines on
SalesOrderID, customers and their addresses on CustomerID) share bucket numbers
and can be read together bucket by bucket.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import quote_identifier
from strata.operators import clean, dedup, quality
from strata.plans.runs import run_concurrently, run_time
from strata.sources.files import table_path
from strata.sources.storage import child_folders, delete_path, read_text_file, write_text_file
from strata.specs import SALES_SPECS, TableSpec

BUCKET = "_bucket"
REJECTED = "_rejected"
_ORIGIN = "__origin"

# A new keyed table's buckets hold about BUCKET_BYTES of its first input each,
# and at least MIN_WIDTH key values, so that small tables stay in few files.
BUCKET_BYTES = 256 * 1024 * 1024
MIN_WIDTH = 20_000
# One task can take so many versions of a key; beyond that, map tasks first cut them to one each.
MANY_VERSIONS = 1_000_000
META_FILE = "_keyed.json"
# Names the staged result of a merge while its buckets are being replaced.
OPEN_MERGE_FILE = "_merge.json"


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan, in bytes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def choose_width(df: DataFrame, key: str) -> int:
    """Key values per bucket of a new table, from the size and the span of keys of its first input."""
    low, high = df.agg(F.min(quote_identifier(key)), F.max(quote_identifier(key))).first()
    if low is None:
        return MIN_WIDTH
    return max(MIN_WIDTH, int(high - low) // max(1, estimated_bytes(df) // BUCKET_BYTES) + 1)


def table_width(spark: SparkSession, path: str) -> int | None:
    """Key values per bucket, recorded when a keyed table was created, or None."""
    text = read_text_file(spark, f"{path.rstrip('/')}/{META_FILE}")
    return None if text is None else int(json.loads(text)["width"])


def clustered_by_bucket(df: DataFrame) -> DataFrame:
    """Shuffle rows so that few tasks write each bucket, which gives few files.

    Spark splits buckets above its advised partition size over several tasks and
    puts small ones together.
    """
    return df.hint("rebalance", F.col(BUCKET))


def bucket_of(key: str, width: int) -> Column:
    """Bucket number of a row: the range of ``width`` values that its key lies in, -1 for NULL."""
    return F.expr(f"coalesce({quote_identifier(key)} div {width}L, -1L)")


def passes_rules(df: DataFrame, spec: TableSpec) -> Column:
    rules = quality.applicable_rules(df, spec.rules)
    cond = F.lit(True)
    for r in rules:
        cond = cond & r.passes()
    return cond


def prepared(df: DataFrame, spec: TableSpec, at: datetime, width: int) -> DataFrame:
    """Raw rows with text trimmed, date text parsed, lineage and bucket attached."""
    out = clean.parse_date_columns(clean.trim_strings(df))
    return clean.add_lineage(out, spec.schema, spec.table, at).withColumn(BUCKET, bucket_of(spec.keys[0], width))


def _flag_and_trim(df: DataFrame, spec: TableSpec) -> DataFrame:
    flagged = df.withColumn(REJECTED, ~passes_rules(df, spec))
    if not spec.text_columns:
        return flagged
    return clean.trim_text_columns(flagged, spec.text_columns)


def bucket_numbers(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the buckets that have a folder."""
    names = (name.partition("=") for name in child_folders(spark, path))
    return sorted(int(number) for column, _, number in names if column == BUCKET)


def buckets_and_repeats(rows: DataFrame, spec: TableSpec) -> tuple[list[int], bool]:
    """Bucket numbers of prepared rows, and whether some key may have more than ``MANY_VERSIONS`` of them."""
    keys = F.struct(*[quote_identifier(k) for k in spec.keys])
    found = rows.groupBy(BUCKET).agg(F.count(F.lit(1)), F.approx_count_distinct(keys)).collect()
    return sorted(bucket for bucket, _, _ in found), any(count > 2 * known + MANY_VERSIONS for _, count, known in found)


def latest_by_range(rows: DataFrame, spec: TableSpec, repeats: bool, tie_break: Sequence[str] = ("rowguid",)) -> DataFrame:
    """The latest version per key of prepared rows, flagged, with few tasks holding each bucket.

    One shuffle by ranges of keys brings versions together and leaves buckets in
    order.  If a key may have very many versions, rows are shuffled by key first,
    which lets map tasks leave out most versions, and then by bucket.
    """
    if repeats:
        return clustered_by_bucket(_flag_and_trim(dedup.dedup_by_key(rows, spec.keys, spec.latest_by, tie_break), spec))
    ranged = rows.repartitionByRange(*[quote_identifier(k) for k in spec.keys])
    return _flag_and_trim(dedup.dedup_by_key(ranged, spec.keys, spec.latest_by, tie_break), spec)


def write_keyed_table(df: DataFrame, path: str, spec: TableSpec, at: datetime | None = None,
                      width: int | None = None) -> str:
    """First load: the latest version per key of raw ``df``, flagged, bucketed, written whole.

    The key values per bucket (chosen from the input unless given) are recorded
    next to the data, so later merges bucket their batches the same way.
    """
    if not spec.keys:
        raise ValueError(f"{spec.qualified_name} has no key to merge on")
    at = at or run_time()
    spark = df.sparkSession
    width = width or choose_width(df, spec.keys[0])
    rows = prepared(df, spec, at, width)
    latest = latest_by_range(rows, spec, buckets_and_repeats(rows, spec)[1])
    latest.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    if not bucket_numbers(spark, path):
        # No rows: keep the schema in one empty file so the table stays readable.
        latest.drop(BUCKET).limit(0).write.mode("overwrite").parquet(path)
    write_text_file(spark, f"{path.rstrip('/')}/{META_FILE}", json.dumps({"width": width, "keys": list(spec.keys)}))
    return path


def latest_versions(df: DataFrame, spec: TableSpec, at: datetime, width: int) -> DataFrame:
    """Raw rows as a keyed table stores them: the latest version per key, flagged if it breaks a rule."""
    return _flag_and_trim(dedup.dedup_by_key(prepared(df, spec, at, width), spec.keys, spec.latest_by), spec)


def _replace_from_staging(spark: SparkSession, path: str, staging: str) -> None:
    """Replace the buckets that ``staging``, a folder inside the table's, holds; doing it again changes nothing."""
    (
        spark.read.parquet(f"{path}/{staging}")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )


def finish_open_merge(spark: SparkSession, path: str) -> None:
    """Complete a merge that was stopped while it replaced buckets, if there is one.

    Its staged copy stays in the table's hidden ``_merging`` folder.
    """
    path = path.rstrip("/")
    text = read_text_file(spark, f"{path}/{OPEN_MERGE_FILE}")
    merge = json.loads(text) if text else {}
    if not merge.get("staging"):
        return
    _replace_from_staging(spark, path, merge["staging"])
    for bucket in merge.get("emptied", ()):
        # A bucket without rows is left out of an overwrite by partition, so it gets a file without rows.
        empty = spark.read.parquet(f"{path}/{merge['staging']}").drop(BUCKET).limit(0)
        empty.write.mode("overwrite").parquet(f"{path}/{BUCKET}={bucket}")
    write_text_file(spark, f"{path}/{OPEN_MERGE_FILE}", json.dumps({"staging": None}))


def replace_buckets(spark: SparkSession, path: str, content: DataFrame, touched: list[int], clustered: bool = False) -> None:
    """Make ``content`` the only rows of the ``touched`` buckets of a keyed table.

    Its rows are shuffled by bucket first, unless they are ``clustered`` already.

    The new content is first written to a hidden staging folder, which is
    recorded before it replaces whole bucket folders.  After a stop, the next
    change of the table first completes the recorded one.
    """
    staging = f"_merging/{uuid.uuid4().hex}"
    staged = f"{path}/{staging}"
    (content if clustered else clustered_by_bucket(content)).write.mode("overwrite").partitionBy(BUCKET).parquet(staged)
    filled = bucket_numbers(spark, staged)
    if not filled:
        content.limit(0).write.mode("overwrite").parquet(staged)
    emptied = sorted(set(touched) - set(filled))
    write_text_file(spark, f"{path}/{OPEN_MERGE_FILE}", json.dumps({"staging": staging, "emptied": emptied}))
    finish_open_merge(spark, path)
    delete_path(spark, staged)


def merge_into_keyed_table(
    spark: SparkSession,
    batch: DataFrame,
    path: str,
    spec: TableSpec,
    at: datetime | None = None,
    width: int | None = None,
) -> list[int]:
    """Merge raw changed rows into a keyed table; returns the bucket numbers rewritten.

    Per key the version with the latest ModifiedDate across the table and the
    batch wins (the stored version wins ties, so merging a batch twice changes
    nothing) and is checked against the rules again.  Only touched buckets are
    read and rewritten.  A first load that was stopped before its bucket width
    was recorded counts as not loaded, so the batch is written whole.
    """
    at = at or run_time()
    path = path.rstrip("/")
    finish_open_merge(spark, path)
    recorded = table_width(spark, path)
    if recorded is None or not bucket_numbers(spark, path):
        write_keyed_table(batch, path, spec, at, width or recorded)
        return bucket_numbers(spark, path)
    incoming = prepared(batch, spec, at, recorded).withColumn(_ORIGIN, F.lit(1))
    touched, repeats = buckets_and_repeats(incoming, spec)
    if not touched:
        return []
    current = (
        spark.read.parquet(path)
        .where(F.col(BUCKET).isin(touched))
        .drop(REJECTED)
        .withColumn(_ORIGIN, F.lit(0))
    )
    versions = current.unionByName(incoming.select(*current.columns))
    merged = latest_by_range(versions, spec, repeats, tie_break=(_ORIGIN, "rowguid")).drop(_ORIGIN)
    replace_buckets(spark, path, merged, touched, clustered=True)
    return touched


CHANGES = ("added", "deleted", "changed", "unchanged")


def sync_keyed_table(spark: SparkSession, source: DataFrame, path: str, spec: TableSpec,
                     at: datetime | None = None) -> dict[str, int]:
    """Make a keyed table equal to a full copy of its source, deletions included.

    Keys whose latest version in the copy has another modification time than the
    stored one, and keys that only one side has, are found by one aggregation
    over keys and times.  Only buckets that hold such keys are then built anew
    from the copy.  Returns the number of keys per change; rows with a NULL in
    the key are synced but not counted.
    """
    at = at or run_time()
    path = path.rstrip("/")
    finish_open_merge(spark, path)
    width, loaded = table_width(spark, path), bool(bucket_numbers(spark, path))
    width = width or choose_width(source, spec.keys[0])
    keys, latest = [quote_identifier(k) for k in spec.keys], F.col(quote_identifier(spec.latest_by[0]))
    nothing = F.lit(None).cast(source.schema[spec.latest_by[0]].dataType)
    versions = source.select(*keys, nothing.alias("__before"), latest.alias("__after"), F.lit(False).alias("__stored"))
    if loaded:
        stored = spark.read.parquet(path).select(*keys, latest.alias("__before"), nothing.alias("__after"), F.lit(True).alias("__stored"))
        versions = versions.unionByName(stored)
    found = versions.groupBy(*keys).agg(
        F.max("__before").alias("__before"), F.max("__after").alias("__after"), F.max("__stored").alias("__was"), F.min("__stored").alias("__gone"))
    change = F.when(F.col("__gone"), "deleted").when(~F.col("__was"), "added").when(
        F.col("__before").eqNullSafe(F.col("__after")), "unchanged").otherwise("changed")
    known = F.expr(" AND ".join(f"{k} IS NOT NULL" for k in keys))
    # At most four changes for each bucket reach the driver.
    counts = found.groupBy(bucket_of(spec.keys[0], width).alias("bucket"), change.alias("change")).agg(
        F.count_if(known).alias("keys")).collect()
    touched = sorted({r.bucket for r in counts if r.change != "unchanged"})
    if not loaded:
        write_keyed_table(source, path, spec, at, width)
    elif touched:
        within = source.where(bucket_of(spec.keys[0], width).isin(touched))
        replace_buckets(spark, path, latest_versions(within, spec, at, width), touched)
    return {change: sum(r["keys"] for r in counts if r.change == change) for change in CHANGES}


def sync_silver(spark: SparkSession, source: Mapping[str, DataFrame], silver_root: str,
                at: datetime | None = None) -> DataFrame:
    """Sync the keyed Silver tables with full copies of their sources, given by table name.

    Returns the number of keys per table and change, 0 where there are none.
    """
    at = at or run_time()
    counts = run_concurrently({
        name: (lambda name=name, df=df: sync_keyed_table(
            spark, df, table_path(silver_root, SALES_SPECS[name].schema, name), SALES_SPECS[name], at))
        for name, df in source.items()
    })
    rows = [(name, change, counts[name][change]) for name in source for change in CHANGES]
    return spark.createDataFrame(rows, "table_name string, change string, key_count bigint")


def read_keyed_table(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """The Silver rows of a keyed table: valid winners, helper columns dropped."""
    df = spark.read.parquet(path)
    if buckets is not None and BUCKET in df.columns:
        df = df.where(F.col(BUCKET).isin(buckets))
    return df.where(~F.col(REJECTED)).drop(REJECTED, BUCKET)
