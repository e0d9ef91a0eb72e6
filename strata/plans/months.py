"""A stored sales fact arranged so that a report on one month reads only that month.

Frequent loads leave many small files with lines of many months.  arrange_by_month
copies the lines of files that it hasn't arranged yet, together with what is stored of
their months, into folders that hold one month each.  It then names these folders in a
new numbered list, which takes effect at once.  read_by_month follows the latest list, so
readers see every line exactly once, also during a run or after one that was stopped.

New lines are appended to the table's folder as usual; they are read from there until
the next run.  Replaced files stay for readers that still use them: delete files named
under ``arranged`` in the latest list, and month folders it lacks, once none does.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.sources.storage import child_folders, data_files, path_exists, read_text_file, rename_path, write_text_file

FILE_BYTES = 64 * 1024 * 1024
HIDDEN = "_by_month"  # Spark passes over this folder when it reads the table's own
MONTH = "month"
MONTH_SQL = "coalesce(format_string('%04d-%02d', order_year, order_month), 'none')"


def _latest_list(spark: SparkSession, path: str) -> dict:
    """Number of the latest list, month folders by month, and the files of the table's folder arranged so far."""
    base = f"{path}/{HIDDEN}/lists"
    numbers = [int(name) for name in child_folders(spark, base) if path_exists(spark, f"{base}/{name}/list.json")]
    text = read_text_file(spark, f"{base}/{max(numbers):08d}/list.json") if numbers else None
    return json.loads(text) if text else {"number": 0, "months": {}, "arranged": []}


def _publish_list(spark: SparkSession, path: str, latest: dict) -> None:
    """Make a list the latest one.  Its folder gets its name when it is complete, so nobody reads half a list."""
    base, draft = f"{path}/{HIDDEN}/lists", f"{path}/{HIDDEN}/drafts/{uuid.uuid4().hex}"
    target = f"{base}/{latest['number']:08d}"
    write_text_file(spark, f"{draft}/list.json", json.dumps(latest))
    write_text_file(spark, f"{base}/_started", "")  # a folder can't be moved into one that doesn't exist
    if path_exists(spark, target) or not rename_path(spark, draft, target):
        raise RuntimeError(f"another run has arranged {path} meanwhile; run this one again")


def _new_files(spark: SparkSession, path: str, latest: dict) -> dict[str, int]:
    arranged = set(latest["arranged"])
    return {name: size for name, size in data_files(spark, path).items() if name not in arranged}


def _read(spark: SparkSession, path: str, folders: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Lines of month folders and of single files of the table."""
    paths = [f"{path}/{HIDDEN}/{folder}" for folder in folders] + [f"{path}/{name}" for name in names]
    return spark.read.parquet(*paths) if paths else spark.read.parquet(path).limit(0)


def read_by_month(spark: SparkSession, path: str, months: Sequence[tuple[int, int]] | None = None) -> DataFrame:
    """The table's lines, or those of the given (year, month) pairs, whose files alone are read."""
    latest = _latest_list(spark, path)
    wanted = None if months is None else [f"{year:04d}-{month:02d}" for year, month in months]
    folders = [folder for month, folder in latest["months"].items() if wanted is None or month in wanted]
    lines = _read(spark, path, folders, list(_new_files(spark, path, latest)))
    return lines if wanted is None else lines.where(F.expr(MONTH_SQL).isin(wanted))


def _write_months(spark: SparkSession, lines: DataFrame, path: str, n_files: dict[str, int]) -> dict[str, str]:
    """Write lines into one folder per month with at most the given number of files; return the folders."""
    target = f"data-{uuid.uuid4().hex}"
    # One row per month, so this table can be broadcast however large the fact is.
    shares = F.broadcast(spark.createDataFrame(list(n_files.items()), f"{MONTH} string, __files bigint"))
    tagged = lines.withColumn(MONTH, F.expr(MONTH_SQL)).join(shares, MONTH)
    number = F.pmod(F.xxhash64("sales_order_id", "sales_order_detail_id"), F.col("__files"))
    dealt = tagged.repartition(sum(n_files.values()), MONTH, number)
    dealt.select(*lines.columns, MONTH).write.partitionBy(MONTH).parquet(f"{path}/{HIDDEN}/{target}")
    return {month: f"{target}/{MONTH}={month}" for month in n_files}


def arrange_by_month(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> list[str]:
    """Arrange the lines of new files by order month; return the months written.

    A month gets at most one file and one more for each full ``file_bytes`` of its
    data.  Months without new lines, and a table without new files, are left alone.
    """
    path = path.rstrip("/")
    latest = _latest_list(spark, path)
    new = _new_files(spark, path, latest)
    if not new:
        return []
    counts = {r[MONTH]: r["count"] for r in _read(spark, path, [], list(new)).groupBy(F.expr(MONTH_SQL).alias(MONTH)).count().collect()}
    stored = {month: folder for month, folder in latest["months"].items() if month in counts}
    size = {month: sum(new.values()) * n // sum(counts.values()) for month, n in counts.items()}
    for month, folder in stored.items():
        size[month] += sum(data_files(spark, f"{path}/{HIDDEN}/{folder}").values())

    folders, lines = {}, _read(spark, path, list(stored.values()), list(new))
    # Sorted by month, data may take less room than before, so a month with too many files is written again.
    todo = {month: 1 + n // (2 * file_bytes) for month, n in size.items()}
    while todo:
        folders |= _write_months(spark, lines, path, todo)
        written = {month: data_files(spark, f"{path}/{HIDDEN}/{folders[month]}") for month in todo}
        allowed = {month: 1 + sum(files.values()) // file_bytes for month, files in written.items()}
        todo = {month: allowed[month] for month, files in written.items() if len(files) > allowed[month]}
        lines = _read(spark, path, [folders[month] for month in todo], []) if todo else lines
    _publish_list(spark, path, {
        "number": latest["number"] + 1, "months": latest["months"] | folders, "arranged": latest["arranged"] + sorted(new)})
    return sorted(folders)


def month_files(spark: SparkSession, path: str) -> DataFrame:
    """Per order month: its lines, the files that hold them, and the lines of other months in those files."""
    lines = read_by_month(spark, path.rstrip("/")).select("order_year", "order_month", F.col("_metadata.file_path").alias("file"))
    per_file = lines.groupBy("file", "order_year", "order_month").agg(F.count(F.lit(1)).alias("n"))
    in_file = F.sum("n").over(Window.partitionBy("file"))
    return per_file.withColumn("others", in_file - F.col("n")).groupBy("order_year", "order_month").agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("file_count"), F.sum("others").alias("other_rows"))
