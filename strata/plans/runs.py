"""Run bookkeeping shared by jobs: run times, written outputs and commit records."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.sources.files import overwrite_table
from strata.sources.storage import read_text_file, write_text_file


T = TypeVar("T")

# Independent table writes submitted to Spark at once; Spark schedules their
# tasks together, so small tables do not wait behind large ones.
CONCURRENT_JOBS = 8


def run_concurrently(tasks: Mapping[str, Callable[[], T]], workers: int = CONCURRENT_JOBS) -> dict[str, T]:
    """Run independent Spark actions from several driver threads; results by name.

    The first failure is raised after every task has finished, so no write is
    abandoned half way by its caller.
    """
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
    return {k: fut.result() for k, fut in futures.items()}


class LazyFrames(Mapping):
    """A name-to-DataFrame mapping that builds each frame on first use.

    Building a plan costs driver round trips even before any action, so a
    query pays only for the tables it touches.
    """

    def __init__(self, builders: Mapping[str, Callable[[], "DataFrame"]]):
        self._builders = dict(builders)
        self._built: dict = {}

    def __getitem__(self, name: str):
        if name not in self._built:
            self._built[name] = self._builders[name]()
        return self._built[name]

    def __iter__(self):
        return iter(self._builders)

    def __len__(self) -> int:
        return len(self._builders)


def run_time() -> datetime:
    """One timestamp for every row a run stamps."""
    return datetime.now(timezone.utc).replace(microsecond=0)


def write_counted(df: DataFrame, path: str, fmt: str = "parquet", partition_by=()) -> int:
    """Overwrite ``path`` with ``df`` and return the number of rows written.

    The count is observed while writing, so the table is computed once.
    """
    obs = Observation()
    overwrite_table(df.observe(obs, F.count(F.lit(1)).alias("rows")), path, fmt, partition_by)
    return int(obs.get["rows"])


def write_and_read(spark: SparkSession, df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write a result, then return it read back, which also cuts its lineage."""
    overwrite_table(df, path, fmt)
    if fmt == "parquet":  # the schema is known, so no job has to look it up in the files
        return spark.read.schema(df.schema).parquet(path)
    return spark.read.format(fmt).load(path)


def commit_record_path(root: str, run_id: str, name: str) -> str:
    return f"{root.rstrip('/')}/_runs/{run_id}/{name}.json"


def read_commit(spark: SparkSession, root: str, run_id: str, name: str) -> dict | None:
    """The commit record of one output of a run, if that output finished."""
    text = read_text_file(spark, commit_record_path(root, run_id, name))
    return None if text is None else json.loads(text)


def write_commit(spark: SparkSession, root: str, run_id: str, name: str, record: dict) -> None:
    """Record that one output of a run was written whole; a rerun skips it."""
    write_text_file(spark, commit_record_path(root, run_id, name), json.dumps(record))
