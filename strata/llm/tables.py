"""Reading input tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.runs import write_and_read
from strata.sources.storage import fresh_dir

# A word is a run of characters other than ASCII white space.
SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def kept(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    Later steps then start from files that survive the loss of any executor,
    and no step is computed twice.
    """
    return write_and_read(spark, df, fresh_dir(spark, name))
