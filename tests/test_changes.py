"""Refreshes that copy only new source rows leave the same layers as full ones."""

import glob

import pytest
from pyspark.sql import functions as F

from strata.plans import changes, gold, refresh
from strata.sources import extracts, files
from tests.conftest import sf_dir
from tests.oracle import canonical

RUN_TIMES = ("_processed_at", "gold_processed_at")


class GrowingSource(refresh.ExtractSource):
    """The extract folder as it was before a given day."""

    until = "9999-01-01"

    def read(self, schema, table):
        rows, time = super().read(schema, table), F.col("ErrorTime" if table == "ErrorLog" else "ModifiedDate")
        return rows if rows is None else rows.where(time < F.lit(self.until).cast("timestamp_ntz"))


def layers(spark, lake):
    found = {}
    for schema, table in extracts.SILVER_SOURCES:
        found[table] = files.scan_table(spark, f"{lake}/silver", schema, table)
    for table in gold.GOLD_TABLES:
        found[table] = files.scan_table(spark, f"{lake}/gold", "SalesLT", table)
    return {t: canonical(df.select(*sorted(set(df.columns) - set(RUN_TIMES))).collect()) for t, df in found.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_layers_equal_those_of_full_refreshes(spark, scratch, monkeypatch, folder):
    source, lake, copied = GrowingSource(spark, sf_dir(folder)), f"{scratch}/lake", {}

    def run():
        report = changes.refresh_from_changes(spark, source, lake).collect()
        for r in report:
            copied[r.table_name] = copied.get(r.table_name, 0) + r.rows_copied
        return sum(r.rows_copied for r in report)

    source.until = "2023-01-01"
    assert run() > 0
    source.until = "2024-01-01"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(changes.incremental, "refresh_gold", lambda *given: (_ for _ in ()).throw(InterruptedError()))
        changes.refresh_from_changes(spark, source, lake)
    assert run() > 0
    refresh.full_refresh(spark, source, f"{scratch}/full-2")
    assert layers(spark, lake) == layers(spark, f"{scratch}/full-2")

    source.until = "9999-01-01"
    assert run() > 0
    refresh.full_refresh(spark, source, f"{scratch}/full-3")
    assert layers(spark, lake) == layers(spark, f"{scratch}/full-3")
    assert copied == {t: source.read(s, t).count() for s, t in extracts.SILVER_SOURCES}

    stored = lambda: {p for layer in ("silver", "gold") for p in glob.glob(f"{lake}/{layer}/**/*.parquet", recursive=True)}
    before = stored()
    assert run() == 0 and stored() == before
    assert spark.table("fact_sales").count() == len(layers(spark, lake)["fact_sales"])


def test_rows_of_the_last_time_and_without_a_time_are_compared_whole(spark):
    rows = spark.sql("SELECT * FROM VALUES (1, 1), (2, 5), (2, 5), (3, 5), (4, NULL), (5, 7) AS t(id, at)")
    copied = spark.sql("SELECT * FROM VALUES (1, 1), (2, 5), (4, NULL) AS t(id, at)")
    found = sorted(r.id for r in changes.new_rows(rows, copied, "at", "5").collect())
    assert found == [2, 3, 5]
    assert sorted(r.id for r in changes.new_rows(rows, copied, "at", None).collect()) == found


def test_later_rows_are_not_compared(spark):
    rows = spark.sql("SELECT * FROM VALUES (1, 1), (2, 5), (5, 7), (5, 7) AS t(id, at)")
    found = changes.new_rows(rows, rows.limit(0), "at", "5")
    assert sorted(r.id for r in found.collect()) == [2, 5, 5]
    # Only the comparison of rows of the last time is grouped, not the rows after it.
    assert found._jdf.queryExecution().optimizedPlan().toString().startswith("Union")
