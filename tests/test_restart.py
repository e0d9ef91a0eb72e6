"""Jobs stopped at their weakest points and started again end as if they had never stopped."""

import pytest
from pyspark.errors import StreamingQueryException

from strata.plans import merge, refresh
from strata.plans.runs import run_time
from strata.sources import extracts, files
from strata.sources.storage import write_text_file
from strata.specs import SALES_SPECS
from strata.streaming import order_lines
from tests.conftest import sf_dir
from tests.oracle import canonical

LINES = SALES_SPECS["SalesOrderDetail"]


class Stopped(Exception):
    pass


def stop(*args, **kwargs):
    raise Stopped


@pytest.fixture
def lines(spark):
    return extracts.read_extract(spark, sf_dir("sf0.001"), "SalesLT", "SalesOrderDetail")


def test_first_load_stopped_before_its_record_is_repeated(spark, scratch, lines, monkeypatch):
    at, path = run_time(), f"{scratch}/lines"
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(merge, "write_text_file", stop)
        merge.merge_into_keyed_table(spark, lines, path, LINES, at)
    merge.merge_into_keyed_table(spark, lines, path, LINES, at)
    merge.write_keyed_table(lines, f"{scratch}/whole", LINES, at)
    assert canonical(merge.read_keyed_table(spark, path).collect()) == canonical(merge.read_keyed_table(spark, f"{scratch}/whole").collect())


def test_merge_stopped_while_replacing_buckets_is_completed(spark, scratch, lines, monkeypatch):
    at, path = run_time(), f"{scratch}/lines"
    first, second = lines.where("SalesOrderID % 2 = 0"), lines.where("SalesOrderID % 2 = 1")
    merge.write_keyed_table(first, path, LINES, at, width=20)

    def lose_a_bucket(spark, path, staging):
        spark.read.parquet(path).drop("_bucket").limit(0).write.mode("overwrite").parquet(f"{path}/_bucket=1")
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(merge, "_replace_from_staging", lose_a_bucket)
        merge.merge_into_keyed_table(spark, second, path, LINES, at)
    # The next batch is another one: what the stopped merge had staged must not be lost.
    merge.merge_into_keyed_table(spark, second.limit(1), path, LINES, at)
    merge.write_keyed_table(first.unionByName(second), f"{scratch}/whole", LINES, at, width=20)
    assert canonical(merge.read_keyed_table(spark, path).collect()) == canonical(merge.read_keyed_table(spark, f"{scratch}/whole").collect())


def test_totals_stopped_while_replaced_are_rebuilt(spark, scratch, lines, monkeypatch):
    headers = extracts.read_extract(spark, sf_dir("sf0.001"), "SalesLT", "SalesOrderHeader").dropDuplicates(["SalesOrderID"])
    totals = f"{scratch}/totals"

    def arrive(part):
        part.write.mode("append").parquet(f"{scratch}/incoming")
        order_lines.stream_monthly_sales(
            spark, f"{scratch}/incoming", lines.schema, headers, f"{scratch}/lines", totals, f"{scratch}/checkpoint"
        ).awaitTermination()

    def lose_the_totals(spark, fresh, path):
        write_text_file(spark, f"{path}/{order_lines.WHOLE_FILE}", "false")
        files.overwrite_table(fresh.limit(0), path)
        raise Stopped

    arrive(lines.where("SalesOrderDetailID % 50 <> 0"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(order_lines, "_replace_totals", lose_the_totals)
        arrive(lines.where("SalesOrderDetailID % 50 = 0"))
    arrive(lines.limit(0))
    want = order_lines.monthly_totals_for(merge.read_keyed_table(spark, f"{scratch}/lines"), headers, None, run_time())
    assert canonical(spark.read.parquet(totals).collect()) == canonical(want.collect())


class ChangingSource(refresh.ExtractSource):
    """An extract folder whose order lines go away once they were read."""

    reads = 0

    def read(self, schema, table):
        df = super().read(schema, table)
        if table == "SalesOrderDetail":
            self.reads += 1
            df = df if self.reads == 1 else df.limit(0)
        return df


def test_landing_resumed_after_the_source_changed_keeps_what_was_landed(spark, scratch):
    source = ChangingSource(spark, sf_dir("sf0.001"))
    first = refresh.ingest_all_tables(spark, source, f"{scratch}/bronze", "run-1").collect()
    assert refresh.ingest_all_tables(spark, source, f"{scratch}/bronze", "run-1").collect() == first
    landed = files.scan_bronze(spark, f"{scratch}/bronze", "SalesLT", "SalesOrderDetail")
    assert landed.count() == next(r.rows_copied for r in first if r.table_name == "SalesOrderDetail") > 0


def test_source_tables_are_read_in_slices_of_their_key(monkeypatch):
    asked = []
    monkeypatch.setattr(refresh.jdbc, "scan_jdbc_table", lambda *given: asked.append(given[2:4] + given[5:]))
    source = refresh.JdbcSource(None, "jdbc:any", slices=4)
    source.read("SalesLT", "SalesOrderDetail")
    source.read("dbo", "ErrorLog")
    assert asked == [("SalesLT", "SalesOrderDetail", "SalesOrderID", 4), ("dbo", "ErrorLog", None, 4)]
