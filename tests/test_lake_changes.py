"""Releases, syncs and erasures: what readers and later runs find afterwards."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from strata.plans import erase, gold, merge, refresh, silver
from strata.plans.runs import run_time
from strata.sources import files
from strata.specs import SALES_SPECS
from tests.conftest import sf_dir
from tests.oracle import canonical

LINES = SALES_SPECS["SalesOrderDetail"]
FULL = sf_dir("sf0.001")


def silver_rows(spark, path):
    return canonical(merge.read_keyed_table(spark, path).drop("_processed_at").collect())


def test_new_orders_rewrite_only_the_newest_ranges(spark, scratch):
    lines = silver.raw_frames(spark, FULL)["SalesOrderDetail"]
    path, at = f"{scratch}/lines", run_time()
    merge.write_keyed_table(lines.where("SalesOrderID < 304000"), path, LINES, at, width=100)
    files_before = set(glob.glob(f"{path}/_bucket=*/*.parquet"))
    touched = merge.merge_into_keyed_table(spark, lines.where("SalesOrderID >= 304000"), path, LINES, at)
    assert min(touched) >= 3040 and len(touched) > 1
    assert files_before <= set(glob.glob(f"{path}/_bucket=*/*.parquet"))
    merge.write_keyed_table(lines.where("SalesOrderID is not null"), f"{scratch}/whole", LINES, at)
    assert silver_rows(spark, path) == silver_rows(spark, f"{scratch}/whole")


def test_versions_of_a_merge_are_shuffled_once(spark, monkeypatch):
    rows = merge.prepared(silver.raw_frames(spark, FULL)["SalesOrderDetail"], LINES, run_time(), 1000)
    once = merge.latest_by_range(rows, LINES, repeats=False)
    assert once._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    # Tables with very many versions of a key take another way to the same rows.
    assert canonical(once.collect()) == canonical(merge.latest_by_range(rows, LINES, repeats=True).collect())
    buckets, repeats = merge.buckets_and_repeats(rows, LINES)
    assert buckets == sorted(r[0] for r in rows.select(merge.BUCKET).distinct().collect()) and not repeats
    monkeypatch.setattr(merge, "MANY_VERSIONS", 100)
    assert merge.buckets_and_repeats(rows.unionAll(rows.limit(1).crossJoin(spark.range(5000)).drop("id")), LINES)[1]


def test_sync_carries_deletions_and_returning_older_versions(spark, scratch):
    lines = silver.raw_frames(spark, FULL)["SalesOrderDetail"]
    newest = lines.agg(F.max("ModifiedDate")).first()[0]
    earlier = lines.unionByName(lines.where("SalesOrderID % 7 = 0").withColumn("ModifiedDate", F.lit(newest) + F.expr("INTERVAL 1 DAY")))
    later = lines.where("SalesOrderID is null or SalesOrderID not between 301000 and 302000")
    path, at = f"{scratch}/lines", run_time()
    merge.write_keyed_table(earlier, path, LINES, at, width=500)
    counts = merge.sync_keyed_table(spark, later, path, LINES, at)
    key = ["SalesOrderID", "SalesOrderDetailID"]
    keys = lambda df: df.dropna(subset=key).select(*key).distinct()
    assert counts["added"] == 0 and counts["deleted"] == keys(earlier).subtract(keys(later)).count() > 0
    assert counts["changed"] == keys(later.where("SalesOrderID % 7 = 0")).count() > 0
    merge.write_keyed_table(later, f"{scratch}/whole", LINES, at)
    assert silver_rows(spark, path) == silver_rows(spark, f"{scratch}/whole")
    again = merge.sync_keyed_table(spark, later, path, LINES, at)
    assert again == {"added": 0, "deleted": 0, "changed": 0, "unchanged": keys(later).count()}


def test_first_sync_and_sync_with_an_empty_copy(spark, scratch):
    models = silver.raw_frames(spark, FULL)["ProductModel"]
    first = merge.sync_silver(spark, {"ProductModel": models}, scratch).collect()
    ids = models.where("ProductModelID is not null").select("ProductModelID").distinct().count()
    assert [(r.change, r.key_count) for r in first] == [("added", ids), ("deleted", 0), ("changed", 0), ("unchanged", 0)]
    gone = {r.change: r.key_count for r in merge.sync_silver(spark, {"ProductModel": models.limit(0)}, scratch).collect()}
    assert gone["deleted"] == ids and merge.read_keyed_table(spark, f"{scratch}/SalesLT/ProductModel").count() == 0


@pytest.fixture(scope="module")
def build(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("builds"))
    gold.build_gold(spark, silver.silver_frames(spark, FULL), f"{root}/sound")
    return root


def test_erased_customers_leave_every_file_and_stay_away(spark, scratch):
    source = refresh.ExtractSource(spark, FULL)
    refresh.full_refresh(spark, source, scratch)
    layers = {layer: f"{scratch}/{layer}" for layer in ("bronze", "silver", "gold")}
    read = lambda name: files.scan_table(spark, layers["gold"], "SalesLT", name)
    total = read("fact_sales").agg(F.sum("net_sales_amount")).first()[0]
    summary = canonical(read("customer_sales_summary").select("customer_id", "total_sales").collect())
    orders = silver.silver_frames(spark, FULL)["SalesOrderHeader"]
    active = {r[0] for r in orders.where("order_date >= '2025-01-01'").select("customer_id").collect()}
    raw = silver.raw_frames(spark, FULL)
    gone = {r[0] for r in raw["Customer"].select("CustomerID").collect() if r[0] is not None and r[0] not in active}
    homes = {}
    for r in raw["CustomerAddress"].collect():
        homes.setdefault(r.AddressID, set()).add(r.CustomerID)
    empty = {address for address, people in homes.items() if people <= gone}
    assert gone and empty

    report = {(r.layer, r.table_name): r.rows_deleted for r in erase.erase_inactive_customers(spark, scratch, dt.date(2025, 1, 1)).collect()}
    assert report["bronze", "Customer"] == raw["Customer"].where(F.col("CustomerID").isin(*gone)).count()
    assert report["bronze", "Address"] == raw["Address"].where(F.col("AddressID").isin(*empty)).count()

    def nothing_left():
        for layer, pattern in (("bronze", "*/*/*/*.parquet"), ("silver", "*/*/*.parquet")):
            for table, column in erase.ERASED_BY.items():
                paths = [p for p in glob.glob(f"{layers[layer]}/{pattern}") if f"/{table}/" in p]
                assert paths and not {r[0] for r in spark.read.parquet(*paths).select(column).collect()} & (empty if table == "Address" else gone)
        assert not {r.customer_id for r in read("dim_customer").collect()} & gone
        assert all(r.last_name is None and r.city is None for r in read("customer_sales_summary").collect() if r.customer_id in gone)
        assert read("fact_sales").agg(F.sum("net_sales_amount")).first()[0] == total
        assert canonical(read("customer_sales_summary").select("customer_id", "total_sales").collect()) == summary

    nothing_left()
    assert {r.rows_deleted for r in erase.erase_inactive_customers(spark, scratch, dt.date(2025, 1, 1)).collect()} == {0}
    refresh.full_refresh(spark, source, scratch)
    nothing_left()
