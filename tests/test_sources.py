"""Sources and sinks: CSV round trips, overwrites, discovery, views, slicing and appends."""

import datetime as dt
import os

from pyspark.sql import functions as F

from strata.operators.joins import bounded_broadcast
from strata.sources import files, jdbc, views
from tests.conftest import sf_dir
from tests.oracle import canonical


def test_csv_round_trip_keeps_awkward_values(spark, scratch):
    # made-up address rows with NULL, empty, padded, quoted, multi-line and non-ASCII text
    rows = [
        (1, None, "", "  padded  ", "\ttab\t", 'say "hi"', "a,b", "01234", "g1", dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
        (2, "line\nbreak", "Zürich", "東京", "", None, "   ", "00000", None, dt.datetime(2020, 2, 29)),
    ]
    schema = ("AddressID bigint, AddressLine1 string, AddressLine2 string, City string, StateProvince string, "
              "CountryRegion string, PostalCode string, Extra string, rowguid string, ModifiedDate timestamp_ntz")
    df = spark.createDataFrame(rows, schema)
    path = f"{scratch}/csv"
    files.write_csv(df, path)
    back = files.scan_csv(spark, path, df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_overwrite_replaces_rows_and_schema(spark, scratch):
    path = f"{scratch}/t"
    files.overwrite_table(spark.createDataFrame([(1, "a")], "id int, old string"), path)
    files.overwrite_table(spark.createDataFrame([(2, "b")], "id int, note string"), path)
    back = spark.read.parquet(path)
    assert back.columns == ["id", "note"] and [tuple(r) for r in back.collect()] == [(2, "b")]


def test_bronze_layout_and_casts(spark, scratch):
    df = spark.createDataFrame([(1, 2)], "SalesOrderID bigint, Status smallint")
    path = files.write_bronze(df, scratch, "SalesLT", "SalesOrderHeader", {"Status": "int"})
    assert path == f"{scratch}/SalesLT/SalesOrderHeader/SalesLT.SalesOrderHeader.parquet"
    assert dict(spark.read.parquet(path).dtypes) == {"SalesOrderID": "bigint", "Status": "int"}


def test_discovery_counts_empty_folders_not_files(spark, scratch):
    os.makedirs(f"{scratch}/SalesLT/Empty")
    os.makedirs(f"{scratch}/dbo")
    with open(f"{scratch}/SalesLT/readme.txt", "w") as fh:
        fh.write("not a table\n")
    files.write_bronze(spark.createDataFrame([(1,)], "a int"), scratch, "SalesLT", "Customer")
    got = sorted(tuple(r) for r in files.discover_layer_tables(spark, scratch, ["SalesLT", "dbo", "none"]).collect())
    assert got == [("SalesLT", "Customer"), ("SalesLT", "Empty")]


def test_views_follow_rewritten_tables(spark, scratch):
    gold = f"{scratch}/gold"
    files.overwrite_table(spark.createDataFrame([(1,)], "a int"), f"{gold}/SalesLT/view_probe")
    assert [tuple(r) for r in views.publish_views(spark, gold).collect()] == [("view_probe", 1)]
    files.overwrite_table(spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string"), f"{gold}/SalesLT/view_probe")
    assert [tuple(r) for r in views.publish_views(spark, gold).collect()] == [("view_probe", 2)]
    assert spark.table("view_probe").columns == ["a", "b"]


def test_view_names_must_be_plain(spark, scratch):
    import pytest

    with pytest.raises(ValueError):
        views.checked_identifier("bad name; drop")


def test_range_slices_cover_every_value():
    preds = jdbc.range_slices("id", 0, 100, 4)
    assert len(preds) == 4 and "IS NULL" in preds[0]
    assert jdbc.range_slices("id", 5, 5, 3) == ["1 = 1"]


def test_sliced_read_is_the_same_for_any_slice_count(spark):
    df = spark.read.parquet(os.path.join(sf_dir("odd"), "sales_order_detail.parquet"))
    whole = canonical(df.collect())
    for n in (1, 3, 16):
        assert canonical(jdbc.read_sliced(df, "SalesOrderID", n).collect()) == whole


def test_bounded_broadcast_checks_the_bound(spark):
    small = spark.range(10)
    assert "broadcast" in small.join(bounded_broadcast(small, 10), "id")._jdf.queryExecution().analyzed().toString().lower()
    assert bounded_broadcast(small, 5) is small


def test_append_rows_assigns_ids_above_existing(spark, scratch):
    target = f"{scratch}/product"
    spark.createDataFrame([(5, "a", "g", dt.datetime(2020, 1, 1))], "ProductID bigint, Name string, rowguid string, "
                          "ModifiedDate timestamp_ntz").write.parquet(target)
    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    new = spark.createDataFrame([("b",), ("c",)], "Name string")
    added = files.append_rows(spark, new, target, "ProductID", "rowguid", "ModifiedDate", at).collect()
    assert len(added) == 2 and min(r.ProductID for r in added) > 5
    assert len({r.rowguid for r in added}) == 2
    assert spark.read.parquet(target).count() == 3
