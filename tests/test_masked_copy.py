"""Masked copies: nobody recognisable, joins and totals unchanged."""

import pytest
from pyspark.sql import functions as F

from strata.operators.mask import IdMask
from strata.operators.summaries import monthly_sales_summary
from strata.operators.star import fact_sales
from strata.plans import gold, mask, silver
from strata.plans.runs import run_time
from strata.sources import extracts, files
from tests.conftest import sf_dir
from tests.oracle import canonical

SECRET = "made up for this test"


def test_ids_get_different_substitutes_outside_the_given_range(spark):
    ids = spark.range(-5000, 15000).union(spark.createDataFrame([(None,)], "id bigint"))
    hide = lambda secret: ids.select("id", IdMask(secret, "id", -5000, 14999)("id").alias("new"))
    row = hide(SECRET).agg(F.count("new").alias("n"), F.countDistinct("new").alias("d"), F.min("new").alias("low"), F.corr("id", "new").alias("r")).first()
    assert (row.n, row.d) == (20000, 20000) and row.low > 14999 and abs(row.r) < 0.05
    assert hide(SECRET).join(hide(SECRET + "!"), ["id", "new"]).count() == 0
    with pytest.raises(ValueError):
        IdMask(SECRET, "id", 0, 2**62)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_copy_hides_people_and_keeps_joins_and_sales(spark, scratch, folder):
    silver_root, copy = f"{scratch}/silver", f"{scratch}/copy"
    silver.land_extracts(spark, sf_dir(folder), f"{scratch}/bronze")
    silver.bronze_to_silver(spark, f"{scratch}/bronze", silver_root, ("SalesLT",))
    mask.mask_silver(spark, silver_root, copy, SECRET)
    report = {(r.table_name, r.column_name): r for r in mask.masking_report(spark, silver_root, copy).collect()}
    assert set(report) == {(t, c) for t, columns in mask.MASKED.items() for c in columns}

    read = lambda root, table: files.scan_table(spark, root, "SalesLT", table)
    for table in extracts.SALES_TABLES:
        before, after, hidden = read(silver_root, table), read(copy, table), mask.MASKED.get(table, ())
        assert before.dtypes == after.dtypes
        assert canonical(before.drop(*hidden).collect()) == canonical(after.drop(*hidden).collect())
        for column in hidden:
            old = [r[0] for r in before.select(column).collect() if r[0] is not None]
            new = [r[0] for r in after.select(column).collect() if r[0] is not None]
            r = report[table, column]
            assert (r.value_count, r.distinct_count, r.original_count) == (len(old), len(set(old)), 0) and len(set(new)) == len(set(old))
            assert len(new) == len(old) and not set(old) & set(new)

    def joined(root):
        both = read(root, "SalesOrderHeader").join(read(root, "Customer").select("CustomerID", F.col("rowguid").alias("who")), "CustomerID")
        return canonical(both.select("SalesOrderID", "who").collect())

    def months(root):
        tables = gold.read_silver_tables(spark, root)
        return canonical(monthly_sales_summary(fact_sales(tables["SalesOrderDetail"], tables["SalesOrderHeader"], run_time())).collect())

    assert joined(silver_root) == joined(copy) and months(silver_root) == months(copy)


def test_weak_secrets_and_the_originals_folder_are_refused(spark, scratch):
    for copy, secret in ((f"{scratch}/copy", "short"), (f"{scratch}/", SECRET)):
        with pytest.raises(ValueError):
            mask.mask_silver(spark, scratch, copy, secret)
