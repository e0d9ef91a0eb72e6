"""The sales fact arranged by month: same lines, few files, untouched months stay."""

import glob

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, months
from tests.conftest import sf_dir
from tests.oracle import canonical


@pytest.fixture(scope="module")
def fact(spark):
    return gold.fact_sales(spark, sf_dir("sf0.001"))


def test_arranging_keeps_lines_and_rewrites_only_months_with_new_ones(spark, scratch, fact, monkeypatch):
    path = f"{scratch}/fact"
    fact.repartition(20).write.parquet(path)
    expected = canonical(fact.collect())
    rows = lambda: canonical(months.read_by_month(spark, path).select(*fact.columns).collect())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(months, "_publish_list", lambda *given: (_ for _ in ()).throw(InterruptedError()))
        months.arrange_by_month(spark, path)
    assert rows() == expected

    months.arrange_by_month(spark, path)
    assert rows() == expected and months.read_by_month(spark, path).dtypes == fact.dtypes
    report = months.month_files(spark, path).collect()
    assert sum(r.row_count for r in report) == len(expected) and {(r.file_count, r.other_rows) for r in report} == {(1, 0)}

    files = lambda: set(months.read_by_month(spark, path).inputFiles())
    before, stored = files(), set(glob.glob(f"{path}/**/*", recursive=True))
    assert months.arrange_by_month(spark, path) == [] and set(glob.glob(f"{path}/**/*", recursive=True)) == stored

    year, month = report[0].order_year, report[0].order_month
    late = fact.where((F.col("order_year") == year) & (F.col("order_month") == month))
    late.write.mode("append").parquet(path)
    with_late = canonical(fact.unionAll(late).collect())
    assert rows() == with_late
    assert months.arrange_by_month(spark, path) == [f"{year}-{month:02d}"]
    assert rows() == with_late and len(before - files()) == len(files() - before) == 1
    one = months.read_by_month(spark, path, [(year, month)])
    assert len(one.inputFiles()) == 1 and one.count() == 2 * late.count()


def test_large_months_get_several_files_within_the_limit(spark, scratch, fact):
    path, limit = f"{scratch}/fact", 8000
    fact.repartition(5).write.parquet(path)
    months.arrange_by_month(spark, path, limit)
    for folder in months._latest_list(spark, path)["months"].values():
        sizes = months.data_files(spark, f"{path}/{months.HIDDEN}/{folder}").values()
        assert len(sizes) <= 1 + sum(sizes) // limit
    assert canonical(months.read_by_month(spark, path).collect()) == canonical(fact.collect())
