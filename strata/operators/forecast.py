"""Forecasting monthly demand per product category."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

YEAR = 12


def seasonal_factors(units: Mapping[int, int], last: int) -> list[float]:
    """Expected sales of each calendar month against an average one, from totals per month number up to ``last``.

    Whole years before ``last`` are compared month by month.  Factors are drawn
    towards 1 by the part of their spread that the differences between years
    explain, so that noise isn't taken for a season.
    """
    first = min((m for m in units if m <= last), default=last + 1)
    years = []
    for end in range(last, first + YEAR - 2, -YEAR):
        months = {m % YEAR: units.get(m, 0) for m in range(end - YEAR + 1, end + 1)}
        if mean := sum(months.values()) / YEAR:
            years.append([months[m] / mean for m in range(YEAR)])
    if len(years) < 2:
        return [1.0] * YEAR
    means = [sum(year[m] for year in years) / len(years) for m in range(YEAR)]
    between = len(years) * sum((mean - 1) ** 2 for mean in means) / (YEAR - 1)
    within = sum((year[m] - means[m]) ** 2 for year in years for m in range(YEAR)) / (YEAR * (len(years) - 1))
    trust = max(0.0, 1 - within / between) if between else 0.0
    return [1 + trust * (mean - 1) for mean in means]


def category_forecast(sales: DataFrame) -> DataFrame:
    """Expected units per category for the last 12 months, as a test, and for the 12 after them.

    ``sales`` has units_sold per product_category, order_year and order_month.  A
    forecast is the category's monthly mean of the year before, times the
    month's seasonal factor over all categories.  Test months are forecast from
    sales before the first of them only, the others from all.
    """
    numbered = sales.select("product_category", (F.col("order_year") * YEAR + F.col("order_month") - 1).cast("int").alias("month"), "units_sold")
    # One row per month of the business reaches the driver.
    totals = {r["month"]: r["units"] for r in numbered.groupBy("month").agg(F.sum("units_sold").alias("units")).collect()}
    last = max(totals, default=0)
    factors = F.array(*[F.array(*map(F.lit, seasonal_factors(totals, known))) for known in (last - YEAR, last)])
    units = F.map_from_entries(F.collect_list(F.struct("month", "units_sold")))
    per_category = numbered.groupBy("product_category").agg(units.alias("units"))
    rows = per_category.withColumn("month", F.explode(F.sequence(F.lit(last - YEAR + 1), F.lit(last + YEAR))))
    future = (F.col("month") > last).cast("int")
    known = F.lit(last - YEAR) + future * YEAR
    year_before = F.aggregate(
        F.sequence(known - YEAR + 1, known), F.lit(0).cast("bigint"), lambda total, m: total + F.coalesce(F.col("units")[m], F.lit(0).cast("bigint")))
    return rows.select(
        "product_category", F.expr(f"CAST(month DIV {YEAR} AS INT)").alias("order_year"), (F.col("month") % YEAR + 1).alias("order_month"),
        F.when(future == 0, F.coalesce(F.col("units")[F.col("month")], F.lit(0))).cast("bigint").alias("actual_units"),
        (year_before / YEAR * F.get(F.get(factors, future), F.col("month") % YEAR)).alias("forecast_units"),
    )
