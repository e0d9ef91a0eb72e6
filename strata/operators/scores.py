"""Scoring customers by recency, frequency and value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import round_money

BINS = 1000
SCORES = 5

# Whole microseconds since 1970 of a timestamp without time zone.
MICROSECONDS = (
    "unix_date(CAST({c} AS DATE)) * 86400000000L + hour({c}) * 3600000000L + minute({c}) * 60000000L"
    " + CAST(extract(SECOND FROM {c}) * 1000000 AS BIGINT)"
)


def values_at_ranks(df: DataFrame, columns: Sequence[str], ranks: Sequence[int]) -> dict[str, list[int]]:
    """Per integer column, the values at the given ranks of its sorted non-NULL values, counted from 1.

    Nothing is sorted.  Each pass counts rows in ``BINS`` equal bins of the range
    in which a value must lie and goes on with the bin that holds its rank, so
    only bin counts reach the driver, and ranges of 64 bits take seven passes.
    """
    ends = df.agg(*[f(c).alias(f"{c}_{n}") for c in columns for n, f in (("low", F.min), ("high", F.max))]).first()
    found = {(c, r): (ends[f"{c}_low"], ends[f"{c}_high"], r) for c in columns for r in ranks}
    while wide := [(key, *state) for key, state in found.items() if state[0] < state[1]]:
        widths = [(high - low) // BINS + 1 for _, low, high, _ in wide]
        cells = [
            f"IF({key[0]} BETWEEN {low}L AND {high}L, struct({i} AS i, ({key[0]} - {low}L) DIV {width}L AS bin), NULL)"
            for i, ((key, low, high, _), width) in enumerate(zip(wide, widths))
        ]
        cell = F.expr(f"explode(array_compact(array({', '.join(cells)})))")
        counts = df.select(cell.alias("cell")).groupBy("cell.i", "cell.bin").count().orderBy("i", "bin").collect()
        for i, ((key, low, high, rank), width) in enumerate(zip(wide, widths)):
            for _, bin_, count in (c for c in counts if c[0] == i):
                if rank <= count:
                    start = low + bin_ * width
                    found[key] = (start, min(high, start + width - 1), rank)
                    break
                rank -= count
    return {c: [found[c, r][0] for r in ranks] for c in columns}


def customer_totals(fact: DataFrame) -> DataFrame:
    """Per known customer of the fact: last order date, distinct orders and net sales."""
    return fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("sales_order_id").alias("order_count"),
        round_money(F.sum("net_sales_amount")).alias("net_sales"),
    )


def customer_value_scores(totals: DataFrame) -> DataFrame:
    """``totals`` with three scores from 1 (worst) to 5, by the share of customers that do strictly worse.

    Equal values get equal scores.  ``totals`` is read several times, so it should
    be a stored table.  A score rises where a value is above one of four others,
    the first of which a fifth of all customers don't exceed, so scoring needs no
    order over customers.
    """
    measured = {
        "recency_score": MICROSECONDS.format(c="last_order_date"),
        "frequency_score": "order_count",
        "value_score": "CAST(net_sales * 100 AS BIGINT)",
    }
    customers = totals.count()
    if not customers:
        return totals.withColumns({name: F.lit(1) for name in measured})
    ranks = [-(-k * customers // SCORES) for k in range(1, SCORES)]
    steps = values_at_ranks(totals.selectExpr(*[f"{sql} AS {name}" for name, sql in measured.items()]), list(measured), ranks)
    score = lambda name: " + ".join(f"IF({measured[name]} > {step}L, 1, 0)" for step in steps[name])
    return totals.withColumns({name: F.expr(f"1 + {score(name)}") for name in measured})
