"""Money arithmetic in exact decimals.

Line amounts are never rounded; totals are rounded half-up to two places once,
after aggregation, so rounding errors do not accumulate.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(38,2)"


def gross_amount(qty: Column, price: Column) -> Column:
    """Quantity times unit price."""
    return qty * price


def discount_amount(qty: Column, price: Column, rate: Column) -> Column:
    """Gross amount times the discount fraction."""
    return qty * price * rate


def net_amount(qty: Column, price: Column, rate: Column) -> Column:
    """Gross amount less the discount; negative when the fraction exceeds 1."""
    return qty * price * (F.lit(1) - rate)


def round_money(total: Column) -> Column:
    """Round an aggregated amount half-up to 2 places as decimal(38,2)."""
    return F.round(total, 2).cast(TOTAL_TYPE)
