"""Exact money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(29,4)"


def average_order_value(revenue: Column, count: Column) -> Column:
    """Revenue over count rounded half-up to 4 places once, or zero for an empty group.

    The quotient is computed on decimals (13 fractional digits), which
    cannot round a tie the wrong way below 10^9 rows per group.
    """
    quotient = revenue / count.cast("decimal(20,0)")
    return F.when(count > 0, F.round(quotient, 4)).otherwise(F.lit(0)).cast(TOTAL_TYPE)
