"""Exact decimal sums of precipitation.

Summing doubles drifts: 33.3 + 33.4 + 33.3 is 99.99999999999999 and falls outside a band that starts at 100.
Values are summed as DECIMAL(18, 6), which is exact for readings written with up to six decimals and stays in
Spark's 64-bit decimal fast path per value; the sum is returned to double only at the end.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

EXACT_TYPE = DecimalType(18, 6)


def exact(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return col.cast(EXACT_TYPE)


def exact_sum(column: str | Column) -> Column:
    """Sum of a column in exact decimal arithmetic (nulls ignored)."""
    return F.sum(exact(column))


def exact_literal(number: float | int | str) -> Column:
    return F.lit(Decimal(str(number)))


def as_double(column: str | Column) -> Column:
    col = F.col(column) if isinstance(column, str) else column
    return col.cast("double")
