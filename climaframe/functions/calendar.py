"""Calendar keys and time-of-day arithmetic."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_range(first_year: int, last_year: int, column: str = "date") -> Column:
    """Dates from 1 January of ``first_year`` to 31 December of ``last_year``, both included.

    Written as a range on the date column rather than on ``year(date)``, so that Parquet row groups outside the
    range are skipped by the scan.
    """
    return F.col(column).between(F.lit(datetime.date(first_year, 1, 1)), F.lit(datetime.date(last_year, 12, 31)))


def restrict_years(df: DataFrame, first_year: int, last_year: int, column: str = "date") -> DataFrame:
    """Rows dated within the year range. When the table carries a ``year`` column (an archive partitioned by
    year), that column is filtered too, so whole partitions outside the range are never listed or read."""
    cond = year_range(first_year, last_year, column)
    if "year" in df.columns:
        cond = cond & F.col("year").between(first_year, last_year)
    return df.where(cond)


def year_of(column: str = "date") -> Column:
    return F.year(column).cast("int")


def month_of(column: str = "date") -> Column:
    return F.month(column).cast("int")


def with_calendar(df: DataFrame, column: str = "date") -> DataFrame:
    """Add integer ``year`` and ``month`` (1-12) of a date column."""
    return df.withColumns({"year": year_of(column), "month": month_of(column)})


def seconds_of_day(column: str = "time") -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` text: 3600*HH + 60*MM + SS. ``24:00:00`` gives 86400."""
    parts = F.split(F.col(column), ":")
    return (parts.getItem(0).cast("int") * 3600 + parts.getItem(1).cast("int") * 60
            + parts.getItem(2).cast("int"))


def utc_date(column: str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(column)) / 86400).cast("int"))


def day_offset(date_column: str, target: Column) -> Column:
    """Signed whole days from ``target`` to the date (negative for earlier dates)."""
    return F.datediff(F.col(date_column), target).cast("int")
