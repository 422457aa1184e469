"""The region's monthly anomaly as it stood after each year of arrivals, from each year's new readings alone.

All means are kept as running sums over the editions: a new reading changes its station-day, which changes the sums of its month,
of the region and of the baseline. So readings are read once, and an edition costs what it changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaframe.functions.calendar import month_of, restrict_years, utc_date, year_of
from climaframe.operators.selection import in_region

#: Differences below this are rounding.
NOISE = 1e-9


def days_by_edition(temps: DataFrame, region: DataFrame, after: int = 0, years: tuple[int, int] = (1950, 2014)) -> DataFrame:
    """station, date, edition, lo, hi: the least and greatest reading of each day among those that arrived in the year
    ``edition``, for years later than ``after``."""
    edition = F.year(utc_date("received_at"))
    fresh = restrict_years(in_region(temps, region), *years).where(F.col("value").isNotNull()).withColumn("edition", edition)
    return (fresh.where(F.col("edition") > after).groupBy("station", "date", "edition")
            .agg(F.min("value").alias("lo"), F.max("value").alias("hi")))


def _changes(known: DataFrame, value: str, *keys: str) -> DataFrame:
    """What each edition adds to the sum and the number of the ``value`` column of ``keys``."""
    before = F.lag(value).over(Window.partitionBy(*keys).orderBy("edition"))
    return known.withColumns({"more": F.col(value) - F.coalesce(before, F.lit(0.0)), "new": before.isNull().cast("int")})


def _means(changes: DataFrame, *keys: str) -> DataFrame:
    """keys, edition, mean: the mean as of each edition that changed a part of it."""
    until = Window.partitionBy(*keys).orderBy("edition").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (changes.groupBy(*keys, "edition").agg(F.sum("more").alias("more"), F.sum("new").alias("new"))
            .select(*keys, "edition", (F.sum("more").over(until) / F.sum("new").over(until)).alias("mean")))


def anomaly_revisions(days: DataFrame, after: int = 0, baseline_last_year: int = 1980) -> DataFrame:
    """edition, year, month, difference, previous_difference for each figure that an edition later than ``after`` adds or changes.
    ``days`` covers all editions; what is known up to ``after`` may be one edition of that number."""
    until = Window.partitionBy("station", "date").orderBy("edition").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middles = days.select("station", "date", "edition", ((F.min("lo").over(until) + F.max("hi").over(until)) / 2).alias("middle"))
    daily = _changes(middles, "middle", "station", "date").withColumns({"year": year_of(), "month": month_of()})
    station_months = _changes(_means(daily, "year", "month", "station"), "mean", "year", "month", "station")
    months = _means(station_months, "year", "month")
    of_baseline = _changes(months, "mean", "year", "month").where(F.col("year") <= baseline_last_year)
    baseline = _means(of_baseline, "month").withColumnRenamed("mean", "baseline")

    # From here on there are a few rows for each year and month: their state at every edition that touched the calendar month.
    states = (months.select("year", "month").distinct().join(months.select("month", "edition").distinct(), "month")
              .join(months, ["year", "month", "edition"], "left").join(baseline, ["month", "edition"], "left"))
    own = Window.partitionBy("year", "month").orderBy("edition")
    last = lambda c: F.last(c, ignorenulls=True).over(own.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    figures = states.select("edition", "year", "month", (last("mean") - last("baseline")).alias("difference"))
    figures = figures.withColumn("previous_difference", F.lag("difference").over(own))
    changed = F.col("previous_difference").isNull() | (F.abs(F.col("difference") - F.col("previous_difference")) > NOISE)
    return figures.where((F.col("edition") > after) & F.col("difference").isNotNull() & changed)


# DuckDB statement of the revisions over the raw tables (used as a test oracle): every edition computed anew.
ANOMALY_REVISIONS_SQL = """
WITH r AS (SELECT station, date, value, year(received_at) AS e FROM temperature_readings
           WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
             AND station IN (SELECT station FROM region_stations)),
e AS (SELECT DISTINCT year(received_at)::INTEGER AS edition FROM temperature_readings),
d AS (SELECT edition, station, date, (min(value) + max(value)) / 2 AS v FROM e JOIN r ON r.e <= edition GROUP BY 1, 2, 3),
m AS (SELECT edition, year, month, avg(v) AS v FROM (
        SELECT edition, year(date)::INTEGER AS year, month(date)::INTEGER AS month, station, avg(v) AS v FROM d GROUP BY 1, 2, 3, 4) GROUP BY 1, 2, 3),
b AS (SELECT edition, month, avg(v) AS b FROM m WHERE year <= 1980 GROUP BY 1, 2),
a AS (SELECT m.edition, year, m.month, v - b AS difference FROM m JOIN b ON m.edition = b.edition AND m.month = b.month),
p AS (SELECT *, lag(difference) OVER (PARTITION BY year, month ORDER BY edition) AS previous_difference FROM a)
SELECT edition, year, month, difference, previous_difference FROM p
WHERE previous_difference IS NULL OR abs(difference - previous_difference) > 1e-9
"""
