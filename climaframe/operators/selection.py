"""Row selections, region membership and registry lookups.

Region membership is a semi join on the distinct station ids of the region list: a station listed twice still
yields each reading once. ``with_station_name`` is the plain inner join, which repeats a reading once per listing.
Dimension-sized sides (the region list, the registry) are left to Spark's size check: they are broadcast when the
planner or adaptive execution measures them under the broadcast threshold, and shuffled otherwise.
"""

from __future__ import annotations

import datetime
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaframe.functions.calendar import month_of, restrict_years, year_of

READING_COLUMNS = ["station", "date", "time", "value", "quality"]
#: Rows that are grouped in one task at most, if keys are spread evenly.
ROWS_PER_TASK = 3_000_000


def dealt_out(rows: DataFrame, most: int, *keys: str) -> DataFrame:
    """``rows`` (at most ``most``) dealt out by ``keys``, in so many partitions that a task's share doesn't grow with the table."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(usual, math.ceil(most / ROWS_PER_TASK)), *keys)


def with_calendar(readings: DataFrame) -> DataFrame:
    """Readings with integer year and month (1-12) of their date."""
    return readings.select(*READING_COLUMNS, year_of().alias("year"), month_of().alias("month"))


def filter_years(readings: DataFrame, years: tuple[int, int] = (1950, 2014)) -> DataFrame:
    """Readings dated within the year range, both ends included; null values are kept."""
    return restrict_years(readings, *years).select(*READING_COLUMNS)


def filter_before(readings: DataFrame, date: datetime.date | str = "2013-06-04") -> DataFrame:
    """Readings dated strictly before the date; the whole day itself is dropped."""
    return readings.where(F.col("date") < F.lit(date).cast("date")).select(*READING_COLUMNS)


def region_station_ids(region: DataFrame) -> DataFrame:
    return region.select("station").distinct()


def in_region(readings: DataFrame, region: DataFrame) -> DataFrame:
    """Readings of stations on the region list, never multiplied by repeated listings."""
    return readings.join(region_station_ids(region), "station", "left_semi")


def with_station_name(readings: DataFrame, region: DataFrame) -> DataFrame:
    """Readings joined to the region list's names: one row per (reading, listing) pair."""
    return readings.select(*READING_COLUMNS).join(region.select("station", "name"), "station", "inner")


def region_station_list(region: DataFrame) -> DataFrame:
    """station, name: one row per listed station; the least listed name by binary order."""
    return region.groupBy("station").agg(F.min("name").alias("name"))


def station_coordinates(stations: DataFrame) -> DataFrame:
    """station, latitude, longitude: one row per registered station.

    Identical repeated rows collapse; two rows of one station with different positions fail the job.
    """
    agg = stations.groupBy("station").agg(
        F.min("latitude").alias("lat_lo"), F.max("latitude").alias("lat_hi"),
        F.min("longitude").alias("lon_lo"), F.max("longitude").alias("lon_hi"))
    conflict = (F.col("lat_lo") != F.col("lat_hi")) | (F.col("lon_lo") != F.col("lon_hi"))
    message = F.concat(F.lit("station "), F.col("station"), F.lit(" has conflicting positions"))
    return agg.select("station", F.when(conflict, F.raise_error(message)).otherwise(F.col("lat_lo"))
                      .cast("double").alias("latitude"), F.col("lon_lo").alias("longitude"))


def order_result(df: DataFrame, by: list[str]) -> DataFrame:
    """A global sort on ``by`` descending, then every other column ascending, so ties have a fixed order."""
    rest = [c for c in df.columns if c not in by]
    return df.orderBy(*[F.col(c).desc() for c in by], *[F.col(c).asc() for c in rest])


def top_rows(df: DataFrame, by: list[str], n: int = 20) -> DataFrame:
    """The first n rows of ``order_result``; planned as a top-k that keeps n rows per task."""
    return order_result(df, by).limit(n)


# DuckDB statements of what each operator returns over the raw tables (used as test oracles).
READINGS_WITH_CALENDAR_SQL = """
SELECT station, date, time, value, quality, year(date)::INTEGER AS year, month(date)::INTEGER AS month
FROM temperature_readings
"""

READINGS_IN_YEAR_RANGE_SQL = """
SELECT station, date, time, value, quality FROM temperature_readings
WHERE date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
"""

READINGS_BEFORE_DATE_SQL = """
SELECT station, date, time, value, quality FROM temperature_readings WHERE date < DATE '2013-06-04'
"""

REGION_READINGS_SQL = """
SELECT station, date, time, value, quality FROM temperature_readings
WHERE station IN (SELECT station FROM region_stations)
"""

READINGS_WITH_REGION_NAME_SQL = """
SELECT t.station, t.date, t.time, t.value, t.quality, r.name
FROM temperature_readings t JOIN region_stations r ON t.station = r.station
"""

REGION_STATION_LIST_SQL = "SELECT station, min(name) AS name FROM region_stations GROUP BY station"

STATION_COORDINATES_SQL = """
SELECT DISTINCT station, latitude, longitude FROM stations
"""

