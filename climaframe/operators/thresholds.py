"""Threshold counts and band screens.

Counts above a threshold are strict (10.0 is not above 10), ignore the quality flag and count repeated rows.
Band screens apply the band after taking the maximum, include both ends, and decide precipitation bands on exact
decimal daily totals.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaframe.functions.calendar import month_of, restrict_years, year_of
from climaframe.functions.exact import as_double, exact_literal, exact_sum
from climaframe.operators.extremes import station_max_temperature

DEFAULT_YEARS = (1950, 2014)
DEFAULT_THRESHOLD = 10.0
TEMPERATURE_BAND = (25.0, 30.0)
PRECIPITATION_BAND = (100.0, 200.0)
READING_COLUMNS = ["station", "date", "time", "value", "quality"]


def filter_above(temps: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Readings strictly above the threshold; null values never pass."""
    return temps.where(F.col("value") > F.lit(float(threshold))).select(*READING_COLUMNS)


def _warm(temps: DataFrame, threshold: float, years: tuple[int, int]) -> DataFrame:
    return (restrict_years(temps, *years).where(F.col("value") > F.lit(float(threshold)))
            .select(year_of().alias("year"), month_of().alias("month"), "station"))


def monthly_count_above(temps: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                        years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """year, month, n_readings: readings above the threshold per month; months with none are absent."""
    return _warm(temps, threshold, years).groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_readings"))


def station_months_above(temps: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                         years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Distinct (year, month, station) with a reading above the threshold."""
    return _warm(temps, threshold, years).distinct()


def monthly_stations_above(temps: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                           years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """year, month, n_stations: exact distinct stations above the threshold per month.

    Written as two aggregations, (year, month, station) and then (year, month), so that the first is combined on
    the map side and the shuffle carries one row per station-month.
    """
    return (station_months_above(temps, threshold, years).groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_stations")))


def approx_monthly_stations_above(temps: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                                  years: tuple[int, int] = DEFAULT_YEARS, rsd: float = 0.005) -> DataFrame:
    """year, month, n_stations_est: HyperLogLog++ estimate of the distinct stations, in one pass.

    The sketch state per month is fixed (2^16 six-bit registers at the default ``rsd``, about 48 KB) whatever the
    number of stations, and sketches merge across map tasks, so no per-station row is shuffled. The default
    ``rsd`` keeps large counts within a few percent and, through linear counting, small counts within one; at
    ``rsd=0.02`` (4,096 registers) counts near 100 can be off by several.
    """
    return (_warm(temps, threshold, years).groupBy("year", "month")
            .agg(F.approx_count_distinct("station", rsd).alias("n_stations_est")))


_SQL_COUNT = """
SELECT year(date) AS year, month(date) AS month, {aggregate} AS value
FROM {view}
WHERE value > :threshold AND date BETWEEN make_date(:first_year, 1, 1) AND make_date(:last_year, 12, 31)
GROUP BY year(date), month(date)
"""


def _sql_monthly(temps: DataFrame, aggregate: str, threshold: float, years: tuple[int, int],
                 view_name: str | None) -> DataFrame:
    view = view_name or f"readings_{uuid.uuid4().hex[:8]}"
    temps.createOrReplaceTempView(view)
    df = temps.sparkSession.sql(_SQL_COUNT.format(aggregate=aggregate, view=view),
                                args={"threshold": float(threshold), "first_year": int(years[0]),
                                      "last_year": int(years[1])})
    return df.select(F.col("year").cast("int"), F.col("month").cast("int"), "value")


def sql_monthly_count_above(temps: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                            years: tuple[int, int] = DEFAULT_YEARS, view_name: str | None = None) -> DataFrame:
    """The monthly count above the threshold, answered by a SQL statement over the readings as a view.

    The count column is named ``value`` like the measurement: WHERE sees the measurement, the output the count.
    """
    return _sql_monthly(temps, "count(station)", threshold, years, view_name)


def sql_monthly_stations_above(temps: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                               years: tuple[int, int] = DEFAULT_YEARS, view_name: str | None = None) -> DataFrame:
    """The monthly distinct-station count above the threshold, answered by a SQL statement."""
    return _sql_monthly(temps, "count(DISTINCT station)", threshold, years, view_name)


def top_monthly_counts(temps: DataFrame, n: int = 20, threshold: float = DEFAULT_THRESHOLD,
                       years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """position, year, month, n_readings: the n months with most readings above the threshold.

    Ordered by count descending, then year and month ascending, so the cut is deterministic. ``orderBy`` +
    ``limit`` plans a top-k that keeps n rows per map task.
    """
    order = [F.col("n_readings").desc(), F.col("year").asc(), F.col("month").asc()]
    top = monthly_count_above(temps, threshold, years).orderBy(*order).limit(n)
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
            .select("position", "year", "month", "n_readings").orderBy("position"))


def temperature_band_stations(temps: DataFrame, band: tuple[float, float] = TEMPERATURE_BAND) -> DataFrame:
    """station, max_temp for stations whose all-time maximum lies in the band (both ends included)."""
    return station_max_temperature(temps).where(F.col("max_temp").between(float(band[0]), float(band[1])))


def _max_daily_exact(precip: DataFrame) -> DataFrame:
    daily = (precip.where(F.col("value").isNotNull()).groupBy("station", "date")
             .agg(exact_sum("value").alias("total")))
    return daily.groupBy("station").agg(F.max("total").alias("max_total"))


def precipitation_band_stations(precip: DataFrame, band: tuple[float, float] = PRECIPITATION_BAND) -> DataFrame:
    """station, max_daily_precip for stations whose largest daily total lies in the band, decided exactly."""
    return (_max_daily_exact(precip)
            .where(F.col("max_total").between(exact_literal(band[0]), exact_literal(band[1])))
            .select("station", as_double("max_total").alias("max_daily_precip")))


def screen_stations(temps: DataFrame, precip: DataFrame, temp_band: tuple[float, float] = TEMPERATURE_BAND,
                    precip_band: tuple[float, float] = PRECIPITATION_BAND) -> DataFrame:
    """station, max_temp, max_daily_precip: stations in both bands. Each side is aggregated to one row per station
    before the join, so the join sees station-level rows only."""
    return (temperature_band_stations(temps, temp_band)
            .join(precipitation_band_stations(precip, precip_band), "station", "inner")
            .select("station", "max_temp", "max_daily_precip"))


_WARM = "value > 10 AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'"

# DuckDB statements of what each operator returns over the raw tables (used as test oracles).
MONTHLY_WARM_READING_COUNTS_SQL = f"""
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(*) AS n_readings
FROM temperature_readings WHERE {_WARM} GROUP BY 1, 2
"""

MONTHLY_WARM_STATION_COUNTS_SQL = f"""
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, count(DISTINCT station) AS n_stations
FROM temperature_readings WHERE {_WARM} GROUP BY 1, 2
"""

SQL_MONTHLY_WARM_READING_COUNTS_SQL = MONTHLY_WARM_READING_COUNTS_SQL.replace("AS n_readings", "AS value")
SQL_MONTHLY_WARM_STATION_COUNTS_SQL = MONTHLY_WARM_STATION_COUNTS_SQL.replace("AS n_stations", "AS value")

STATION_MONTHS_ABOVE_THRESHOLD_SQL = f"""
SELECT DISTINCT year(date)::INTEGER AS year, month(date)::INTEGER AS month, station
FROM temperature_readings WHERE {_WARM}
"""

READINGS_ABOVE_THRESHOLD_SQL = """
SELECT station, date, time, value, quality FROM temperature_readings WHERE value > 10
"""

TOP_MONTHLY_WARM_COUNTS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n_readings DESC, year, month))::INTEGER AS position, year, month, n_readings
FROM ({MONTHLY_WARM_READING_COUNTS_SQL}) ORDER BY position LIMIT 20
"""

STATIONS_MAX_TEMP_IN_BAND_SQL = """
SELECT station, max(value) AS max_temp FROM temperature_readings WHERE value IS NOT NULL GROUP BY station
HAVING max(value) BETWEEN 25 AND 30
"""

_MAX_DAILY = """
SELECT station, max(total) AS total FROM (
  SELECT station, date, sum(value::DECIMAL(18,6)) AS total FROM precipitation_readings
  WHERE value IS NOT NULL GROUP BY 1, 2) GROUP BY station
"""

STATIONS_MAX_DAILY_PRECIP_IN_BAND_SQL = f"""
SELECT station, total::DOUBLE AS max_daily_precip FROM ({_MAX_DAILY}) WHERE total BETWEEN 100 AND 200
"""

HOT_WET_STATION_SCREEN_SQL = f"""
SELECT t.station, t.max_temp, p.max_daily_precip
FROM ({STATIONS_MAX_TEMP_IN_BAND_SQL}) t JOIN ({STATIONS_MAX_DAILY_PRECIP_IN_BAND_SQL}) p ON t.station = p.station
"""

TOP_MONTHLY_WARM_ROWS_SQL = f"""
SELECT year, month, n_readings FROM ({MONTHLY_WARM_READING_COUNTS_SQL}) ORDER BY n_readings DESC, year, month LIMIT 20
"""
