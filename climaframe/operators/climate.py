"""Daily and monthly temperature means, regional baselines, anomalies and trends.

Means are nested and unweighted: a day is the midrange (least + greatest) / 2 of its readings, a station-month the
plain mean of its days, a region-month the plain mean of its stations, a baseline the plain mean of its years.
One flat average of readings would weigh busy days and stations more and give a different answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaframe.functions.calendar import month_of, restrict_years, year_of
from climaframe.operators.selection import in_region

MONTHLY_YEARS = (1960, 2014)
REGION_YEARS = (1950, 2014)
BASELINE_LAST_YEAR = 1980


def daily_temperature(temps: DataFrame, years: tuple[int, int] | None = (1960, 2014)) -> DataFrame:
    """station, date, min_temp, max_temp, avg_temp (the midrange) per station-day with a reading.

    ``years=None`` keeps all years. Repeated rows cannot change a minimum or maximum.
    """
    r = temps.where(F.col("value").isNotNull())
    if years is not None:
        r = restrict_years(r, *years)
    daily = r.groupBy("station", "date").agg(F.min("value").alias("min_temp"), F.max("value").alias("max_temp"))
    return daily.withColumn("avg_temp", (F.col("min_temp") + F.col("max_temp")) / 2)


def station_monthly_temperature(temps: DataFrame, years: tuple[int, int] = MONTHLY_YEARS) -> DataFrame:
    """year, month, station, avg_temp: the plain mean of daily midranges over days with readings."""
    daily = daily_temperature(temps, years)
    return (daily.groupBy(year_of().alias("year"), month_of().alias("month"), "station")
            .agg(F.avg("avg_temp").alias("avg_temp")))


def region_monthly_temperature(temps: DataFrame, region: DataFrame,
                               years: tuple[int, int] = REGION_YEARS) -> DataFrame:
    """year, month, avg_temp: the mean over the region's reporting stations of their monthly means."""
    monthly = station_monthly_temperature(in_region(temps, region), years)
    return monthly.groupBy("year", "month").agg(F.avg("avg_temp").alias("avg_temp"))


def monthly_baseline(temps: DataFrame, region: DataFrame, years: tuple[int, int] = (1950, 1980)) -> DataFrame:
    """month, baseline: the region's mean monthly temperature over the baseline years, each year weighing the same."""
    return (region_monthly_temperature(temps, region, years).groupBy("month")
            .agg(F.avg("avg_temp").alias("baseline")))


def monthly_anomaly(temps: DataFrame, region: DataFrame, years: tuple[int, int] = REGION_YEARS,
                    baseline_last_year: int = BASELINE_LAST_YEAR) -> DataFrame:
    """year, month, difference: the region's monthly mean minus the baseline of its calendar month.

    The baseline is a windowed mean over the same monthly table (at most one row per year and month), so the
    readings are scanned once. Months without a baseline are dropped.
    """
    monthly = region_monthly_temperature(temps, region, years)
    in_baseline = F.when(F.col("year") <= baseline_last_year, F.col("avg_temp"))
    with_base = monthly.withColumn("baseline", F.avg(in_baseline).over(Window.partitionBy("month")))
    return (with_base.where(F.col("baseline").isNotNull())
            .select("year", "month", (F.col("avg_temp") - F.col("baseline")).alias("difference")))


def station_monthly_anomaly(temps: DataFrame, years: tuple[int, int] = REGION_YEARS,
                            baseline_years: tuple[int, int] = (1950, BASELINE_LAST_YEAR)) -> DataFrame:
    """year, month, station, avg_temp, baseline, difference against the station's own calendar-month baseline.

    The window is keyed by (station, month): each key holds at most one row per year, so a station with many
    readings does not make a large window partition.
    """
    monthly = station_monthly_temperature(temps, years)
    in_base = F.when(F.col("year").between(*baseline_years), F.col("avg_temp"))
    with_base = monthly.withColumn("baseline", F.avg(in_base).over(Window.partitionBy("station", "month")))
    return (with_base.where(F.col("baseline").isNotNull())
            .select("year", "month", "station", "avg_temp", "baseline",
                    (F.col("avg_temp") - F.col("baseline")).alias("difference")))


def annual_means(temps: DataFrame, years: tuple[int, int] = REGION_YEARS) -> DataFrame:
    """station, year, annual: the plain mean of the year's monthly means."""
    return annual_from_monthly(station_monthly_temperature(temps, years))


def annual_from_monthly(monthly: DataFrame) -> DataFrame:
    """``annual_means`` from the result of ``station_monthly_temperature``."""
    return monthly.groupBy("station", "year").agg(F.avg("avg_temp").alias("annual"))


def station_warming_trend(temps: DataFrame, years: tuple[int, int] = REGION_YEARS) -> DataFrame:
    """station, n_years, first_year, last_year, slope_per_decade: least-squares trend of annual means.

    A station's annual mean is the plain mean of its monthly means. Stations with fewer than two years are left
    out. ``regr_slope`` is a mergeable aggregate, so the fit needs no collect.
    """
    fit = annual_means(temps, years).groupBy("station").agg(F.count(F.lit(1)).alias("n_years"), F.min("year").alias("first_year"),
                                        F.max("year").alias("last_year"),
                                        (F.regr_slope("annual", "year") * 10).alias("slope_per_decade"))
    return fit.where(F.col("n_years") >= 2)


def region_warming_trend(temps: DataFrame, region: DataFrame, years: tuple[int, int] = REGION_YEARS) -> DataFrame:
    """month, n_years, slope_per_decade: least-squares trend of the region's monthly mean per calendar month."""
    fit = (region_monthly_temperature(temps, region, years).groupBy("month")
           .agg(F.count(F.lit(1)).alias("n_years"), (F.regr_slope("avg_temp", "year") * 10).alias("slope_per_decade")))
    return fit.where(F.col("n_years") >= 2)


def warmest_station_months(temps: DataFrame, n: int = 20, years: tuple[int, int] = MONTHLY_YEARS) -> DataFrame:
    """position, year, month, station, avg_temp: the n warmest station-months.

    Means that differ only by floating-point noise (below 1e-9) are ordered by year, month and station, so the
    order does not depend on summation order.
    """
    monthly = station_monthly_temperature(temps, years).withColumn("key", F.round("avg_temp", 9))
    order = [F.col("key").desc(), F.col("year").asc(), F.col("month").asc(), F.col("station").asc()]
    top = monthly.orderBy(*order).limit(n)
    return (top.withColumn("position", F.row_number().over(Window.orderBy(*order)))
            .select("position", "year", "month", "station", "avg_temp").orderBy("position"))


def region_daily_temperature_extremes(temps: DataFrame, region: DataFrame,
                                      years: tuple[int, int] = REGION_YEARS) -> DataFrame:
    """station, year, hottest_date, max_temp, coldest_date, min_temp for each region station and year.

    Daily extremes come first (one row per station-day), then one aggregation picks the hottest and coldest day
    of each station-year, the earliest date on ties: the least (-max, date) and the least (min, date).
    """
    daily = daily_temperature(in_region(temps, region), years)
    best = daily.groupBy("station", year_of().alias("year")).agg(
        F.min(F.struct((-F.col("max_temp")).alias("neg"), "date")).alias("hot"),
        F.min(F.struct("min_temp", "date")).alias("cold"))
    return best.select("station", "year", F.col("hot.date").alias("hottest_date"),
                       (-F.col("hot.neg")).alias("max_temp"), F.col("cold.date").alias("coldest_date"),
                       F.col("cold.min_temp").alias("min_temp"))


_Y6014 = "date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'"
_Y5014 = "date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'"


def _station_monthly_sql(where: str, region: bool = False) -> str:
    semi = " AND station IN (SELECT station FROM region_stations)" if region else ""
    return f"""
SELECT year(date)::INTEGER AS year, month(date)::INTEGER AS month, station, avg((lo + hi) / 2) AS avg_temp
FROM (SELECT station, date, min(value) AS lo, max(value) AS hi FROM temperature_readings
      WHERE value IS NOT NULL AND {where}{semi} GROUP BY 1, 2) GROUP BY 1, 2, 3"""


# DuckDB statements of what each operator returns over the raw tables (used as test oracles).
DAILY_STATION_TEMPERATURE_SQL = f"""
SELECT station, date, min(value) AS min_temp, max(value) AS max_temp, (min(value) + max(value)) / 2 AS avg_temp
FROM temperature_readings WHERE value IS NOT NULL AND {_Y6014} GROUP BY 1, 2
"""

STATION_MONTHLY_MEAN_TEMPERATURE_SQL = _station_monthly_sql(_Y6014)

REGION_MONTHLY_TEMPERATURE_SQL = f"""
SELECT year, month, avg(avg_temp) AS avg_temp FROM ({_station_monthly_sql(_Y5014, True)}) GROUP BY 1, 2
"""

REGION_MONTHLY_BASELINE_SQL = f"""
SELECT month, avg(avg_temp) AS baseline FROM ({REGION_MONTHLY_TEMPERATURE_SQL}) WHERE year <= 1980 GROUP BY 1
"""

REGION_MONTHLY_TEMPERATURE_ANOMALY_SQL = f"""
SELECT m.year, m.month, m.avg_temp - b.baseline AS difference
FROM ({REGION_MONTHLY_TEMPERATURE_SQL}) m JOIN ({REGION_MONTHLY_BASELINE_SQL}) b ON m.month = b.month
"""

STATION_MONTHLY_ANOMALY_SQL = f"""
WITH m AS ({_station_monthly_sql(_Y5014)}),
b AS (SELECT station, month, avg(avg_temp) AS baseline FROM m WHERE year <= 1980 GROUP BY 1, 2)
SELECT m.year, m.month, m.station, m.avg_temp, b.baseline, m.avg_temp - b.baseline AS difference
FROM m JOIN b ON m.station = b.station AND m.month = b.month
"""

ANNUAL_MEANS_SQL = f"SELECT station, year, avg(avg_temp) AS annual FROM ({_station_monthly_sql(_Y5014)}) GROUP BY 1, 2"

STATION_WARMING_TREND_SQL = f"""
WITH a AS ({ANNUAL_MEANS_SQL})
SELECT station, count(*) AS n_years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(annual, year) * 10 AS slope_per_decade
FROM a GROUP BY station HAVING count(*) >= 2
"""

REGION_WARMING_TREND_SQL = f"""
SELECT month, count(*) AS n_years, regr_slope(avg_temp, year) * 10 AS slope_per_decade
FROM ({REGION_MONTHLY_TEMPERATURE_SQL}) GROUP BY month HAVING count(*) >= 2
"""

WARMEST_STATION_MONTHS_TOP20_SQL = f"""
SELECT (row_number() OVER (ORDER BY round(avg_temp, 9) DESC, year, month, station))::INTEGER AS position,
       year, month, station, avg_temp
FROM ({STATION_MONTHLY_MEAN_TEMPERATURE_SQL}) ORDER BY position LIMIT 20
"""

DAILY_STATION_TEMPERATURE_ALL_YEARS_SQL = """
SELECT station, date, min(value) AS min_temp, max(value) AS max_temp, (min(value) + max(value)) / 2 AS avg_temp
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2
"""

REGION_DAILY_TEMPERATURE_EXTREMES_SQL = f"""
WITH d AS (SELECT station, date, min(value) AS lo, max(value) AS hi FROM temperature_readings
           WHERE value IS NOT NULL AND {_Y5014} AND station IN (SELECT station FROM region_stations) GROUP BY 1, 2)
SELECT station, year(date)::INTEGER AS year, first(date ORDER BY hi DESC, date) AS hottest_date, max(hi) AS max_temp,
       first(date ORDER BY lo ASC, date) AS coldest_date, min(lo) AS min_temp
FROM d GROUP BY 1, 2
"""
