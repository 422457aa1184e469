"""Annual and all-time extremes, with their three tie rules.

* ``annual_max`` / ``annual_min``: one row per year; a tie goes to the greatest (maximum) or least (minimum)
  station id in binary text order, so ``'99'`` beats ``'100'`` for the maximum.
* ``annual_max_ties`` / ``annual_min_ties``: every reading row at the extreme, repeated rows kept.
* ``annual_extremes_dense``: both extremes for every year of the range, each credited to the earliest reading
  (date, then time text, then station) that reached it; a year without readings is all nulls.

Plans avoid a second pass where they can: the arg-max is first reduced per (year, station) with a hash
aggregate, so the struct comparison that breaks ties only sees one row per station and year. Tie-keeping
rankings count equal readings by hash first, so no reading is sorted, and repeat each row by its count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaframe.functions.calendar import restrict_years, year_of
from climaframe.functions.exact import as_double, exact_sum

DEFAULT_YEARS = (1950, 2014)


def _year_values(temps: DataFrame, years: tuple[int, int]) -> DataFrame:
    return (restrict_years(temps, *years).where(F.col("value").isNotNull())
            .select(year_of().alias("year"), "station", "value", "date", "time"))


def annual_extremes(temps: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """year, max_station, max_value, min_station, min_value from a single pass over the readings."""
    per_station = (_year_values(temps, years).groupBy("year", "station")
                   .agg(F.max("value").alias("hi"), F.min("value").alias("lo")))
    best = per_station.groupBy("year").agg(F.max(F.struct("hi", "station")).alias("mx"),
                                           F.min(F.struct("lo", "station")).alias("mn"))
    return best.select("year", F.col("mx.station").alias("max_station"), F.col("mx.hi").alias("max_value"),
                       F.col("mn.station").alias("min_station"), F.col("mn.lo").alias("min_value"))


def annual_max(temps: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """year, station, value: each year's highest reading; a tie goes to the greatest station id."""
    per_station = _year_values(temps, years).groupBy("year", "station").agg(F.max("value").alias("value"))
    best = per_station.groupBy("year").agg(F.max(F.struct("value", "station")).alias("b"))
    return best.select("year", F.col("b.station").alias("station"), F.col("b.value").alias("value"))


def annual_min(temps: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """year, station, value: each year's lowest reading; a tie goes to the least station id."""
    per_station = _year_values(temps, years).groupBy("year", "station").agg(F.min("value").alias("value"))
    best = per_station.groupBy("year").agg(F.min(F.struct("value", "station")).alias("b"))
    return best.select("year", F.col("b.station").alias("station"), F.col("b.value").alias("value"))


def _ties(temps: DataFrame, years: tuple[int, int], descending: bool) -> DataFrame:
    order = F.col("value").desc() if descending else F.col("value").asc()
    counts = _year_values(temps, years).groupBy("year", "station", "value").agg(F.count("*").alias("n"))
    ranked = counts.withColumn("r", F.rank().over(Window.partitionBy("year").orderBy(order))).where(F.col("r") == 1)
    return ranked.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n")))).select("year", "station", "value")


def annual_max_ties(temps: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Every reading row equal to its year's maximum (repeated rows kept)."""
    return _ties(temps, years, descending=True)


def annual_min_ties(temps: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Every reading row equal to its year's minimum (repeated rows kept)."""
    return _ties(temps, years, descending=False)


def annual_extremes_dense(temps: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """year, max_value, max_station, min_value, min_station for every year of the range.

    The station is that of the earliest reading (date, time text, station) at the extreme. Both extremes come
    from one aggregation over one scan: the least (-value, date, time, station) gives the maximum with its
    earliest reading, the least (value, date, time, station) the minimum. Years are generated with
    ``spark.range``, so an empty year is present with nulls.
    """
    # Date and time as one number: hash aggregation then keeps one row per year, station and value.
    moment = F.unix_date("date").cast("long") * F.lit(1_000_000) + F.coalesce(F.replace("time", F.lit(":"), F.lit("")).try_cast("int"), F.lit(-1))
    first = _year_values(temps, years).groupBy("year", "station", "value").agg(F.min(moment).alias("moment"))
    best = first.groupBy("year").agg(
        F.min(F.struct((-F.col("value")).alias("neg"), "moment", "station")).alias("hi"),
        F.min(F.struct("value", "moment", "station")).alias("lo"))
    all_years = temps.sparkSession.range(years[0], years[1] + 1).select(F.col("id").cast("int").alias("year"))
    # At most one row per year of the range, a bound known before the job runs.
    return (all_years.join(F.broadcast(best), "year", "left")
            .select("year", (-F.col("hi.neg")).alias("max_value"), F.col("hi.station").alias("max_station"),
                    F.col("lo.value").alias("min_value"), F.col("lo.station").alias("min_station")))


def annual_percentiles_approx(temps: DataFrame, years: tuple[int, int] = DEFAULT_YEARS,
                              quantiles: tuple[float, ...] = (0.01, 0.5, 0.99), accuracy: int = 10000) -> DataFrame:
    """year, p01, p50, p99: approximate percentiles of each year's readings (repeated rows count).

    ``percentile_approx`` keeps a mergeable quantile sketch per year, so each map task sends one small sketch per
    year instead of its readings; every answer is an actual reading whose rank is within n / ``accuracy`` of the
    exact rank, and the three answers come from one sketch, so they are ordered.
    """
    names = [f"p{int(round(q * 100)):02d}" for q in quantiles]
    agg = (_year_values(temps, years).groupBy("year")
           .agg(F.percentile_approx("value", list(quantiles), accuracy).alias("p")))
    return agg.select("year", *[F.col("p").getItem(i).alias(n) for i, n in enumerate(names)])


def annual_max_ranked(temps: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """position, year, station, value: the annual maxima ordered hottest first, then year and station ascending.

    The window has no partition key but at most one row per year of the range, so it stays tiny.
    """
    order = [F.col("value").desc(), F.col("year").asc(), F.col("station").asc()]
    return (annual_max(temps, years).withColumn("position", F.row_number().over(Window.orderBy(*order)))
            .select("position", "year", "station", "value").orderBy("position"))


def station_max_temperature(temps: DataFrame) -> DataFrame:
    """station, max_temp: the all-time highest reading of each station."""
    return (temps.where(F.col("value").isNotNull()).groupBy("station")
            .agg(F.max("value").alias("max_temp")))


def _station_records(temps: DataFrame, extreme: Column) -> DataFrame:
    """Readings equal to their station's ``extreme``, which is found by hash aggregation and joined back."""
    records = temps.where(F.col("value").isNotNull()).groupBy("station").agg(extreme.alias("value"))
    return temps.join(records, ["station", "value"]).select("station", "date", "time", "value", "quality")


def station_record_high_readings(temps: DataFrame) -> DataFrame:
    """Every reading row equal to its station's all-time maximum: station, date, time, value, quality."""
    return _station_records(temps, F.max("value"))


def station_record_low_readings(temps: DataFrame) -> DataFrame:
    """Every reading row equal to its station's all-time minimum: station, date, time, value, quality."""
    return _station_records(temps, F.min("value"))


def annual_max_daily_precipitation(precip: DataFrame) -> DataFrame:
    """year, station, date, precip: each year's largest daily total (exact decimal sum of a station's day).

    A tie goes to the greatest station id, then to that station's earliest date with the total.
    """
    daily = (precip.where(F.col("value").isNotNull()).groupBy("station", "date")
             .agg(exact_sum("value").alias("total")))
    best = (daily.groupBy(year_of().alias("year"))
            .agg(F.max(F.struct("total", "station", (-F.unix_date("date")).alias("neg_day"))).alias("b")))
    return best.select("year", F.col("b.station").alias("station"),
                       F.date_from_unix_date(-F.col("b.neg_day")).alias("date"),
                       as_double("b.total").alias("precip"))


_YEARS_5014 = "date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'"

# DuckDB statements of what each operator returns over the raw tables (used as test oracles).
ANNUAL_MAX_TEMPERATURE_SQL = f"""
SELECT year(date)::INTEGER AS year, first(station ORDER BY value DESC, station DESC) AS station, max(value) AS value
FROM temperature_readings WHERE value IS NOT NULL AND {_YEARS_5014} GROUP BY 1
"""

ANNUAL_MIN_TEMPERATURE_SQL = f"""
SELECT year(date)::INTEGER AS year, first(station ORDER BY value ASC, station ASC) AS station, min(value) AS value
FROM temperature_readings WHERE value IS NOT NULL AND {_YEARS_5014} GROUP BY 1
"""

ANNUAL_TEMPERATURE_EXTREMES_SQL = f"""
SELECT year(date)::INTEGER AS year,
       first(station ORDER BY value DESC, station DESC) AS max_station, max(value) AS max_value,
       first(station ORDER BY value ASC, station ASC) AS min_station, min(value) AS min_value
FROM temperature_readings WHERE value IS NOT NULL AND {_YEARS_5014} GROUP BY 1
"""

ANNUAL_MAX_ALL_TIES_SQL = f"""
WITH r AS (SELECT year(date)::INTEGER AS year, station, value FROM temperature_readings
           WHERE value IS NOT NULL AND {_YEARS_5014})
SELECT r.year, r.station, r.value FROM r JOIN (SELECT year, max(value) AS m FROM r GROUP BY 1) x
  ON r.year = x.year AND r.value = x.m
"""

ANNUAL_MIN_ALL_TIES_SQL = f"""
WITH r AS (SELECT year(date)::INTEGER AS year, station, value FROM temperature_readings
           WHERE value IS NOT NULL AND {_YEARS_5014})
SELECT r.year, r.station, r.value FROM r JOIN (SELECT year, min(value) AS m FROM r GROUP BY 1) x
  ON r.year = x.year AND r.value = x.m
"""

ANNUAL_EXTREMES_EVERY_YEAR_SQL = f"""
WITH r AS (SELECT year(date)::INTEGER AS year, * FROM temperature_readings
           WHERE value IS NOT NULL AND {_YEARS_5014}),
agg AS (SELECT year, max(value) AS max_value, first(station ORDER BY value DESC, date, time, station) AS max_station,
               min(value) AS min_value, first(station ORDER BY value ASC, date, time, station) AS min_station
        FROM r GROUP BY year)
SELECT y.year::INTEGER AS year, max_value, max_station, min_value, min_station
FROM range(1950, 2015) y(year) LEFT JOIN agg ON agg.year = y.year
"""

ANNUAL_MAX_RANKED_SQL = f"""
WITH a AS ({ANNUAL_MAX_TEMPERATURE_SQL})
SELECT (row_number() OVER (ORDER BY value DESC, year ASC, station ASC))::INTEGER AS position, year, station, value
FROM a
"""

STATION_MAX_TEMPERATURE_SQL = """
SELECT station, max(value) AS max_temp FROM temperature_readings WHERE value IS NOT NULL GROUP BY station
"""

STATION_RECORD_HIGH_READINGS_SQL = """
SELECT t.station, t.date, t.time, t.value, t.quality FROM temperature_readings t
JOIN (SELECT station, max(value) AS m FROM temperature_readings GROUP BY station) x
  ON t.station = x.station AND t.value = x.m
"""

ANNUAL_MAX_DAILY_PRECIPITATION_SQL = """
WITH d AS (SELECT station, date, sum(value::DECIMAL(18,6)) AS total FROM precipitation_readings
           WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT year(date)::INTEGER AS year, first(station ORDER BY total DESC, station DESC, date ASC) AS station,
       first(date ORDER BY total DESC, station DESC, date ASC) AS date, max(total)::DOUBLE AS precip
FROM d GROUP BY 1
"""

STATION_RECORD_LOW_READINGS_SQL = """
SELECT t.station, t.date, t.time, t.value, t.quality FROM temperature_readings t
JOIN (SELECT station, min(value) AS m FROM temperature_readings GROUP BY station) x
  ON t.station = x.station AND t.value = x.m
"""
