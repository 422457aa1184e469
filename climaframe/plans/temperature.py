"""Jobs over the temperature archive: each reads a folder of tables, runs one analysis and returns the result.

Every job takes ``(spark, tables)``, the folder holding the archive tables. Jobs whose result is meant to be kept write
it, sorted, to ``output`` or else to a new folder of this run, and return a read of what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climaframe.operators import climate, extremes, selection, thresholds
from climaframe.session import enable_checkpoints, run_folder
from climaframe.sources import tables as t
from climaframe.sources.sinks import saved_result


def annual_temperature_extremes(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Highest and lowest reading of each year 1950-2014 and their stations, from one scan of the readings.

    Writes the folders ``max`` and ``min``, each sorted by value descending, into ``output`` or a new folder of this run.
    """
    enable_checkpoints(spark)
    result = extremes.annual_extremes(t.temperature_readings(spark, tables)).checkpoint()
    output = output or run_folder(spark, "annual-temperature-extremes")
    kept = [saved_result(result.select("year", F.col(f"{end}_station").alias("station"), F.col(f"{end}_value").alias("value")),
                         f"{output}/{end}", [F.col("value").desc(), F.col("year")])
            .toDF("year", f"{end}_station", f"{end}_value") for end in ("max", "min")]
    return kept[0].join(kept[1], "year")


def annual_max_temperature(spark: SparkSession, tables: str) -> DataFrame:
    return extremes.annual_max(t.temperature_readings(spark, tables))


def annual_min_temperature(spark: SparkSession, tables: str) -> DataFrame:
    return extremes.annual_min(t.temperature_readings(spark, tables))


def annual_max_all_ties(spark: SparkSession, tables: str) -> DataFrame:
    return extremes.annual_max_ties(t.temperature_readings(spark, tables))


def annual_min_all_ties(spark: SparkSession, tables: str) -> DataFrame:
    return extremes.annual_min_ties(t.temperature_readings(spark, tables))


def annual_extremes_every_year(spark: SparkSession, tables: str) -> DataFrame:
    return extremes.annual_extremes_dense(t.temperature_readings(spark, tables))


def annual_max_ranked(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    result = extremes.annual_max_ranked(t.temperature_readings(spark, tables))
    return saved_result(result, output, [F.col("position")])


def station_max_temperature(spark: SparkSession, tables: str) -> DataFrame:
    return extremes.station_max_temperature(t.temperature_readings(spark, tables))


def station_record_high_readings(spark: SparkSession, tables: str) -> DataFrame:
    return extremes.station_record_high_readings(t.temperature_readings(spark, tables))


def monthly_warm_reading_counts(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Readings above ten degrees per month, 1950-2014; written sorted by count descending."""
    result = thresholds.monthly_count_above(t.temperature_readings(spark, tables))
    return saved_result(result, output, [F.col("n_readings").desc(), F.col("year"), F.col("month")])


def monthly_warm_station_counts(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Distinct stations above ten degrees per month, 1950-2014; written sorted by count descending."""
    result = thresholds.monthly_stations_above(t.temperature_readings(spark, tables))
    return saved_result(result, output, [F.col("n_stations").desc(), F.col("year"), F.col("month")])


def approx_monthly_warm_station_counts(spark: SparkSession, tables: str) -> DataFrame:
    return thresholds.approx_monthly_stations_above(t.temperature_readings(spark, tables))


def station_months_above_threshold(spark: SparkSession, tables: str) -> DataFrame:
    return thresholds.station_months_above(t.temperature_readings(spark, tables))


def sql_monthly_warm_reading_counts(spark: SparkSession, tables: str) -> DataFrame:
    return thresholds.sql_monthly_count_above(t.temperature_readings(spark, tables))


def sql_monthly_warm_station_counts(spark: SparkSession, tables: str) -> DataFrame:
    return thresholds.sql_monthly_stations_above(t.temperature_readings(spark, tables))


def readings_above_threshold(spark: SparkSession, tables: str) -> DataFrame:
    return thresholds.filter_above(t.temperature_readings(spark, tables))


def top_monthly_warm_counts(spark: SparkSession, tables: str) -> DataFrame:
    return thresholds.top_monthly_counts(t.temperature_readings(spark, tables))


def stations_max_temp_in_band(spark: SparkSession, tables: str) -> DataFrame:
    return thresholds.temperature_band_stations(t.temperature_readings(spark, tables))


def hot_wet_station_screen(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Stations with record heat in 25-30 degrees and record daily rain in 100-200 mm; written by station
    descending."""
    result = thresholds.screen_stations(t.temperature_readings(spark, tables), t.precipitation_readings(spark, tables))
    return saved_result(result, output, [F.col("station").desc()])


def daily_station_temperature(spark: SparkSession, tables: str) -> DataFrame:
    return climate.daily_temperature(t.temperature_readings(spark, tables))


def station_monthly_mean_temperature(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Mean daily midrange per station-month, 1960-2014; written sorted by mean descending."""
    result = climate.station_monthly_temperature(t.temperature_readings(spark, tables))
    return saved_result(result, output, [F.col("avg_temp").desc(), F.col("year"), F.col("month"), F.col("station")])


def warmest_station_months_top20(spark: SparkSession, tables: str) -> DataFrame:
    return climate.warmest_station_months(t.temperature_readings(spark, tables))


def station_monthly_anomaly(spark: SparkSession, tables: str) -> DataFrame:
    return climate.station_monthly_anomaly(t.temperature_readings(spark, tables))


def station_warming_trend(spark: SparkSession, tables: str) -> DataFrame:
    return climate.station_warming_trend(t.temperature_readings(spark, tables))


def region_monthly_temperature(spark: SparkSession, tables: str) -> DataFrame:
    return climate.region_monthly_temperature(t.temperature_readings(spark, tables), t.region_stations(spark, tables))


def region_monthly_baseline(spark: SparkSession, tables: str) -> DataFrame:
    return climate.monthly_baseline(t.temperature_readings(spark, tables), t.region_stations(spark, tables))


def region_monthly_temperature_anomaly(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The region's monthly anomaly against 1950-1980; written sorted by year and month descending."""
    result = climate.monthly_anomaly(t.temperature_readings(spark, tables), t.region_stations(spark, tables))
    return saved_result(result, output, [F.col("year").desc(), F.col("month").desc()])


def region_warming_trend(spark: SparkSession, tables: str) -> DataFrame:
    return climate.region_warming_trend(t.temperature_readings(spark, tables), t.region_stations(spark, tables))


def readings_with_calendar(spark: SparkSession, tables: str) -> DataFrame:
    return selection.with_calendar(t.temperature_readings(spark, tables))


def readings_in_year_range(spark: SparkSession, tables: str) -> DataFrame:
    return selection.filter_years(t.temperature_readings(spark, tables))


def readings_before_date(spark: SparkSession, tables: str) -> DataFrame:
    return selection.filter_before(t.temperature_readings(spark, tables))


def region_readings(spark: SparkSession, tables: str) -> DataFrame:
    return selection.in_region(t.temperature_readings(spark, tables), t.region_stations(spark, tables)).select(
        *selection.READING_COLUMNS)


def readings_with_region_name(spark: SparkSession, tables: str) -> DataFrame:
    return selection.with_station_name(t.temperature_readings(spark, tables), t.region_stations(spark, tables))


def region_station_list(spark: SparkSession, tables: str) -> DataFrame:
    return selection.region_station_list(t.region_stations(spark, tables))


def station_coordinates(spark: SparkSession, tables: str) -> DataFrame:
    return selection.station_coordinates(t.stations(spark, tables))


def approx_annual_temperature_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return extremes.annual_percentiles_approx(t.temperature_readings(spark, tables))


def station_record_low_readings(spark: SparkSession, tables: str) -> DataFrame:
    return extremes.station_record_low_readings(t.temperature_readings(spark, tables))


def region_daily_temperature_extremes(spark: SparkSession, tables: str) -> DataFrame:
    return climate.region_daily_temperature_extremes(t.temperature_readings(spark, tables),
                                                     t.region_stations(spark, tables))


def ordered_monthly_warm_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The monthly counts above ten degrees in a fixed order: count descending, then year and month ascending."""
    return selection.order_result(thresholds.monthly_count_above(t.temperature_readings(spark, tables)),
                                  ["n_readings"])


def top_monthly_warm_rows(spark: SparkSession, tables: str, n: int = 20) -> DataFrame:
    """The first n rows of ``ordered_monthly_warm_counts``, planned as a top-k."""
    return selection.top_rows(thresholds.monthly_count_above(t.temperature_readings(spark, tables)),
                              ["n_readings"], n)


def saved_monthly_warm_counts(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the monthly counts as a sorted result folder and read the folder back; every run writes a new one."""
    return monthly_warm_reading_counts(spark, tables, output)


def _with_running_total(rows: DataFrame, count: str, order: list[Column], total: str) -> DataFrame:
    """``rows`` with the sum of ``count`` up to each row in ``order``, as ``total``. Ranges of the order are added up in tasks of
    their own, and start from the sum of the ranges before them."""
    ranged = rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranged.groupBy("range").agg(F.sum(count).alias("size"))
              .select("range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start")))
    within = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.withColumn(total, F.sum(count).over(within)).join(F.broadcast(starts), "range")  # a row for each partition
            .withColumn(total, F.col(total) + F.col("start")).drop("range", "start"))


def publish_sorted_reports(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write four reports, each to its own folder in the order of ``position``, and return all their rows.

    ``annual_max`` and ``annual_min`` hold every reading at its year's extreme, ``warm_readings`` and ``warm_stations`` the
    monthly counts above ten degrees. Rows are ordered by value descending, then year, month and station. Positions are
    counted over distinct rows, so that repeated rows don't pile up in one task.
    """
    readings = t.temperature_readings(spark, tables)
    no_month, no_station = F.lit(None).cast("int").alias("month"), F.lit(None).cast("string").alias("station")
    reports = {
        "annual_max": extremes.annual_max_ties(readings).select("year", no_month, "station", "value"),
        "annual_min": extremes.annual_min_ties(readings).select("year", no_month, "station", "value"),
        "warm_readings": thresholds.sql_monthly_count_above(readings).select("year", "month", no_station, F.col("value").cast("double")),
        "warm_stations": thresholds.sql_monthly_stations_above(readings).select("year", "month", no_station, F.col("value").cast("double")),
    }
    output = output or run_folder(spark, "sorted-reports")
    enable_checkpoints(spark)
    saved = []
    for name, rows in reports.items():
        distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
        placed = _with_running_total(distinct, "n", [F.col("value").desc(), F.col("year"), F.col("month"), F.col("station")], "last")
        placed = placed.withColumn("position", F.explode(F.expr("sequence(int(last - n + 1), int(last))")))
        saved.append(saved_result(placed.select(F.lit(name).alias("report"), "position", *rows.columns), f"{output}/{name}", [F.col("position")]))
    return saved[0].unionByName(saved[1]).unionByName(saved[2]).unionByName(saved[3])


PUBLISH_SORTED_REPORTS_SQL = f"""
SELECT report, (row_number() OVER (PARTITION BY report ORDER BY value DESC, year, month, station))::INTEGER AS position,
       year, month, station, value::DOUBLE AS value
FROM (SELECT 'annual_max' AS report, year, NULL::INTEGER AS month, station, value FROM ({extremes.ANNUAL_MAX_ALL_TIES_SQL})
      UNION ALL SELECT 'annual_min', year, NULL, station, value FROM ({extremes.ANNUAL_MIN_ALL_TIES_SQL})
      UNION ALL SELECT 'warm_readings', year, month, NULL, value FROM ({thresholds.SQL_MONTHLY_WARM_READING_COUNTS_SQL})
      UNION ALL SELECT 'warm_stations', year, month, NULL, value FROM ({thresholds.SQL_MONTHLY_WARM_STATION_COUNTS_SQL}))
"""
