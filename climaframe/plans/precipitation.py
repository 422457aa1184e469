"""Jobs over the precipitation archive (see ``climaframe.plans.temperature`` for the conventions)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.operators import extremes, precipitation, thresholds
from climaframe.sources import tables as t
from climaframe.sources.sinks import saved_result


def daily_station_precipitation(spark: SparkSession, tables: str) -> DataFrame:
    return precipitation.daily_precipitation(t.precipitation_readings(spark, tables))


def station_max_daily_precipitation(spark: SparkSession, tables: str) -> DataFrame:
    return precipitation.station_max_daily_precipitation(t.precipitation_readings(spark, tables))


def station_annual_precipitation(spark: SparkSession, tables: str) -> DataFrame:
    return precipitation.station_annual_precipitation(t.precipitation_readings(spark, tables))


def stations_max_daily_precip_in_band(spark: SparkSession, tables: str) -> DataFrame:
    return thresholds.precipitation_band_stations(t.precipitation_readings(spark, tables))


def annual_max_daily_precipitation(spark: SparkSession, tables: str) -> DataFrame:
    return extremes.annual_max_daily_precipitation(t.precipitation_readings(spark, tables))


def region_station_monthly_precipitation(spark: SparkSession, tables: str) -> DataFrame:
    return precipitation.station_monthly_precipitation(t.precipitation_readings(spark, tables),
                                                       t.region_stations(spark, tables))


def region_monthly_precipitation(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The region's mean monthly precipitation over reporting stations, 1993-2016; written by year and month
    descending."""
    result = precipitation.region_monthly_precipitation(t.precipitation_readings(spark, tables),
                                                        t.region_stations(spark, tables))
    return saved_result(result, output, [F.col("year").desc(), F.col("month").desc()])


def region_annual_precipitation_ranking(spark: SparkSession, tables: str) -> DataFrame:
    return precipitation.region_annual_precipitation_ranking(t.precipitation_readings(spark, tables),
                                                             t.region_stations(spark, tables))


def region_daily_precipitation_extremes(spark: SparkSession, tables: str) -> DataFrame:
    return precipitation.region_daily_precipitation_extremes(t.precipitation_readings(spark, tables),
                                                             t.region_stations(spark, tables))


def region_monthly_precipitation_anomaly(spark: SparkSession, tables: str) -> DataFrame:
    return precipitation.region_monthly_precipitation_anomaly(t.precipitation_readings(spark, tables),
                                                              t.region_stations(spark, tables))


def precipitation_return_levels(spark: SparkSession, tables: str) -> DataFrame:
    """Daily precipitation to expect once in 10, 50 and 100 years at each station."""
    return precipitation.return_levels(t.precipitation_readings(spark, tables))
