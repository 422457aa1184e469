"""Jobs that compare stations with their neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.operators import kriging, latest, neighbours
from climaframe.operators.climate import REGION_YEARS, annual_from_monthly, station_monthly_temperature
from climaframe.session import enable_checkpoints, run_folder
from climaframe.sources import tables as t
from climaframe.sources.sinks import saved_result, saved_table


def neighbour_temperature_check(spark: SparkSession, tables: str) -> DataFrame:
    """Readings that contradict what stations within 100 km measured at the same moment by more than ten degrees."""
    return neighbours.contradicted_readings(t.temperature_readings(spark, tables), t.stations(spark, tables))


def station_gap_fill_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Errors of filling hidden station-days from neighbours, by radius."""
    return neighbours.fill_errors(t.temperature_readings(spark, tables), t.stations(spark, tables))


def station_temperature_breaks(spark: SparkSession, tables: str) -> DataFrame:
    """The year in which each station's temperatures shifted against its neighbours."""
    return neighbours.temperature_breaks(t.temperature_readings(spark, tables), t.stations(spark, tables))


def publish_corrected_warming_trends(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Each station's warming trend before and after correcting its clearest break, so that a move or a new sensor does not pass
    for climate change. Writes the annual means (``series``) and the trends (``trends``) to ``output`` or a new folder.

    The readings are reduced to monthly means once; these are stored, and both the breaks and the annual means come from them.
    """
    output = output or run_folder(spark, "corrected-trends")
    temps, stations = t.temperature_readings(spark, tables), t.stations(spark, tables)
    monthly = saved_table(station_monthly_temperature(temps, REGION_YEARS), None)
    series = neighbours.corrected_annual_means(annual_from_monthly(monthly), neighbours.breaks_from_monthly(monthly, stations))
    series = saved_table(series, f"{output}/series")
    return saved_result(neighbours.corrected_trends(series), f"{output}/trends", [F.col("station")])


def latest_readings_for_requests(spark: SparkSession, tables: str) -> DataFrame:
    """What the stations within 100 km of each forecast request last measured before the day to forecast."""
    return latest.latest_readings(t.forecast_requests(spark, tables), t.temperature_readings(spark, tables), t.stations(spark, tables))


def monthly_temperature_map(spark: SparkSession, tables: str, step: float = 1.0) -> DataFrame:
    """Each month's mean temperature and its standard error on a grid of points ``step`` degrees apart, 1960-2014."""
    stations = t.stations(spark, tables)
    enable_checkpoints(spark)
    monthly = station_monthly_temperature(t.temperature_readings(spark, tables)).checkpoint()
    return kriging.krige(kriging.map_points(stations, step), monthly, stations)
