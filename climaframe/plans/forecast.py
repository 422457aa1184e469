"""Forecast jobs: distances, features, weights, single and batch kernel forecasts, grids and nearest stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaframe.operators import evaluation, forecast
from climaframe.sources import tables as t
from climaframe.sources.sinks import saved_result


def station_distances_to_point(spark: SparkSession, tables: str) -> DataFrame:
    return forecast.station_distances(t.stations(spark, tables))


def forecast_features(spark: SparkSession, tables: str) -> DataFrame:
    return forecast.forecast_features(t.temperature_readings(spark, tables), t.stations(spark, tables))


def forecast_kernel_weights(spark: SparkSession, tables: str) -> DataFrame:
    return forecast.kernel_weights(forecast_features(spark, tables))


def kernel_temperature_forecast(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The summed-kernel forecast for 2013-06-04 at 58.4104 N, 15.563 E, every two hours; with ``output``, the
    eleven forecasts are written in time order."""
    result = forecast.kernel_forecast_sum(t.temperature_readings(spark, tables), t.stations(spark, tables))
    return saved_result(result, output, [result.target_time.asc()])


def kernel_forecast_product(spark: SparkSession, tables: str) -> DataFrame:
    return forecast.kernel_forecast_product(t.temperature_readings(spark, tables), t.stations(spark, tables))


def kernel_forecast_swapped_axes(spark: SparkSession, tables: str) -> DataFrame:
    return forecast.kernel_forecast_swapped_axes(t.temperature_readings(spark, tables), t.stations(spark, tables))


def batch_kernel_forecasts(spark: SparkSession, tables: str) -> DataFrame:
    return forecast.request_forecasts(t.temperature_readings(spark, tables), t.stations(spark, tables),
                                      t.forecast_requests(spark, tables))


def kernel_forecast_grid(spark: SparkSession, tables: str) -> DataFrame:
    return forecast.forecast_grid(t.temperature_readings(spark, tables), t.stations(spark, tables))


def nearest_stations_to_requests(spark: SparkSession, tables: str) -> DataFrame:
    return forecast.nearest_stations(t.forecast_requests(spark, tables), t.stations(spark, tables))


def sampled_kernel_forecast(spark: SparkSession, tables: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """The default summed-kernel forecast from a Bernoulli sample of the earlier readings (with its sample size)."""
    return forecast.kernel_forecast(t.temperature_readings(spark, tables), t.stations(spark, tables),
                                    sample_fraction=fraction, seed=seed)


def kernel_forecast_backtest(spark: SparkSession, tables: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Every observed station-day and target hour forecast from earlier readings, with its error."""
    return evaluation.forecast_backtest(t.temperature_readings(spark, tables), t.stations(spark, tables), years)


def kernel_bandwidth_search(spark: SparkSession, tables: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Forecast errors of every bandwidth combination of the default grid, ranked by root-mean-square error."""
    return evaluation.bandwidth_search(t.temperature_readings(spark, tables), t.stations(spark, tables), years)


def kernel_forecast_backtest_summary(spark: SparkSession, tables: str,
                                     years: tuple[int, int] | None = None) -> DataFrame:
    """Per station: number of scored forecasts, mean absolute error, root-mean-square error and bias."""
    return evaluation.backtest_summary(kernel_forecast_backtest(spark, tables, years))
