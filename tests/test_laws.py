"""Relations that must hold between results, and independence from how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from climaframe.operators import climate, extremes, forecast, thresholds
from climaframe.sources import tables as t


def rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def data(spark, tables):
    return t.temperature_readings(spark, tables), t.region_stations(spark, tables), t.stations(spark, tables)


def test_station_counts_never_exceed_reading_counts(data):
    temps = data[0]
    readings = {(r.year, r.month): r.n_readings for r in thresholds.monthly_count_above(temps).collect()}
    stations = {(r.year, r.month): r.n_stations for r in thresholds.monthly_stations_above(temps).collect()}
    assert set(readings) == set(stations)
    assert all(stations[k] <= readings[k] for k in readings)


def test_arg_extremes_are_among_the_ties(data):
    temps = data[0]
    assert set(rows(extremes.annual_max(temps))) <= set(rows(extremes.annual_max_ties(temps)))
    assert set(rows(extremes.annual_min(temps))) <= set(rows(extremes.annual_min_ties(temps)))


def test_anomalies_average_to_zero_over_the_baseline(data):
    temps, region = data[0], data[1]
    anomaly = climate.monthly_anomaly(temps, region)
    means = anomaly.where("year <= 1980").groupBy("month").agg(F.avg("difference").alias("m")).collect()
    assert means and all(abs(r.m) < 1e-9 for r in means)


def test_forecast_lies_between_used_values(data):
    temps, _, stations = data
    used = temps.where((F.col("date") < "2013-06-04") & F.col("value").isNotNull())
    lo, hi = used.agg(F.min("value"), F.max("value")).first()
    for r in forecast.kernel_forecast(temps, stations).collect():
        assert lo <= r.forecast <= hi


@pytest.mark.parametrize("job", [extremes.annual_max, extremes.annual_min_ties, extremes.annual_extremes_dense,
                                 thresholds.monthly_stations_above, climate.station_monthly_temperature,
                                 thresholds.approx_monthly_stations_above],
                         ids=lambda j: j.__name__)
def test_results_do_not_depend_on_partitioning(data, job):
    temps = data[0]
    baseline = rows(job(temps))
    assert rows(job(temps.repartition(7))) == baseline
    assert rows(job(temps.repartition(3, "station").sortWithinPartitions(F.col("value").desc()))) == baseline
