"""Golden results on a hand-sized fixture covering ties, range and band edges and a month without a baseline.

All rows are made up for this test; the station ids, dates and values are not real observations.
"""

import datetime
import math

import pytest
from pyspark.sql import functions as F

from climaframe.operators import climate, extremes, forecast, thresholds

TEMPS = """100;1949-12-31;12:00:00;29.0;G
100;1950-01-01;06:00:00;-4.0;G
100;1950-01-01;12:00:00;2.0;G
100;1960-07-01;06:00:00;10.0;G
100;1960-07-01;12:00:00;20.0;G
100;1960-07-01;18:00:00;20.0;Y
100;1960-07-02;12:00:00;17.0;G
99;1960-07-01;12:00:00;20.0;G
99;1980-07-01;12:00:00;22.0;G
99;1981-07-01;12:00:00;25.0;G
200;2013-06-02;00:00:00;8.0;G
300;2013-06-03;12:30:15;16.0;G
200;2013-06-04;12:00:00;30.0;G
99;2014-12-31;06:00:00;-6.0;G
100;2014-12-31;06:00:00;-6.0;G
300;2015-01-01;12:00:00;30.1;G"""

PRECIP = """100;1992-12-31;06:00:00;60.0;G
100;1992-12-31;18:00:00;40.0;G
100;1993-01-01;06:00:00;1.0;G
100;1993-01-02;06:00:00;3.0;G
99;1993-01-01;06:00:00;10.0;Y
200;1993-01-01;06:00:00;200.1;G
99;2016-12-31;06:00:00;200.0;G
100;2017-01-01;06:00:00;5.0;G
300;2017-01-01;06:00:00;150.0;G"""

STATIONS = [("99", 58.4104, 15.563), ("100", 58.5, 15.0), ("200", 59.4104, 15.563), ("300", 58.4104, 16.563)]
REGION = [("99", "Alpha"), ("100", "Beta")]


def _readings(spark, text):
    rows = []
    for line in text.splitlines():
        s, d, t, v, q = line.split(";")
        rows.append((s, datetime.date.fromisoformat(d), t, float(v), q, datetime.datetime(2020, 1, 1)))
    return spark.createDataFrame(rows, "station string, date date, time string, value double, quality string, "
                                       "received_at timestamp")


@pytest.fixture(scope="module")
def fx(spark):
    temps = _readings(spark, TEMPS)
    precip = _readings(spark, PRECIP)
    stations = spark.createDataFrame(
        [(s, f"Station {s}", 2.0, la, lo, datetime.date(1900, 1, 1), None, 100.0) for s, la, lo in STATIONS],
        "station string, name string, height double, latitude double, longitude double, readings_from date, "
        "readings_to date, elevation double")
    region = spark.createDataFrame(REGION, "station string, name string")
    return temps, precip, stations, region


def rows(df):
    return sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_annual_max_and_min_tie_rules(fx):
    temps = fx[0]
    assert rows(extremes.annual_max(temps)) == sorted([(1950, "100", 2.0), (1960, "99", 20.0), (1980, "99", 22.0),
                                                       (1981, "99", 25.0), (2013, "200", 30.0), (2014, "99", -6.0)])
    assert rows(extremes.annual_min(temps)) == sorted([(1950, "100", -4.0), (1960, "100", 10.0), (1980, "99", 22.0),
                                                       (1981, "99", 25.0), (2013, "200", 8.0), (2014, "100", -6.0)])


def test_all_ties_keep_duplicates(fx):
    temps = fx[0]
    expected = sorted(rows(extremes.annual_max(temps)) + [(1960, "100", 20.0), (1960, "100", 20.0),
                                                          (2014, "100", -6.0)])
    assert rows(extremes.annual_max_ties(temps)) == expected
    assert rows(extremes.annual_min_ties(temps)) == sorted(rows(extremes.annual_min(temps)) + [(2014, "99", -6.0)])


def test_dense_extremes_cover_every_year(fx):
    got = rows(extremes.annual_extremes_dense(fx[0]))
    assert len(got) == 65
    assert sum(1 for r in got if r[1] is None) == 59
    assert (1960, 20.0, "100", 10.0, "100") in got


def test_threshold_counts_and_sql_agree(fx):
    temps = fx[0]
    counts = [(1960, 7, 4), (1980, 7, 1), (1981, 7, 1), (2013, 6, 2)]
    assert rows(thresholds.monthly_count_above(temps)) == counts
    assert rows(thresholds.sql_monthly_count_above(temps)) == counts
    stations = [(1960, 7, 2), (1980, 7, 1), (1981, 7, 1), (2013, 6, 2)]
    assert rows(thresholds.monthly_stations_above(temps)) == stations
    assert rows(thresholds.sql_monthly_stations_above(temps)) == stations


def test_station_monthly_means_are_nested(fx):
    assert rows(climate.station_monthly_temperature(fx[0])) == sorted([
        (1960, 7, "100", 16.0), (1960, 7, "99", 20.0), (1980, 7, "99", 22.0), (1981, 7, "99", 25.0),
        (2013, 6, "200", 19.0), (2013, 6, "300", 16.0), (2014, 12, "100", -6.0), (2014, 12, "99", -6.0)])


def test_bands_keep_both_edges(fx):
    temps, precip = fx[0], fx[1]
    assert rows(thresholds.temperature_band_stations(temps)) == [("100", 29.0), ("200", 30.0), ("99", 25.0)]
    assert rows(thresholds.precipitation_band_stations(precip)) == [("100", 100.0), ("300", 150.0), ("99", 200.0)]
    assert rows(thresholds.screen_stations(temps, precip)) == [("100", 29.0, 100.0), ("99", 25.0, 200.0)]


def test_exact_daily_sum_is_in_band(spark):
    made_up = spark.createDataFrame([("1", datetime.date(2000, 1, 1), "06:00:00", v, "G", None)
                                     for v in (33.3, 33.4, 33.3)],
                                    "station string, date date, time string, value double, quality string, "
                                    "received_at timestamp")
    assert rows(thresholds.precipitation_band_stations(made_up)) == [("1", 100.0)]


def test_region_temperature_baseline_and_anomaly(fx):
    temps, region = fx[0], fx[3]
    assert rows(climate.region_monthly_temperature(temps, region)) == sorted([
        (1950, 1, -1.0), (1960, 7, 18.0), (1980, 7, 22.0), (1981, 7, 25.0), (2014, 12, -6.0)])
    assert rows(climate.monthly_baseline(temps, region)) == [(1, -1.0), (7, 20.0)]
    assert rows(climate.monthly_anomaly(temps, region)) == sorted([
        (1950, 1, 0.0), (1960, 7, -2.0), (1980, 7, 2.0), (1981, 7, 5.0)])


def test_station_distances(fx):
    got = dict(forecast.station_distances(fx[2]).collect())
    assert got["99"] == pytest.approx(0.0, abs=1e-9)
    assert got["100"] == pytest.approx(34.211821, abs=1e-6)
    assert got["200"] == pytest.approx(111.125113, abs=1e-6)
    assert got["300"] == pytest.approx(58.210276, abs=1e-6)
    swapped = dict(forecast.station_distances(fx[2], swap_axes=True).collect())
    assert swapped["100"] == pytest.approx(63.296402, abs=1e-6)
    assert swapped["300"] == pytest.approx(111.125113, abs=1e-6)


EXPECTED_FORECASTS = {
    "04:00:00": (14.300610, 8.052048, 14.340799), "06:00:00": (13.831227, 13.033819, 13.793429),
    "08:00:00": (14.796302, 15.981851, 14.910094), "10:00:00": (16.344481, 15.999930, 16.634937),
    "12:00:00": (16.915903, 16.000000, 17.224242), "14:00:00": (16.635496, 16.000000, 16.960613),
    "16:00:00": (16.143230, 16.000000, 16.480122), "18:00:00": (15.996368, 16.000000, 16.335591),
    "20:00:00": (15.848191, 16.000000, 16.176742), "22:00:00": (15.682306, 16.000000, 15.994569),
    "24:00:00": (15.627060, 16.000000, 15.933269),
}


def test_forecast_features_exclude_the_target_day(fx):
    assert forecast.forecast_features(fx[0], fx[2]).count() == 12


@pytest.mark.parametrize("variant", [0, 1, 2])
def test_kernel_forecasts(fx, variant):
    temps, stations = fx[0], fx[2]
    kwargs = [{}, {"combine": "product"}, {"swap_axes": True}][variant]
    got = dict(forecast.kernel_forecast(temps, stations, **kwargs).collect())
    assert len(got) == 11
    for label, values in EXPECTED_FORECASTS.items():
        assert got[label] == pytest.approx(values[variant], abs=1e-6)


def test_additive_forecasts_match_one_pass_forecast(fx, spark):
    temps, stations = fx[0], fx[2]
    targets = spark.createDataFrame([(1, 58.4104, 15.563, datetime.date(2013, 6, 4)),
                                     (2, 58.4104, 15.563, datetime.date(2013, 6, 4)),
                                     (3, 59.0, 16.0, datetime.date(1990, 1, 1)),
                                     (4, 59.0, 16.0, datetime.date(1900, 1, 1))],
                                    "target_id long, latitude double, longitude double, target_date date")
    got = {(r.target_id, r.target_time): r.forecast for r in forecast.additive_forecasts(temps, stations, targets).collect()}
    assert {k[0] for k in got} == {1, 2, 3}
    for label, values in EXPECTED_FORECASTS.items():
        assert got[(1, label)] == pytest.approx(values[0], abs=1e-6)
        assert got[(2, label)] == got[(1, label)]
    one_pass = dict(forecast.kernel_forecast(temps, stations, point=(59.0, 16.0), date="1990-01-01").collect())
    for label, value in one_pass.items():
        assert got[(3, label)] == pytest.approx(value, rel=1e-12)


def test_forecast_edge_cases(fx, spark):
    temps, stations = fx[0], fx[2]
    assert forecast.kernel_forecast(temps, stations, date="1900-01-01").count() == 0
    product = forecast.kernel_forecast(temps, stations, date="2000-01-01", combine="product").collect()
    assert len(product) == 11 and all(r.forecast is None for r in product)
    made_up = temps.unionByName(spark.createDataFrame(
        [("555", datetime.date(2000, 1, 1), "12:00:00", 1.0, "G", None)], temps.schema))
    with pytest.raises(Exception, match="unregistered"):
        forecast.kernel_forecast(made_up, stations).collect()


def test_forecast_lies_between_used_values(fx):
    got = [r.forecast for r in forecast.kernel_forecast(fx[0], fx[2]).collect()]
    assert all(-4.0 <= v <= 29.0 for v in got)
    assert not any(math.isnan(v) for v in got)
