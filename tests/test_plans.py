"""Plan shape: no Python evaluation, filters and column pruning reach the Parquet scan, reductions happen before
shuffles, and one-pass jobs scan the readings once."""

import contextlib
import io
import re

import pytest

from climaframe.operators import (climate, extremes, forecast as forecasts, kriging, latest, neighbours, quality,
                                  thresholds)
from climaframe.plans import archive, feed, forecast, neighbours as nb, precipitation, temperature
from climaframe.sources import tables as t

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def nodes(text: str) -> list[str]:
    """Operator names in the numbered detail section of a formatted plan, in plan order."""
    return [m.group(1) for m in re.finditer(r"^\(\d+\) (\w+(?: \w+)?)", text, re.MULTILINE)]


JOBS = [temperature.annual_temperature_extremes, temperature.annual_max_all_ties,
        temperature.annual_extremes_every_year, temperature.monthly_warm_station_counts,
        temperature.sql_monthly_warm_reading_counts, temperature.region_monthly_temperature_anomaly,
        temperature.station_warming_trend, temperature.hot_wet_station_screen,
        precipitation.region_annual_precipitation_ranking, archive.station_data_completeness,
        feed.quarantine_feed_lines, forecast.kernel_temperature_forecast, forecast.batch_kernel_forecasts]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_evaluation(spark, tables, job):
    text = plan(job(spark, tables))
    assert not any(node in text for node in PYTHON_NODES)


def test_year_range_reaches_the_scan(spark, tables):
    text = plan(thresholds.monthly_count_above(t.temperature_readings(spark, tables)))
    assert "GreaterThanOrEqual(date,1950-01-01)" in text and "LessThanOrEqual(date,2014-12-31)" in text
    assert "GreaterThan(value,10.0)" in text


def test_only_needed_columns_are_read(spark, tables):
    text = plan(extremes.annual_extremes(t.temperature_readings(spark, tables)))
    assert "ReadSchema: struct<station:string,date:date,value:double>" in text


def test_extremes_reduce_before_the_shuffle(spark, tables):
    ops = nodes(plan(extremes.annual_extremes(t.temperature_readings(spark, tables))))
    assert ops.index("HashAggregate") < ops.index("Exchange")
    assert ops.count("Scan parquet") == 1


def test_tie_ranking_is_limited_before_the_shuffle(spark, tables):
    text = plan(temperature.annual_max_all_ties(spark, tables))
    assert text.count("WindowGroupLimit") >= 2


def test_forecast_is_one_pass_without_pairs(spark, tables):
    text = plan(forecasts.kernel_forecast_sum(t.temperature_readings(spark, tables), t.stations(spark, tables)))
    assert nodes(text).count("Scan parquet") == 2  # readings once, registry once
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_region_list_is_broadcast_after_measuring(spark, tables):
    text = plan(climate.monthly_anomaly(t.temperature_readings(spark, tables), t.region_stations(spark, tables)))
    assert "BroadcastHashJoin" in text and "LeftSemi" in text


def test_year_partitioned_archive_reads_only_its_years(spark, tables, scratch):
    import os

    path = os.path.join(scratch, "by_year")
    archive.archive_readings_by_year(spark, tables, output=path)
    stored = t.year_partitioned_readings(spark, path)
    counts = thresholds.monthly_count_above(stored)
    text = plan(counts)
    assert "PartitionFilters: [isnotnull(year" in text and "(year#" in text
    expected = thresholds.monthly_count_above(t.temperature_readings(spark, tables))
    assert sorted(counts.collect()) == sorted(expected.collect())


@pytest.mark.parametrize("job", [nb.neighbour_temperature_check, nb.station_gap_fill_holdout, nb.station_temperature_breaks])
def test_pairs_of_neighbours_never_become_rows_for_each_day(spark, tables, job):
    plan = job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "neighbour#" not in plan


def test_variograms_add_up_pairs_without_listing_them(spark, tables):
    monthly = climate.station_monthly_temperature(t.temperature_readings(spark, tables))
    fits = kriging.variograms(monthly, t.stations(spark, tables))
    assert "neighbour#" not in fits._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [forecast.kernel_forecast_backtest, forecast.kernel_bandwidth_search, forecast.kernel_forecast_backtest_summary])
def test_only_observed_hours_are_forecast_in_back_tests(spark, tables, job):
    # A table of all target hours of all station-days would have to be joined back by target.
    assert "target_id#" not in job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()


def test_corrected_trends_reduce_the_readings_once(spark, tables, monkeypatch):
    seen, saved = [], nb.saved_table
    monkeypatch.setattr(nb, "saved_table", lambda df, path: seen.append(df) or saved(df, path))
    nb.publish_corrected_warming_trends(spark, tables)
    assert ["temperature_readings" in "".join(df.inputFiles()) for df in seen] == [True, False]


def test_compaction_holds_no_groups_of_a_whole_file(spark, tables):
    ops = nodes(plan(quality.compact_archive(t.temperature_readings(spark, tables))))
    assert ops.index("Exchange") < ops.index("HashAggregate")


def test_latest_readings_sort_days_and_not_whole_files_or_stations(spark, tables):
    text = plan(latest.latest_readings(t.forecast_requests(spark, tables), t.temperature_readings(spark, tables), t.stations(spark, tables)))
    assert re.search(r"hashpartitioning\(station#\d+, date#\d+, \d+\), REPARTITION_BY_NUM", text)


def test_only_days_with_new_readings_are_looked_up_in_the_archive(spark, tables):
    archived = t.temperature_readings(spark, tables)
    text = plan(quality.rows_to_add(archived, archived.where("date = DATE '2010-01-01'")))
    assert "BroadcastHashJoin LeftSemi" in text.replace("BroadcastHashJoin  ", "BroadcastHashJoin ") and "new_date" in text


def test_verdicts_need_one_shuffle_of_the_archive(spark, tables):
    text = plan(neighbours.with_verdict(t.temperature_readings(spark, tables), t.stations(spark, tables)))
    assert text.count("hashpartitioning(date#") == 1 and "SortMergeJoin" not in text and "Window" not in text


@pytest.mark.parametrize("job", [forecast.kernel_forecast_backtest_summary, forecast.kernel_bandwidth_search])
def test_back_tests_shuffle_the_readings_once(spark, tables, job):
    # By station and day there are nearly as many rows as readings, so groups of them would be shuffled like the readings.
    text = job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[station#\d+, (target_)?date#", text)


@pytest.mark.parametrize("job", [forecast.kernel_forecast_backtest, forecast.kernel_bandwidth_search])
def test_back_tests_shuffle_packed_readings(spark, tables, job):
    # A row for each reading takes several times the disk of arrays, and joined calendars fill the memory of Spark's driver.
    text = job(spark, tables)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[block#\d+\], \d+\n[^\n]*Union[^\n]*\n(?:[^\n]*Project[^\n]*\n)?[^\n]*MapInPandas _packed", text)
    assert "target_date" not in "".join(re.findall(r"Join [^\n]*", text))
