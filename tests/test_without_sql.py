"""Jobs whose result has no single SQL statement: checked against brute force, exact round trips or held-out
accuracy."""

import datetime
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F
from climaframe.operators import forecast
from climaframe.plans import archive, feed as feed_plans, forecast as forecast_plans, temperature
from climaframe.sources import tables as t
from climaframe.sources import text


def test_approx_percentiles_within_one_percent_of_rank(spark, tables):
    got = {r.year: r for r in temperature.approx_annual_temperature_percentiles(spark, tables).collect()}
    con = duckdb.connect()
    rows = con.execute(f"""SELECT year(date), list(value ORDER BY value) FROM read_parquet('{tables}/temperature_readings.parquet')
                           WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
                           GROUP BY 1""").fetchall()
    assert set(got) == {y for y, _ in rows}
    for year, values in rows:
        n = len(values)
        r = got[year]
        assert r.p01 <= r.p50 <= r.p99
        for q, v in ((0.01, r.p01), (0.5, r.p50), (0.99, r.p99)):
            exact = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (year, v)
            slack = max(1, 0.01 * n)
            assert min(abs(rank - exact) for rank in ranks) <= slack


def test_approx_station_counts_close_and_partition_independent(spark, tables):
    exact = {(r.year, r.month): r.n_stations for r in temperature.monthly_warm_station_counts(spark, tables).collect()}
    approx = temperature.approx_monthly_warm_station_counts(spark, tables)
    got = {(r.year, r.month): r.n_stations_est for r in approx.collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= (1 if n <= 100 else 0.15 * n)
    from climaframe.operators.thresholds import approx_monthly_stations_above
    shuffled = t.temperature_readings(spark, tables).repartition(7, "time")
    again = {(r.year, r.month): r.n_stations_est for r in approx_monthly_stations_above(shuffled).collect()}
    assert again == got


def test_backtest_agrees_with_single_forecasts(spark, tables):
    bt = forecast_plans.kernel_forecast_backtest(spark, tables)
    sample = bt.orderBy(F.xxhash64("station", "date", "target_time")).limit(3).collect()
    coords = {r.station: (r.latitude, r.longitude) for r in t.stations(spark, tables).collect()}
    temps, stations = t.temperature_readings(spark, tables), t.stations(spark, tables)
    for row in sample:
        single = dict(forecast.kernel_forecast(temps, stations, point=coords[row.station], date=row.date).collect())
        assert row.forecast == pytest.approx(single[row.target_time], rel=1e-9)
        observed = (temps.where((F.col("station") == row.station) & (F.col("date") == row.date)
                                & (F.col("time") == row.target_time) & F.col("value").isNotNull())
                    .agg(F.avg("value")).first()[0])
        assert row.observed == pytest.approx(observed)
        assert row.error == pytest.approx(row.forecast - row.observed)


def test_bandwidth_search_matches_backtest_error(spark, tables):
    search = forecast_plans.kernel_bandwidth_search(spark, tables)
    assert search.count() == 27
    ranks = sorted(r.rank for r in search.collect())
    assert ranks == list(range(1, 28))
    default = search.where("distance_km = 100 AND days = 3 AND seconds = 10800").first()
    bt = forecast_plans.kernel_forecast_backtest(spark, tables)
    rmse = bt.agg(F.sqrt(F.avg(F.col("error") ** 2))).first()[0]
    assert default.rmse == pytest.approx(rmse, rel=1e-9)
    assert default.n == bt.count()


def test_sampled_forecast(spark, tables):
    full = dict(forecast_plans.kernel_temperature_forecast(spark, tables).collect())
    everything = forecast_plans.sampled_kernel_forecast(spark, tables, fraction=1.0).collect()
    for r in everything:
        assert r.forecast == pytest.approx(full[r.target_time], rel=1e-9)
    part = forecast_plans.sampled_kernel_forecast(spark, tables, fraction=0.2).collect()
    n_all = everything[0].n_readings
    assert len(part) == 11 and 0.1 * n_all < part[0].n_readings < 0.3 * n_all
    assert all(abs(r.forecast - full[r.target_time]) < 5 for r in part)


def test_nearest_stations_match_brute_force(spark, tables):
    stations = t.stations(spark, tables)
    # Made-up request points on a lattice over the region and beyond it.
    points = [(i * 1000 + j, 50.0 + 1.5 * i, 5.0 + 1.5 * j) for i in range(16) for j in range(16)]
    requests = spark.createDataFrame([(rid, la, lo, datetime.date(2000, 1, 1), None) for rid, la, lo in points],
                                     t.SCHEMAS["forecast_requests"])
    got = sorted((r.request_id, r.rank, r.station) for r in forecast.nearest_stations(requests, stations).collect())
    coords = {r.station: (r.latitude, r.longitude) for r in stations.collect()}

    def km(a, b):
        p1, l1, p2, l2 = map(math.radians, (a[0], a[1], b[0], b[1]))
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin((l2 - l1) / 2) ** 2
        return 2 * 6367 * math.asin(math.sqrt(h))
    expected = []
    for rid, la, lo in points:
        ranked = sorted(coords, key=lambda s: (km(coords[s], (la, lo)), s))[:5]
        expected += [(rid, i + 1, s) for i, s in enumerate(ranked)]
    assert got == sorted(expected)


def test_text_readers_round_trip(spark, tables, scratch):
    temps = t.temperature_readings(spark, tables).where(F.col("value").isNotNull()).select(
        "station", "date", "time", "value", "quality")
    path = os.path.join(scratch, "temps")
    temps.select(F.concat_ws(";", "station", F.col("date").cast("string"), "time", F.col("value").cast("string"),
                             "quality")).write.text(path)
    back = text.read_temperatures(spark, path)
    assert sorted(back.collect()) == sorted(temps.collect())


@pytest.mark.parametrize("line", ["1;2000-01-01;12:00:00;;G", "1;2000-01-01;12:00:00;abc;G",
                                  "1;2000-01-01;12:00:00;NaN;G", "station;date;time;value;quality"])
def test_text_reader_refuses_unreadable_lines(spark, scratch, line):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w") as f:
        f.write(line + "\n")  # a made-up malformed line
    with pytest.raises(Exception, match="unreadable"):
        text.read_temperatures(spark, path).collect()


def test_text_reader_ignores_extra_fields_and_quotes(spark, scratch):
    path = os.path.join(scratch, "ok.csv")
    with open(path, "w") as f:
        f.write('1;2000-01-01;12:00:00;1.5;G;extra;more\n2;2000-01-02;06:00:00;-3;"Y\n')  # made-up lines
    got = sorted(text.read_temperatures(spark, path).collect())
    assert [(r.station, r.value, r.quality) for r in got] == [("1", 1.5, "G"), ("2", -3.0, '"Y')]
    with open(os.path.join(scratch, "st.csv"), "w") as f:
        f.write('7;Name "quoted";x;58.5;15.0\n')  # made-up registry line
    assert text.read_stations(spark, os.path.join(scratch, "st.csv")).collect()[0].latitude == 58.5


def test_feed_load_rerun_adds_nothing(spark, tables, scratch):
    out = os.path.join(scratch, "feed")
    loaded = feed_plans.load_temperature_feed(spark, tables, output=out)
    feed_plans.load_temperature_feed(spark, tables, output=out)
    stored = spark.read.parquet(os.path.join(out, "readings"))
    assert stored.count() == loaded.count() == stored.select("file", "line_no").distinct().count()
    quarantined = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantined.count() == quarantined.select("file", "line_no").distinct().count() > 0


def test_merge_into_archive_is_idempotent(spark, tables, scratch):
    path = os.path.join(scratch, "archive")
    t.temperature_readings(spark, tables).write.parquet(path)
    before = spark.read.parquet(path).count()
    first = feed_plans.merge_feed_into_temperature_archive(spark, tables, archive=path).count()
    second = feed_plans.merge_feed_into_temperature_archive(spark, tables, archive=path).count()
    assert first > before and second == first
    assert first == feed_plans.merge_feed_into_temperature_archive(spark, tables).count()


def test_compaction_is_stable_and_partitioned_archive_prunes(spark, tables, scratch):
    out = os.path.join(scratch, "compact")
    compacted = archive.compact_temperature_archive(spark, tables, output=out)
    from climaframe.operators.quality import compact_archive
    again = compact_archive(spark.read.parquet(out))
    assert sorted(again.collect()) == sorted(compacted.collect())
    by_year = os.path.join(scratch, "by_year")
    archive.archive_readings_by_year(spark, tables, output=by_year)
    stored = spark.read.parquet(by_year)
    assert stored.count() == t.temperature_readings(spark, tables).count()
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        stored.where("year BETWEEN 1950 AND 1960").explain("formatted")
    assert "PartitionFilters" in buf.getvalue() and "year" in buf.getvalue()


def test_backtest_summary_aggregates_the_backtest(spark, tables):
    rows = forecast_plans.kernel_forecast_backtest(spark, tables).collect()
    summary = {r.station: r for r in forecast_plans.kernel_forecast_backtest_summary(spark, tables).collect()}
    by_station = {}
    for r in rows:
        by_station.setdefault(r.station, []).append(r.error)
    assert set(summary) == set(by_station)
    for station, errors in by_station.items():
        s = summary[station]
        assert s.n == len(errors)
        assert s.mae == pytest.approx(sum(abs(e) for e in errors) / len(errors))
        assert s.rmse == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)))
        assert s.bias == pytest.approx(sum(errors) / len(errors))


def test_registry_and_region_text_round_trip(spark, tables, scratch):
    stations = t.stations(spark, tables).select("station", "name", "height", "latitude", "longitude").distinct()
    path = os.path.join(scratch, "stations")
    # Fields 1 and 2 are filler in the text form; the name may hold quotes, which the reader keeps as text.
    stations.select(F.concat_ws(";", "station", F.regexp_replace("name", ";", ","), F.lit("x"),
                                F.col("latitude").cast("string"), F.col("longitude").cast("string"))).write.text(path)
    back = text.read_stations(spark, path)
    assert sorted(back.collect()) == sorted(stations.select("station", "latitude", "longitude").collect())
    region = t.region_stations(spark, tables)
    rpath = os.path.join(scratch, "region")
    region.select(F.concat_ws(";", "station", "name")).write.text(rpath)
    assert sorted(text.read_region_stations(spark, rpath).collect()) == sorted(region.collect())


def test_sorted_result_folder_reads_back_in_order(spark, tables, scratch):
    from climaframe.sources.sinks import write_result
    out = os.path.join(scratch, "counts")
    counts = temperature.monthly_warm_reading_counts(spark, tables, output=out)
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    lines = []
    for name in parts:
        with open(os.path.join(out, name)) as f:
            lines += [line.rstrip("\n").split(";") for line in f if not line.startswith("year")]
    got = [(int(y), int(m), int(n)) for y, m, n in lines]
    assert got == sorted(got, key=lambda r: (-r[2], r[0], r[1]))
    assert sorted(got) == sorted(tuple(r) for r in counts.collect())
    with pytest.raises(Exception):
        write_result(counts, out)  # an existing result folder is never overwritten by default


def test_conflicting_registry_positions_fail(spark):
    made_up = spark.createDataFrame(
        [("7", "A", 2.0, 58.0, 15.0, datetime.date(1900, 1, 1), None, 1.0),
         ("7", "A", 2.0, 58.5, 15.0, datetime.date(1900, 1, 1), None, 1.0)], t.SCHEMAS["stations"])
    from climaframe.operators.selection import station_coordinates
    with pytest.raises(Exception, match="conflicting"):
        station_coordinates(made_up).collect()


def test_unregistered_station_fails_multi_target_forecasts(spark, tables):
    temps = t.temperature_readings(spark, tables)
    made_up = temps.unionByName(spark.createDataFrame(
        [("123456789", datetime.date(2000, 1, 1), "12:00:00", 1.0, "G", None)], t.READING_SCHEMA))
    requests = t.forecast_requests(spark, tables)
    with pytest.raises(Exception, match="unregistered"):
        forecast.request_forecasts(made_up, t.stations(spark, tables), requests).collect()


def test_ordered_and_top_monthly_counts(spark, tables):
    ordered = [tuple(r) for r in temperature.ordered_monthly_warm_counts(spark, tables).collect()]
    assert ordered == sorted(ordered, key=lambda r: (-r[2], r[0], r[1]))
    top = [tuple(r) for r in temperature.top_monthly_warm_rows(spark, tables).collect()]
    assert top == ordered[:20]


def test_saved_counts_follow_the_data(spark, tables, scratch):
    """A second run over more readings returns the new counts, not those an earlier run saved."""
    own = os.path.join(scratch, "tables")
    readings = t.temperature_readings(spark, tables)
    readings.limit(500).write.parquet(f"{own}/temperature_readings.parquet")
    before = temperature.saved_monthly_warm_counts(spark, own).agg({"n_readings": "sum"}).first()[0]
    readings.write.mode("append").parquet(f"{own}/temperature_readings.parquet")
    after = temperature.saved_monthly_warm_counts(spark, own).agg({"n_readings": "sum"}).first()[0]
    whole = temperature.saved_monthly_warm_counts(spark, tables).agg({"n_readings": "sum"}).first()[0]
    assert after == before + whole > before


def test_annual_extremes_are_written_in_order(spark, tables, scratch):
    result = temperature.annual_temperature_extremes(spark, tables, output=os.path.join(scratch, "extremes"))
    for end in ("max", "min"):
        rows = spark.read.option("sep", ";").option("header", "true").csv(os.path.join(scratch, "extremes", end)).collect()
        assert sorted((int(r.year), r.station, float(r.value)) for r in rows) == \
            sorted((r.year, r[f"{end}_station"], r[f"{end}_value"]) for r in result.collect())


def test_text_archive_becomes_tables(spark, scratch):
    files = {  # made-up archive lines: odd blanks and quotation marks, missing values and flags, a repeated line
        "temperature_readings": ["7;2000-01-01;12:00:00;1.5;G", "7;2000-01-01;12:00:00;1.5;G", "8;2001-07-02;06:00:00;;", ' "9;2001-07-02;06:00:00;-3;Y'],
        "precipitation_readings": ["7;2000-01-01;06:00:00;0.0;G"],
        "stations": ['7;A "quoted" name ;2.0;58.5;15.0;1990-01-01;;10.0'],
        "region_stations": ["7;NAME "],
    }
    for name, lines in files.items():
        os.makedirs(os.path.join(scratch, name))
        with open(os.path.join(scratch, name, "part.txt"), "w") as f:
            f.write("\n".join(lines) + "\n")
    out = os.path.join(scratch, "out")
    got = archive.load_text_archive(spark, scratch, out)
    day, other = datetime.date(2000, 1, 1), datetime.date(2001, 7, 2)
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("temperature", "7", day, "12:00:00", 1.5, "G"), ("temperature", "7", day, "12:00:00", 1.5, "G"),
        ("temperature", "8", other, "06:00:00", None, None), ("temperature", ' "9', other, "06:00:00", -3.0, "Y"),
        ("precipitation", "7", day, "06:00:00", 0.0, "G")], key=str)
    assert [tuple(r) for r in spark.read.parquet(f"{out}/stations.parquet").collect()] == [("7", 58.5, 15.0)]
    assert [tuple(r) for r in spark.read.parquet(f"{out}/region_stations.parquet").collect()] == [("7", "NAME ")]
    with open(os.path.join(scratch, "temperature_readings", "part.txt"), "a") as f:
        f.write("7;2000-02-31;12:00:00;1.5;G\n")
    with pytest.raises(Exception, match="unreadable"):
        archive.load_text_archive(spark, scratch)


def test_region_report_rerun_adds_nothing(spark, tables, scratch):
    for name in ("temperature_readings", "precipitation_readings"):
        t.read_table(spark, tables, name).write.parquet(t.table_path(scratch, name))
    runs = [feed_plans.refresh_region_climate_report(spark, tables, scratch, os.path.join(scratch, run)) for run in ("first", "second")]
    first, second = ([r.asDict() for r in run.collect()] for run in runs)
    assert sum(r["n_added"] for r in first) > 0 and sum(r["n_added"] for r in second) == 0
    order = [(r["year"], r["month"]) for r in spark.read.options(sep=";", header=True, inferSchema=True)
             .csv(os.path.join(scratch, "first", "report")).collect()]
    assert order == sorted(order, reverse=True) and len(order) == len(first)
    for a, b in zip(*(sorted(rows, key=lambda r: (r["year"], r["month"])) for rows in (first, second))):
        for column in ("avg_temp", "difference", "avg_precip"):
            assert a[column] == pytest.approx(b[column])


def test_nearest_stations_across_the_date_line(spark):
    # Made-up stations near 180 degrees, and one far from it.
    stations = spark.createDataFrame(
        [(s, s, 2.0, 60.0, lon, datetime.date(1900, 1, 1), None, 10.0) for s, lon in [("a", 179.9), ("b", -179.7), ("c", 170.0), ("d", 0.0)]],
        t.SCHEMAS["stations"])
    requests = spark.createDataFrame([(1, 60.0, 179.95, datetime.date(2000, 1, 1), None), (2, 60.0, -179.95, datetime.date(2000, 1, 1), None)],
                                     t.SCHEMAS["forecast_requests"])
    got = sorted((r.request_id, r.rank, r.station) for r in forecast.nearest_stations(requests, stations, 3).collect())
    assert got == [(1, 1, "a"), (1, 2, "b"), (1, 3, "c"), (2, 1, "a"), (2, 2, "b"), (2, 3, "c")]
