"""The feed parser's rules, one made-up line per case."""

import datetime

import pytest

from climaframe.sources import feed
from climaframe.sources import tables as t

T = "temperature-readings/2016-01-02/batch-1.csv"
P = "precipitation-readings/2016-01-02/batch-1.csv"

# All lines below are made up for this test.
CASES = [
    (T, "100;2016-01-01;12:00:00;-4.5;G", None),
    (T, "﻿100;2016-01-01;12:00:00;1.0;G", None),
    (T, "100;2016-01-01;12:00:00;1.0;G\r", None),
    (T, " 100 ; 2016-01-01 ;\t12:00:00 ; +2 ;G ;extra;fields", None),
    (T, "", "empty"),
    (T, "   \t ", "empty"),
    (T, "\r", "empty"),
    (T, "100;2016-01-01;12:00:00", "too_few_fields"),
    (T, "station;date;time;value;quality", "bad_station"),
    (T, '"100";2016-01-01;12:00:00;1.0;G', "bad_station"),
    (T, "100;2016-02-31;12:00:00;1.0;G", "bad_date"),
    (T, "100;20160214;12:00:00;1.0;G", "bad_date"),
    (T, "100;2016-01-01;24:00:00;1.0;G", "bad_time"),
    (T, "100;2016-01-01;12:60:00;1.0;G", "bad_time"),
    (T, "100;2016-01-01;12:00:00;;G", "bad_value"),
    (T, "100;2016-01-01;12:00:00;abc;G", "bad_value"),
    (T, "100;2016-01-01;12:00:00;NaN;G", "bad_value"),
    (T, "100;2016-01-01;12:00:00;n/a;G", "bad_value"),
    (T, "100;2016-01-01;12:00:00;-;G", "bad_value"),
    (T, "100;2016-01-01;12:00:00;1,5;G", "bad_value"),
    (T, "100;2016-01-01;12:00:00;1e3;G", "bad_value"),
    (T, "100;2016-01-01;12:00:00;1.0;", "bad_quality"),
    (T, "100\r;2016-01-01;12:00:00;5.0;G", "bad_station"),
    (T, "100;2016-01-01;12:00:00\r;5.0;G", "bad_time"),
    (T, "100;2016-01-01;12:00:00;5.0\r;G", "bad_value"),
    (T, "100;2016-01-01;12:00:00;" + "9" * 5000 + ";G", "bad_value"),
    (T, "999;2016-01-01;12:00:00;1.0;G", "unknown_station"),
    (P, "100;2016-01-01;06:00:00;-0.1;G", "bad_value"),
    (P, "100;2016-01-01;06:00:00;0.0;G", None),
    ("elsewhere/2016-01-02/x.csv", "100;2016-01-01;12:00:00;1.0;G", "unknown_feed"),
]


@pytest.fixture(scope="module")
def classified(spark):
    when = datetime.datetime(2016, 1, 2, 12, 0)
    lines = spark.createDataFrame([(f, i + 1, line, when) for i, (f, line, _) in enumerate(CASES)],
                                  t.SCHEMAS["reading_lines"])
    stations = spark.createDataFrame([("100", "A", 2.0, 58.0, 15.0, datetime.date(1900, 1, 1), None, 1.0)],
                                     t.SCHEMAS["stations"])
    return {r.line_no: r for r in feed.classify_lines(lines, stations).collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[c[2] or "valid" for c in CASES])
def test_first_failing_rule(classified, i):
    assert classified[i + 1].reason == CASES[i][2]


def test_valid_lines_are_typed(classified):
    row = classified[4]
    assert (row.station, row.date, row.time, row.value, row.quality) == (
        "100", datetime.date(2016, 1, 1), "12:00:00", 2.0, "G")
    assert classified[1].value == -4.5


def test_redelivered_lines_count_once_with_first_delivery(spark):
    first, later = datetime.datetime(2016, 1, 2, 8), datetime.datetime(2016, 1, 3, 8)
    made_up = [(T, 1, "100;2016-01-01;12:00:00;1.0;G", later), (T, 1, "100;2016-01-01;12:00:00;1.0;G", first),
               (T, 1, "100;2016-01-01;12:00:00;1.0;G", first)]
    lines = spark.createDataFrame(made_up, t.SCHEMAS["reading_lines"])
    stations = spark.createDataFrame([("100", "A", 2.0, 58.0, 15.0, datetime.date(1900, 1, 1), None, 1.0)],
                                     t.SCHEMAS["stations"])
    loaded = feed.loaded_readings(feed.classify_lines(lines, stations), "temperature").collect()
    assert len(loaded) == 1 and loaded[0].received_at == first
    summary = feed.file_summary(lines, feed.classify_lines(lines, stations)).collect()[0]
    assert (summary.n_lines, summary.n_loaded, summary.n_rejected, summary.n_deliveries) == (1, 1, 0, 2)
