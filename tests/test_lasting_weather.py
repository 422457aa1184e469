"""Storms, climate regions, maps, stored summaries, revisions and restarted streams against brute-force versions."""

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from climaframe.operators import kriging, regions
from climaframe.operators.climate import station_monthly_temperature
from climaframe.sources import sinks, tables as t


def km(a, b):
    (la, lo), (lb, lp) = (np.radians(x) for x in (a, b))
    return 2 * 6367 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2))


def made_up_stations(spark, places):
    return spark.createDataFrame([(s, s, 2.0, float(la), float(lo), datetime.date(1900, 1, 1), None, 10.0) for s, la, lo in places], t.SCHEMAS["stations"])


def test_climate_groups_equal_plain_k_means(spark, tables):
    profiles = regions.yearly_profiles(t.temperature_readings(spark, tables))
    rows = sorted(((r.station, np.array(r[1:])) for r in profiles.collect()), key=lambda x: (x[1].mean(), x[0]))
    own, points = np.array([5 * k // len(rows) for k in range(len(rows))]), np.array([x for _, x in rows])
    while True:
        apart = np.array([np.linalg.norm(points - points[own == g].mean(0), axis=1) if (own == g).any() else np.full(len(rows), np.inf) for g in range(5)])
        if (apart.argmin(0) == own).all():
            break
        own = apart.argmin(0)
    got = {r.station: (r.climate_group, r.distance) for r in regions.climate_groups(profiles).collect()}
    assert got == {s: (g + 1, pytest.approx(apart[g, k])) for k, ((s, _), g) in enumerate(zip(rows, own.tolist()))}
    assert regions.climate_groups(profiles.limit(0)).count() == 0


def test_maps_estimate_stations_left_out_better_than_their_neighbours_mean(spark):
    # Made-up temperatures that change smoothly over the country, with some noise of their own at each station.
    rng = np.random.default_rng(5)
    places = [(f"s{k}", rng.uniform(56, 66), rng.uniform(12, 22)) for k in range(150)]
    rows = [(2000 + y, 1, s, 20 - la + 2 * math.sin(lo + y) + rng.normal(0, 0.2)) for s, la, lo in places for y in range(3)]
    monthly = spark.createDataFrame(rows, "year int, month int, station string, avg_temp double")
    held = [x for x in places if int(x[0][1:]) % 5 == 0]
    stations = made_up_stations(spark, [x for x in places if x not in held])
    points = spark.createDataFrame([x[1:] for x in held], "latitude double, longitude double")
    truth = {(s, y): v for y, _, s, v in rows}
    at = {x[1:]: x[0] for x in held}
    got = kriging.krige(points, monthly, stations).collect()
    assert len(got) == 3 * len(held)
    errors, plain = [], []
    for r in got:
        here = (r.latitude, r.longitude)
        nearest = sorted((km(here, x[1:]), x[0]) for x in places if x not in held)[:r.n_stations]
        value = truth[at[here], r.year]
        errors.append((r.avg_temp - value, r.std_error))
        plain.append(np.mean([truth[s, r.year] for _, s in nearest]) - value)
    assert np.mean([e ** 2 for e, _ in errors]) < 0.8 * np.mean(np.square(plain))
    assert 0.8 < np.mean([abs(e) <= 2 * s for e, s in errors])  # the stated uncertainty is honest
    assert kriging.krige(points, monthly.limit(0), stations).count() == 0


def test_results_keep_texts_as_they_are(spark, tmp_path):
    texts = ["", " ", "  a ", "a;b", 'say "x"', '"', "\\", 'end\\', "line\nbreak", "tab\t", "é", "''", "null", None, '"";', "a\\\"b", "\n"]
    df = spark.createDataFrame([(k, x, x) for k, x in enumerate(texts)], "k int, a string, b string")
    got = sinks.saved_result(df, f"{tmp_path}/result", [F.col("k")])
    assert {tuple(r) for r in got.collect()} == {(k, x, x) for k, x in enumerate(texts)}
