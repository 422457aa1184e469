"""Comparing stations with their neighbours: contradicted readings, fill errors by radius, and breaks in a record.

Neighbours are registered stations within a great-circle radius. All readings of a day, or monthly means of a year, meet in one
task, which finds the neighbours among them; pairs of neighbours never become rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaframe.operators.climate import ANNUAL_MEANS_SQL, daily_temperature, station_monthly_temperature
from climaframe.operators.near import PLACES_PER_BLOCK, by_day, cosine_of, on_sphere, sums_around, whole_days
from climaframe.operators.selection import station_coordinates

#: Differences below this are rounding.
NOISE = 1e-9
#: Stands for a missing date among day numbers.
NO_DAY = -(1 << 31)
FILL_RADII_KM = (25, 50, 100, 200)


def _placed(values: DataFrame, stations: DataFrame) -> DataFrame:
    """``values`` of registered stations with their ``latitude`` and ``longitude``. The registry is small, so it goes to the values."""
    return values.join(F.broadcast(station_coordinates(stations)), "station")


def _medians_around(values: np.ndarray, places: np.ndarray, radius_km: float) -> tuple[np.ndarray, np.ndarray]:
    """For each place, the number of others within the radius and the median of their values (nan without any)."""
    order = np.argsort(values, kind="stable")
    values, places = values[order], places[order]
    counts, medians = np.zeros(len(order), "int64"), np.full(len(order), np.nan)
    for start in range(0, len(order), PLACES_PER_BLOCK):
        near = places[start:start + PLACES_PER_BLOCK] @ places.T >= cosine_of(radius_km)
        rows = np.arange(len(near))
        near[rows, rows + start] = False
        n = near.sum(axis=1)
        # Neighbours are listed place by place, each list in order of value.
        listed, ends, some = np.nonzero(near)[1], np.cumsum(n), n > 0
        lower, upper = (values[listed[(ends - n + middle)[some]]] for middle in ((n - 1) // 2, n // 2))
        counts[order[start + rows]] = n
        medians[order[start + rows[some]]] = (lower + upper) / 2
    return counts, medians


def _expected(rows: pd.DataFrame, radius_km: float) -> tuple[np.ndarray, np.ndarray]:
    """For each reading of some whole days, the number of neighbours that measured at the same moment and the median of their values
    (nan without any); a neighbour's value is the mean of its least and greatest reading then."""
    (time, times), (station, names) = pd.factorize(rows["time"]), pd.factorize(rows["station"])
    value = rows["value"].to_numpy()
    moment = (rows["day"].to_numpy("int64") - rows["day"].iloc[0]) * len(times) + time
    slot = moment * len(names) + station
    order = np.lexsort((value, slot))
    first = np.flatnonzero(np.diff(slot[order], prepend=-1))
    last = np.append(first[1:], len(order)) - 1
    own = (value[order[first]] + value[order[last]]) / 2
    places = on_sphere(*(rows[c].to_numpy()[order[first]] for c in ("latitude", "longitude")))
    n, expected = np.zeros(len(own), "int64"), np.full(len(own), np.nan)
    starts = np.flatnonzero(np.diff(moment[order[first]], prepend=-1))
    ends = np.append(starts[1:], len(own))
    for start, end in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        n[start:end], expected[start:end] = _medians_around(own[start:end], places[start:end], radius_km)
    of = np.empty(len(order), "int64")
    of[order] = np.repeat(np.arange(len(first)), last - first + 1)
    return n[of], expected[of]


def _contradicted(n: np.ndarray, difference: np.ndarray, degrees: float) -> np.ndarray:
    # As in Spark, a difference that is no number is greater than any number.
    return (n > 0) & ~(np.abs(difference) <= degrees + NOISE)


def contradicted_readings(temps: DataFrame, stations: DataFrame, radius_km: float = 100.0, degrees: float = 10.0) -> DataFrame:
    """Readings more than ``degrees`` away from ``expected``, the median of what neighbours measured at the same date and
    time; a neighbour's value is the mean of its least and greatest reading then."""

    def contradictions(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_days(frames):
            n, expected = _expected(rows, radius_km)
            difference = rows["value"].to_numpy() - expected
            far = _contradicted(n, difference, degrees)
            yield rows.loc[far, ["station", "day", "time", "value", "quality"]].assign(
                n_neighbours=n[far], expected=expected[far], difference=difference[far])

    readings = by_day(temps.where("value IS NOT NULL AND date IS NOT NULL AND time IS NOT NULL").select("station", "date", "time", "value", "quality"))
    found = _placed(readings, stations).withColumn("day", F.unix_date("date")).drop("date").sortWithinPartitions("day").mapInPandas(
        contradictions, "station string, day int, time string, value double, quality string, n_neighbours long, expected double, difference double")
    return found.select("station", F.date_from_unix_date("day").alias("date"), "time", "value", "quality", "n_neighbours", "expected", "difference")


def with_verdict(readings: DataFrame, stations: DataFrame, radius_km: float = 100.0, degrees: float = 10.0) -> DataFrame:
    """Readings with a ``verdict``: 'no value', 'unknown station', 'contradicted' (as in ``contradicted_readings``), or else 'published'
    for one reading of each station, date and time and 'superseded' for the others.

    Published is the reading received last; ties go to the greatest value, then to the least quality flag, a missing one last. The
    task that compares a day's readings also ranks them, so the archive is shuffled once.
    """

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_days(frames):
            rows["verdict"] = np.where(rows["missing"], "no value", np.where(rows["latitude"].isna(), "unknown station", "superseded"))
            sound = np.flatnonzero(rows["verdict"] == "superseded")
            timed = sound[(rows["time"].notna() & (rows["day"] > NO_DAY)).to_numpy()[sound]]
            if len(timed):
                n, expected = _expected(rows.iloc[timed], radius_km)
                against = _contradicted(n, rows["value"].to_numpy()[timed] - expected, degrees)
                rows.loc[timed[against], "verdict"] = "contradicted"
                sound = np.setdiff1d(sound, timed[against])
            left = rows.iloc[sound]
            slot = left.groupby(["day", "time", "station"], dropna=False, sort=False).ngroup().to_numpy()
            flag, flags = pd.factorize(left["quality"], sort=True)
            value = left["value"].to_numpy()
            order = np.lexsort((np.where(flag < 0, len(flags), flag), np.where(np.isnan(value), -np.inf, -value), ~left["received"].to_numpy(), slot))
            rows.loc[sound[order[np.flatnonzero(np.diff(slot[order], prepend=-1))]], "verdict"] = "published"
            yield rows[["station", "day", "time", "value", "quality", "received", "verdict"]]

    known = F.broadcast(station_coordinates(stations))
    never = F.lit(-(1 << 63)).cast("long")
    found = (by_day(readings.select("station", "date", "time", "value", "quality", "received_at")).join(known, "station", "left")
             .select("station", F.coalesce(F.unix_date("date"), F.lit(NO_DAY)).alias("day"), "time", "value", "quality",
                     F.coalesce(F.unix_micros("received_at"), never).alias("received"), "latitude", "longitude", F.col("value").isNull().alias("missing"))
             .sortWithinPartitions("day")
             .mapInPandas(judge, "station string, day int, time string, value double, quality string, received long, verdict string"))
    # On its way back from pandas, a value that is no number has become a missing one.
    value = F.when(F.col("value").isNull() & (F.col("verdict") != "no value"), float("nan")).otherwise(F.col("value"))
    return found.select("station", F.date_from_unix_date(F.nullif("day", F.lit(NO_DAY))).alias("date"), "time", value.alias("value"), "quality",
                        F.timestamp_micros(F.nullif("received", never)).alias("received_at"), "verdict")


def fill_errors(temps: DataFrame, stations: DataFrame, radii_km: tuple[int, ...] = FILL_RADII_KM) -> DataFrame:
    """For each radius, how well the mean of the neighbours' daily temperatures estimates a station's own.

    Every station-day is hidden by itself. ``common_mean_abs_error`` covers the station-days that the narrowest radius can fill, so
    that radii are compared on equal days.
    """
    narrowest = radii_km.index(min(radii_km))

    def errors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_days(frames):
            own, places = rows["own"].to_numpy(), on_sphere(rows["latitude"].to_numpy(), rows["longitude"].to_numpy())
            values = np.column_stack((np.ones(len(own)), own))
            days = np.split(np.arange(len(own)), np.flatnonzero(np.diff(rows["day"])) + 1)
            around = np.concatenate([sums_around(places[day], values[day], radii_km) for day in days], axis=1)
            filled = around[:, :, 0] > 0
            error = np.abs(np.divide(around[:, :, 1], around[:, :, 0], out=np.zeros(filled.shape), where=filled) - own)
            error[~filled] = 0
            yield pd.DataFrame({"radius_km": radii_km, "hidden": len(own), "filled": filled.sum(axis=1), "off": error.sum(axis=1),
                                "squares": (error * error).sum(axis=1), "common": filled[narrowest].sum(),
                                "common_off": error[:, filled[narrowest]].sum(axis=1)})

    # Dealt out by day, readings are reduced to station-days and compared without another shuffle.
    daily = daily_temperature(by_day(temps.where("value IS NOT NULL").select("station", "date", "value")), None)
    days = (_placed(daily.select("station", F.unix_date("date").alias("day"), F.col("avg_temp").alias("own")), stations).sortWithinPartitions("day")
            .mapInPandas(errors, "radius_km int, hidden long, filled long, off double, squares double, common long, common_off double"))
    totals = days.groupBy("radius_km").agg(*(F.sum(c).alias(c) for c in days.columns[1:]))
    mean = lambda total, n: F.when(F.col(n) > 0, F.col(total) / F.col(n))
    every = temps.sparkSession.createDataFrame([(r,) for r in radii_km], "radius_km int")
    return F.broadcast(every).join(totals, "radius_km", "left").select(
        "radius_km", F.coalesce("hidden", F.lit(0)).alias("n_hidden"), F.coalesce("filled", F.lit(0)).alias("n_filled"),
        mean("off", "filled").alias("mean_abs_error"), F.sqrt(mean("squares", "filled")).alias("root_mean_square_error"),
        mean("common_off", "common").alias("common_mean_abs_error"))


def temperature_breaks(temps: DataFrame, stations: DataFrame, radius_km: float = 100.0, years: tuple[int, int] = (1950, 2014),
                       least_years: int = 10) -> DataFrame:
    """The year in which each station's temperatures shifted most against its neighbours (standard normal homogeneity test)."""
    return breaks_from_monthly(station_monthly_temperature(temps, years), stations, radius_km, least_years)


def breaks_from_monthly(monthly: DataFrame, stations: DataFrame, radius_km: float = 100.0, least_years: int = 10) -> DataFrame:
    """``temperature_breaks`` from the result of ``station_monthly_temperature``.

    Works on yearly offsets from the neighbours' mean, at most one row per station and year.
    """

    def offsets(year: pd.DataFrame) -> pd.DataFrame:
        (station, names), month = pd.factorize(year["station"]), year["month"].to_numpy() - 1
        first = np.unique(station, return_index=True)[1]
        own, known = np.zeros((2, len(names), 12))
        own[station, month], known[station, month] = year["own"], 1
        around = sums_around(on_sphere(*(year[c].to_numpy()[first] for c in ("latitude", "longitude"))), np.hstack((known, own)), (radius_km,))[0]
        n, total = around[:, :12], around[:, 12:]
        counts = (known > 0) & (n > 0)
        offset = np.where(counts, own - total / np.maximum(n, 1), 0).sum(axis=1)
        some = counts.any(axis=1)
        return pd.DataFrame({"station": names[some], "year": year["year"].iloc[0], "offset": offset[some] / counts[some].sum(axis=1)})

    yearly = _placed(monthly.withColumnRenamed("avg_temp", "own"), stations).groupBy("year").applyInPandas(offsets, "station string, year int, offset double")
    whole = Window.partitionBy("station")
    until, after = (whole.orderBy("year").rowsBetween(*rows) for rows in
                    ((Window.unboundedPreceding, Window.currentRow), (1, Window.unboundedFollowing)))
    spread = F.stddev_samp("offset").over(whole)
    splits = yearly.select(
        "station", F.count("*").over(whole).alias("n_years"), F.count("*").over(until).alias("k"),
        F.avg("offset").over(whole).alias("mean"), spread.alias("spread"), F.avg("offset").over(until).alias("before"),
        F.avg("offset").over(after).alias("after"), F.min("year").over(after).alias("break_year"),
        (F.max("offset").over(whole) - F.min("offset").over(whole)).alias("range"))
    splits = splits.where((F.col("n_years") >= least_years) & (F.col("range") > NOISE) & F.col("break_year").isNotNull())
    score = lambda part: F.pow((F.col(part) - F.col("mean")) / F.col("spread"), F.lit(2.0))
    splits = splits.withColumn("statistic", F.col("k") * score("before") + (F.col("n_years") - F.col("k")) * score("after"))
    best = splits.groupBy("station", "n_years").agg(F.max(F.struct(
        F.round("statistic", 9).alias("rounded"), (-F.col("break_year")).alias("earliest"), "statistic",
        (F.col("after") - F.col("before")).alias("shift"))).alias("b"))
    return best.select("station", "n_years", (-F.col("b.earliest")).alias("break_year"), "b.statistic", "b.shift")


def corrected_annual_means(annual: DataFrame, breaks: DataFrame, least_statistic: float = 9.0) -> DataFrame:
    """station, year, annual, corrected, break_year, shift: annual means before and after moving the years before a clear break to
    the level of the later ones. A station without such a break keeps its means."""
    clear = breaks.where(F.col("statistic") >= least_statistic).select("station", "break_year", "shift")
    moved = F.when(F.col("year") < F.col("break_year"), F.col("annual") + F.col("shift")).otherwise(F.col("annual"))
    return annual.join(clear, "station", "left").select("station", "year", "annual", moved.alias("corrected"), "break_year", "shift")


def corrected_trends(series: DataFrame) -> DataFrame:
    """station, break_year, shift, slope_per_decade, corrected_slope_per_decade of stations with two years or more."""
    slope = lambda c: F.regr_slope(c, "year") * 10
    return (series.groupBy("station", "break_year", "shift").agg(
        slope("annual").alias("slope_per_decade"), slope("corrected").alias("corrected_slope_per_decade"), F.count("*").alias("n"))
        .where("n >= 2").drop("n"))


def _pairs_sql(radius_km: int) -> str:
    return f"""s AS (SELECT DISTINCT station, latitude, longitude FROM stations),
p AS (SELECT * FROM (SELECT a.station, b.station AS neighbour, 2 * 6367 * asin(sqrt(
        pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2) + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2))) AS km
      FROM s a JOIN s b ON a.station <> b.station) WHERE km <= {radius_km})"""


# DuckDB statements of what each operator returns over the raw tables (used as test oracles).
CONTRADICTED_READINGS_SQL = f"""
WITH {_pairs_sql(100)},
m AS (SELECT station, date, time, (min(value) + max(value)) / 2 AS v FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3),
e AS (SELECT p.station, date, time, count(*) AS n_neighbours, median(v) AS expected
      FROM m JOIN p ON m.station = p.neighbour GROUP BY 1, 2, 3)
SELECT t.station, t.date, t.time, t.value, t.quality, n_neighbours, expected, t.value - expected AS difference
FROM temperature_readings t JOIN e ON t.station = e.station AND t.date = e.date AND t.time = e.time
WHERE abs(t.value - expected) > 10 + 1e-9
"""

FILL_ERRORS_SQL = f"""
WITH {_pairs_sql(200)},
d AS (SELECT station, date, (min(value) + max(value)) / 2 AS v FROM temperature_readings
      WHERE value IS NOT NULL AND station IN (SELECT station FROM s) GROUP BY 1, 2),
r AS (SELECT unnest([25, 50, 100, 200])::INTEGER AS radius_km),
e AS (SELECT radius_km, p.station, date, avg(v) AS estimate FROM d JOIN p ON d.station = p.neighbour JOIN r ON km <= radius_km
      GROUP BY 1, 2, 3),
x AS (SELECT r.radius_km, e.estimate - d.v AS error, c.estimate IS NOT NULL AS common
      FROM r CROSS JOIN d LEFT JOIN e ON e.radius_km = r.radius_km AND e.station = d.station AND e.date = d.date
      LEFT JOIN e c ON c.radius_km = 25 AND c.station = d.station AND c.date = d.date)
SELECT radius_km, count(*) AS n_hidden, count(error) AS n_filled, avg(abs(error)) AS mean_abs_error,
       sqrt(avg(error * error)) AS root_mean_square_error, avg(abs(error)) FILTER (common) AS common_mean_abs_error
FROM x GROUP BY 1
"""

TEMPERATURE_BREAKS_SQL = f"""
WITH {_pairs_sql(100)},
m AS (SELECT station, year(date)::INTEGER AS year, month(date) AS month, avg(v) AS v
      FROM (SELECT station, date, (min(value) + max(value)) / 2 AS v FROM temperature_readings WHERE value IS NOT NULL
            AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' GROUP BY 1, 2) GROUP BY 1, 2, 3),
n AS (SELECT p.station, year, month, avg(v) AS v FROM m JOIN p ON m.station = p.neighbour GROUP BY 1, 2, 3),
y AS (SELECT m.station, m.year, avg(m.v - n.v) AS o FROM m JOIN n ON m.station = n.station AND m.year = n.year AND m.month = n.month
      GROUP BY 1, 2),
a AS (SELECT station, count(*) AS n_years, avg(o) AS mean, stddev_samp(o) AS sd FROM y GROUP BY 1
      HAVING count(*) >= 10 AND max(o) - min(o) > 1e-9),
k AS (SELECT a.station, a.n_years, c.year AS break_year, avg(y.o) FILTER (y.year >= c.year) - avg(y.o) FILTER (y.year < c.year) AS shift,
             count(*) FILTER (y.year < c.year) * pow(avg((y.o - mean) / sd) FILTER (y.year < c.year), 2)
             + count(*) FILTER (y.year >= c.year) * pow(avg((y.o - mean) / sd) FILTER (y.year >= c.year), 2) AS statistic
      FROM a JOIN y ON a.station = y.station JOIN y c ON a.station = c.station GROUP BY 1, 2, 3)
SELECT station, n_years, first(break_year ORDER BY round(statistic, 9) DESC, break_year) AS break_year,
       first(statistic ORDER BY round(statistic, 9) DESC, break_year) AS statistic,
       first(shift ORDER BY round(statistic, 9) DESC, break_year) AS shift
FROM k WHERE statistic IS NOT NULL GROUP BY 1, 2
"""

CORRECTED_TRENDS_SQL = f"""
WITH a AS ({ANNUAL_MEANS_SQL}),
b AS (SELECT station, break_year, shift FROM ({TEMPERATURE_BREAKS_SQL}) WHERE statistic >= 9)
SELECT a.station, any_value(b.break_year)::INTEGER AS break_year, any_value(b.shift) AS shift, regr_slope(annual, year) * 10 AS slope_per_decade,
       regr_slope(annual + CASE WHEN year < b.break_year THEN b.shift ELSE 0 END, year) * 10 AS corrected_slope_per_decade
FROM a LEFT JOIN b ON a.station = b.station GROUP BY 1 HAVING count(*) >= 2
"""
