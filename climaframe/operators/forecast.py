"""Kernel temperature forecasts (Nadaraya-Watson regression over all earlier readings).

For a point p, a day D and a target time T, every reading i dated before D gets a weight built from three
Gaussian kernels k(x, h) = exp(-(x/h)^2): of its station's great-circle distance to p, of its day offset
(date_i - D, never wrapped) and of the time offset (T - seconds_i, never wrapped). The forecast is
sum(w_i * v_i) / sum(w_i).

Single forecasts are one global aggregation: every reading contributes to eleven pairs of running sums (one per
target time) and the partial sums of each task are merged; nothing is joined per target time and no reading is
paired with anything.

Many forecasts at once (requests, grids, back-tests, bandwidth searches) use the additivity of the summed kernel:

    sum_i (kd_i + kday_i + kt_i) v_i = sum_s kd(s) SV_s(<D) + sum_date kday(date - D) SV(date)
                                       + sum_sec kt(T - sec) SV_sec(<D)

where SV are sums of values (and N counts, for the denominator) per station, per date and per second of the
day. Readings are aggregated once into those three summaries; each target then combines summary rows instead of
rescanning the readings. The day kernel is exactly 0.0 in double arithmetic once |offset| / h exceeds
sqrt(746), so only the days inside that band are joined: the sums are unchanged, not approximated.
"""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaframe.functions.calendar import seconds_of_day
from climaframe.functions.geo import EARTH_RADIUS_KM, great_circle_km, point_distance_km
from climaframe.functions.kernels import gaussian, hour_label, target_hours
from climaframe.operators.near import on_sphere
from climaframe.operators.selection import station_coordinates
from climaframe.session import enable_checkpoints

DEFAULT_POINT = (58.4104, 15.563)
DEFAULT_DATE = datetime.date(2013, 6, 4)


@dataclass(frozen=True)
class Bandwidths:
    """Kernel widths: distance in km, day offset in days, time offset in seconds."""
    distance_km: float = 100.0
    days: float = 3.0
    seconds: float = 10800.0


DEFAULT_BANDWIDTHS = Bandwidths()


def _as_date(date) -> datetime.date:
    return date if isinstance(date, datetime.date) else datetime.date.fromisoformat(str(date))


def station_distances(stations: DataFrame, point: tuple[float, float] = DEFAULT_POINT,
                      radius_km: float = EARTH_RADIUS_KM, swap_axes: bool = False) -> DataFrame:
    """station, distance_km from every registered station to the point (conflicting positions fail the job)."""
    coords = station_coordinates(stations)
    return coords.select("station", point_distance_km(F.col("latitude"), F.col("longitude"), point[0], point[1],
                                                      radius_km, swap_axes).alias("distance_km"))


def _require_registered(column: str, station: str = "station") -> Column:
    message = F.concat(F.lit("reading of unregistered station "), F.col(station))
    return F.when(F.col(column).isNull(), F.raise_error(message)).otherwise(F.col(column))


def forecast_features(temps: DataFrame, stations: DataFrame, point: tuple[float, float] = DEFAULT_POINT,
                      date=DEFAULT_DATE, radius_km: float = EARTH_RADIUS_KM, swap_axes: bool = False) -> DataFrame:
    """station, distance_km, day_offset, seconds, value for every reading strictly before the date.

    The distance is computed once per station and joined to the readings (a dimension-sized side, broadcast when
    measured small). A reading of a station without a registry row fails the job.
    """
    target = F.lit(_as_date(date))
    readings = temps.where((F.col("date") < target) & F.col("value").isNotNull())
    joined = readings.join(station_distances(stations, point, radius_km, swap_axes), "station", "left")
    return joined.select("station", _require_registered("distance_km").alias("distance_km"),
                         F.datediff(F.col("date"), target).cast("int").alias("day_offset"),
                         seconds_of_day("time").alias("seconds"), "value")


def _weight(distance_km: Column, day_offset: Column, dt: Column, bw: Bandwidths, combine: str) -> Column:
    kd = gaussian(distance_km, bw.distance_km)
    kday = gaussian(day_offset, bw.days)
    kt = gaussian(dt, bw.seconds)
    if combine == "sum":
        return kd + kday + kt
    if combine == "product":
        return kd * kday * kt
    raise ValueError(f"combine must be 'sum' or 'product', not {combine!r}")


def kernel_weights(features: DataFrame, hours: list[int] | None = None, bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
                   combine: str = "sum") -> DataFrame:
    """Every feature row paired with each target time and weighted.

    The target times are a list of at most 24 entries, so they are expanded per row with ``explode`` rather than
    joined.
    """
    hours = hours or target_hours()
    times = F.array(*[F.struct(F.lit(hour_label(h)).alias("target_time"), F.lit(3600 * h).alias("target_seconds"))
                      for h in hours])
    paired = features.withColumn("t", F.explode(times))
    w = _weight(F.col("distance_km"), F.col("day_offset"), F.col("t.target_seconds") - F.col("seconds"),
                bandwidths, combine)
    return paired.select(*features.columns, F.col("t.target_time").alias("target_time"), w.alias("weight"))


def kernel_forecast(temps: DataFrame, stations: DataFrame, point: tuple[float, float] = DEFAULT_POINT,
                    date=DEFAULT_DATE, hours: list[int] | None = None,
                    bandwidths: Bandwidths = DEFAULT_BANDWIDTHS, combine: str = "sum",
                    radius_km: float = EARTH_RADIUS_KM, swap_axes: bool = False,
                    sample_fraction: float | None = None, seed: int = 17) -> DataFrame:
    """target_time, forecast: one day's forecast at a point, from one pass over the earlier readings.

    The time kernel is the only one that depends on the target time, and it depends on a reading only through its
    second of the day. So the readings are first reduced to one row per distinct second of the day, carrying the
    sums the forecast needs (for added kernels: sum of (kd + kday) * v, of (kd + kday), of v and the count; for
    multiplied kernels: sum of kd * kday * v and of kd * kday). That reduction is a hash aggregation combined on
    the map side; the eleven target times are then applied to at most 86,400 rows. Per reading this costs one
    exponential (the day kernel); the distance kernel is computed once per station.

    No earlier reading gives no rows; a total weight of exactly zero (possible with ``combine='product'``) gives a
    null forecast. With ``sample_fraction``, each earlier reading is kept independently with that probability
    (a Bernoulli sample drawn inside each task with a fixed seed) and the forecast is computed from the sample.
    """
    if combine not in ("sum", "product"):
        raise ValueError(f"combine must be 'sum' or 'product', not {combine!r}")
    hours = hours or target_hours()
    target = F.lit(_as_date(date))
    readings = temps.where((F.col("date") < target) & F.col("value").isNotNull())
    if sample_fraction is not None:
        readings = readings.sample(withReplacement=False, fraction=float(sample_fraction), seed=seed)
    kd = station_distances(stations, point, radius_km, swap_axes).select(
        "station", gaussian(F.col("distance_km"), bandwidths.distance_km).alias("kd"))
    r = readings.join(kd, "station", "left").select(
        _require_registered("kd").alias("kd"),
        gaussian(F.datediff(F.col("date"), target), bandwidths.days).alias("kday"),
        seconds_of_day("time").alias("seconds"), "value")
    if combine == "sum":
        part = (F.col("kd") + F.col("kday"))
        by_second = r.groupBy("seconds").agg(F.sum(part * F.col("value")).alias("a_v"), F.sum(part).alias("a"),
                                             F.sum("value").alias("v"), F.count(F.lit(1)).alias("n"))
    else:
        part = F.col("kd") * F.col("kday")
        by_second = r.groupBy("seconds").agg(F.sum(part * F.col("value")).alias("a_v"), F.sum(part).alias("a"),
                                             F.count(F.lit(1)).alias("n"))
    times = F.array(*[F.struct(F.lit(hour_label(h)).alias("target_time"), F.lit(3600 * h).alias("ts"))
                      for h in hours])
    kt = gaussian(F.col("t.ts") - F.col("seconds"), bandwidths.seconds)
    if combine == "sum":
        num, den = F.col("a_v") + kt * F.col("v"), F.col("a") + kt * F.col("n")
    else:
        num, den = kt * F.col("a_v"), kt * F.col("a")
    per_time = (by_second.withColumn("t", F.explode(times))
                .groupBy(F.col("t.target_time").alias("target_time"))
                .agg(F.sum(num).alias("num"), F.sum(den).alias("den"), F.sum("n").alias("n")))
    out = per_time.where(F.col("n") > 0).select(
        "target_time", F.when(F.col("den") != 0, F.col("num") / F.col("den")).alias("forecast"), "n")
    if sample_fraction is None:
        return out.drop("n")
    return out.withColumnRenamed("n", "n_readings")


def kernel_forecast_sum(temps: DataFrame, stations: DataFrame, point: tuple[float, float] = DEFAULT_POINT,
                        date=DEFAULT_DATE, hours: list[int] | None = None,
                        bandwidths: Bandwidths = DEFAULT_BANDWIDTHS) -> DataFrame:
    """The forecast with the three kernels added."""
    return kernel_forecast(temps, stations, point, date, hours, bandwidths, combine="sum")


def kernel_forecast_product(temps: DataFrame, stations: DataFrame, point: tuple[float, float] = DEFAULT_POINT,
                            date=DEFAULT_DATE, hours: list[int] | None = None,
                            bandwidths: Bandwidths = DEFAULT_BANDWIDTHS) -> DataFrame:
    """The forecast with the three kernels multiplied; null where every weight underflows to zero."""
    return kernel_forecast(temps, stations, point, date, hours, bandwidths, combine="product")


def kernel_forecast_swapped_axes(temps: DataFrame, stations: DataFrame, point: tuple[float, float] = DEFAULT_POINT,
                                 date=DEFAULT_DATE, hours: list[int] | None = None,
                                 bandwidths: Bandwidths = DEFAULT_BANDWIDTHS) -> DataFrame:
    """The summed forecast with latitude and longitude exchanged in the distance, for both ends."""
    return kernel_forecast(temps, stations, point, date, hours, bandwidths, combine="sum", swap_axes=True)


# ---------------------------------------------------------------------------------------------------------------
# Many targets at once: additive decomposition of the summed kernel.


def _day_cutoff(days_bandwidth: float) -> int:
    """Smallest whole offset from which exp(-(x/h)^2) is exactly 0.0 in double arithmetic."""
    return int(math.ceil(days_bandwidth * math.sqrt(746.0))) + 1


@dataclass
class ReadingSummaries:
    """Readings before the latest target date, aggregated once for any number of targets.

    ``by_station_day``: station, date, n, sv; ``by_day``: date, n, sv; ``by_second_day``: seconds, date, n, sv.
    """
    by_station_day: DataFrame
    by_day: DataFrame
    by_second_day: DataFrame


def summarise_readings(temps: DataFrame, coords: DataFrame, last_date: Column | None = None) -> ReadingSummaries:
    """Aggregate non-null readings into the three summaries (checking that every station is registered).

    Both keyed summaries come from one scan: a grouping-sets aggregation emits (station, date) and
    (seconds, date) totals together, and the per-day totals are derived from the station-day ones. The result is
    persisted (memory, then disk) for the job: every forecast term reads it and none rescans the readings; a lost
    block is recomputed from its short lineage (one scan and one aggregation).
    """
    r = temps.where(F.col("value").isNotNull())
    if last_date is not None:
        r = r.where(F.col("date") < last_date)
    r = r.select("station", "date", seconds_of_day("time").alias("seconds"), "value")
    both = (r.groupingSets([["station", "date"], ["seconds", "date"]], "station", "seconds", "date")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sv"),
                 F.grouping("station").alias("by_seconds"))).persist(StorageLevel.MEMORY_AND_DISK)
    by_second_day = both.where(F.col("by_seconds") == 1).select("seconds", "date", "n", "sv")
    station_day = both.where(F.col("by_seconds") == 0).select("station", "date", "n", "sv")
    known = coords.select("station", F.lit(True).alias("known"))
    # The check sits inside a column every forecast term uses, so it cannot be pruned away.
    message = F.concat(F.lit("reading of unregistered station "), F.col("station"))
    by_station_day = (station_day.join(known, "station", "left")
                      .select("station", "date", F.when(F.col("known").isNull(), F.raise_error(message))
                              .otherwise(F.col("n")).alias("n"), "sv"))
    by_day = by_station_day.groupBy("date").agg(F.sum("n").alias("n"), F.sum("sv").alias("sv"))
    return ReadingSummaries(by_station_day, by_day, by_second_day)


def _segments(target_dates: DataFrame) -> DataFrame:
    """target_date, seg: distinct target dates numbered 1.. in date order (a table bounded by the calendar)."""
    d = target_dates.select("target_date").distinct()
    return d.withColumn("seg", F.dense_rank().over(Window.orderBy("target_date")).cast("int"))


def _assign_segment(df: DataFrame, segs: DataFrame) -> DataFrame:
    """Add ``seg``: the number of target dates on or before the row's date (rows at seg j precede target j+1).

    A day-to-segment table spans the days from the first to the last target date (bounded by the calendar, not by
    the readings); rows are equi-joined to it and earlier days get segment 0.
    """
    days = (segs.select("seg", F.col("target_date").alias("lo"),
                        F.lead("target_date").over(Window.orderBy("target_date")).alias("hi"))
            .where(F.col("hi").isNotNull())
            .select("seg", F.explode(F.sequence("lo", F.date_sub("hi", 1))).alias("date")))
    return df.join(days, "date", "left").withColumn("seg", F.coalesce(F.col("seg"), F.lit(0)))


def _dense_cumulative(sparse: DataFrame, key: str, n_segs: int) -> DataFrame:
    """key, seg, cn, csv: running totals through each segment 0..n_segs for every key, carried over empty ones."""
    keys = sparse.select(key).distinct()
    dense = keys.withColumn("seg", F.explode(F.sequence(F.lit(0), F.lit(n_segs))))
    filled = dense.join(sparse, [key, "seg"], "left").fillna(0, subset=["n", "sv"])
    w = Window.partitionBy(key).orderBy("seg").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(key, "seg", F.sum("n").over(w).alias("cn"), F.sum("sv").over(w).alias("csv"))


#: Most days that share one evaluation of the distance kernel, and most totals and pairs of places that a task holds at a time.
DAYS_PER_BLOCK, TOTALS_PER_BLOCK, PAIRS_PER_BLOCK = 512, 1 << 24, 1 << 21


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row of arrays for the readings of a batch that share a block; equal values stand together, which compresses well."""
    columns = ["places", "days", "seconds", "asked", "values"]
    for batch in batches:
        batch = batch.sort_values(["block", "values"])
        blocks, starts = np.unique(batch["block"].to_numpy(), return_index=True)
        arrays = {c: np.split(batch[c].to_numpy(), starts[1:]) if len(blocks) else [] for c in columns}
        yield pd.DataFrame({"block": blocks, **{c: pd.Series(arrays[c], dtype=object) for c in columns}})


def _totals_before_blocks(readings: DataFrame, places: DataFrame, last_block: int) -> DataFrame:
    """block, place, n, sv: each station's readings before a block, from the block of its first reading on."""
    w = Window.partitionBy("place").orderBy("block")
    totals = (readings.groupBy("place", "block").agg(F.count(F.lit(1)).alias("n"), F.sum("values").alias("sv"))
              .select("place", F.col("block").alias("added"), F.sum("n").over(w).alias("n"), F.sum("sv").over(w).alias("sv"),
                      F.when(F.lag("block").over(w).isNull(), F.col("block")).otherwise(F.col("block") + 1).alias("first"),
                      F.lead("block", 1, last_block).over(w).alias("last")))
    rows = totals.where("first <= last").withColumn("block", F.explode(F.sequence("first", "last")))
    earlier = F.col("block") > F.col("added")
    return rows.join(F.broadcast(places), "place").select(
        "block", "place", "station", "latitude", "longitude", F.when(earlier, F.col("n")).otherwise(0).alias("n"),
        F.when(earlier, F.col("sv")).otherwise(0.0).alias("sv"))


def observed_terms(temps: DataFrame, stations: DataFrame, asked: Column, distance_bws: list[float] = (100.0,),
                   day_bws: list[float] = (3.0,), time_bws: list[float] = (10800.0,), radius_km: float = EARTH_RADIUS_KM) -> DataFrame:
    """The kernel terms of ``additive_terms`` for what stations observed themselves: one row for each station, ``target_date`` and
    ``target_time`` of the readings for which ``asked`` holds (at ``target_hours``), with their mean as ``observed``.

    The readings are shuffled once, by block of days and packed into arrays. A block also gets each station's total before it.
    Its totals are a matrix of stations by days, so each pair of stations has its kernel computed once per block, and neither
    pairs nor targets are rows to shuffle. Only totals of days, and of blocks by target hour, pass through the driver.
    """
    hours = target_hours()
    names = {kernel: [f"{part}_{kernel}{i}" for i in range(len(bws)) for part in ("num", "den")]
             for kernel, bws in (("d", distance_bws), ("day", day_bws), ("t", time_bws))}
    sums = ", ".join(f"{name} double" for group in names.values() for name in group)
    readings = temps.where(F.col("value").isNotNull()).select(
        "station", F.unix_date("date").alias("days"), seconds_of_day("time").alias("seconds"), asked.alias("asked"), F.col("value").alias("values"))
    by_day = readings.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.sum("values").alias("sv"), F.max("asked").alias("asked")).toPandas()
    targets = by_day["days"][by_day["asked"].eq(True)]
    if targets.empty:
        return temps.sparkSession.createDataFrame([], f"station string, target_date date, target_time string, observed double, {sums}")
    origin, last = int(by_day["days"].min()), int(targets.max())

    # The day kernel's sums for every day of the calendar: totals of the days before it, weighted by their distance in days.
    calendar = np.zeros((2, last - origin + 1))
    by_day = by_day[by_day["days"] <= last]
    calendar[:, by_day["days"] - origin] = by_day["sv"], by_day["n"]
    of_days = {}
    for i, h in enumerate(day_bws):
        weights = np.exp(-(np.arange(_day_cutoff(h) + 1) / h) ** 2)
        weights[0] = 0
        for part, totals in zip(("num", "den"), calendar):
            of_days[f"{part}_day{i}"] = np.convolve(totals, weights)[:len(totals)]

    w = Window.orderBy("station")  # the registry is small
    places = station_coordinates(stations).select("station", "latitude", "longitude", F.row_number().over(w).alias("place")).cache()
    per_block = max(1, min(DAYS_PER_BLOCK, TOTALS_PER_BLOCK // max(1, places.count())))
    readings = (readings.where(F.col("days") <= last).join(F.broadcast(places.select("station", "place")), "station", "left")
                .select(F.floor((F.col("days") - origin) / per_block).cast("int").alias("block"), _require_registered("place").alias("place"),
                        "days", "seconds", "asked", "values"))
    by_second = readings.groupBy("block", "seconds").agg(F.count(F.lit(1)).alias("n"), F.sum("values").alias("sv"))
    of_blocks = by_second.groupBy("block").agg(*(
        F.sum(gaussian(F.lit(3600 * hour) - F.col("seconds"), h) * F.col(total)).alias(f"{part}_t{i}_{hour}")
        for i, h in enumerate(time_bws) for part, total in (("num", "sv"), ("den", "n")) for hour in hours)).toPandas().set_index("block")

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches))
        before, packs = rows[rows["place"].notna()].sort_values("place"), rows[rows["place"].isna()]
        if packs.empty:
            return
        block = packs["block"].iloc[0]
        place, day, second, is_asked, value = (np.concatenate(packs[c].to_list()) for c in ("places", "days", "seconds", "asked", "values"))
        del rows, packs
        row = np.searchsorted(before["place"].to_numpy(), place)
        days, day = np.unique(day, return_inverse=True)

        # A day's readings count from the next day on.
        shape = len(before), len(days) + 1
        cell = row * shape[1] + day + 1
        counts, values = (np.bincount(cell, x, shape[0] * shape[1]).reshape(shape).astype(float, copy=False) for x in (None, value))
        for totals, first in ((counts, "n"), (values, "sv")):
            totals[:, 0] = before[first]
            np.cumsum(totals, axis=1, out=totals)
        n_before = counts.sum(axis=0)

        moments, moment = np.unique(day * 86401 + second, return_inverse=True)
        of_moments = {"num": np.bincount(moment, value), "den": np.bincount(moment)}
        moment_day, moment_second = np.divmod(moments, 86401)
        earlier = of_blocks[of_blocks.index < block].sum()
        of_times = {name: np.empty((len(hours), len(days))) for name in names["t"]}
        for i, h in enumerate(time_bws):
            for k, hour in enumerate(hours):
                weights = np.exp(-((3600 * hour - moment_second) / h) ** 2)
                for part, totals in of_moments.items():
                    added = np.bincount(moment_day, weights * totals)[:-1]
                    of_times[f"{part}_t{i}"][k] = np.cumsum(np.append(earlier[f"{part}_t{i}_{hour}"], added))

        asked_for = np.flatnonzero(is_asked & (n_before[day] > 0))
        targets, target = np.unique((row[asked_for] * len(days) + day[asked_for]) * 25 + second[asked_for] // 3600, return_inverse=True)
        observed = np.bincount(target, value[asked_for]) / np.bincount(target)
        at, hour = np.divmod(targets, 25)
        at, day = np.divmod(at, len(days))
        sphere, station = on_sphere(before["latitude"].to_numpy(), before["longitude"].to_numpy()), before["station"].to_numpy()
        points, first = np.unique(at, return_index=True)  # targets are in order of their stations
        ends = np.append(first, len(at))
        step = max(1, PAIRS_PER_BLOCK // len(sphere))
        for start in range(0, len(points), step):
            some = points[start:start + step]
            here = slice(ends[start], ends[start + len(some)])
            point, on = np.searchsorted(some, at[here]), day[here]
            half = np.clip((1 - sphere[some] @ sphere.T) / 2, 0, 1)
            km = 2 * radius_km * np.arcsin(np.sqrt(half))
            out = {"station": station[at[here]], "day": days[on], "hour": hour[here], "observed": observed[here]}
            for i, h in enumerate(distance_bws):
                kernel = np.exp(-(km / h) ** 2)
                out[f"num_d{i}"], out[f"den_d{i}"] = (kernel @ values)[point, on], (kernel @ counts)[point, on]
            out |= {name: of_days[name][days[on] - origin] for name in names["day"]}
            out |= {name: of_times[name][np.searchsorted(hours, hour[here]), on] for name in names["t"]}
            yield pd.DataFrame(out)

    packs = readings.withColumnRenamed("place", "places").mapInPandas(
        _packed, "block int, places array<int>, days array<int>, seconds array<int>, asked array<boolean>, values array<double>")
    before = _totals_before_blocks(readings, places, (last - origin) // per_block)
    # Sums take much longer than the size of the rows lets Spark expect, so the number of partitions is fixed.
    partitions = int(temps.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (packs.unionByName(before, allowMissingColumns=True).repartition(partitions, "block").groupBy("block")
             .applyInPandas(terms, f"station string, day int, hour int, observed double, {sums}"))
    return found.select("station", F.date_from_unix_date("day").alias("target_date"), F.format_string("%02d:00:00", "hour").alias("target_time"),
                        "observed", *(name for group in names.values() for name in group))


def _day_term(segs: DataFrame, by_day: DataFrame, day_bws: list[float]) -> DataFrame:
    """Per target date, the day kernel's sums over the days inside the widest kernel's non-zero band."""
    cutoff = max(_day_cutoff(h) for h in day_bws)
    band = (segs.select("target_date", F.explode(F.sequence(F.lit(1), F.lit(cutoff))).alias("o"))
            .withColumn("date", F.date_sub("target_date", F.col("o"))))
    day_sums = []
    for i, h in enumerate(day_bws):
        kday = gaussian(-F.col("o"), h)
        day_sums += [F.sum(kday * F.col("sv")).alias(f"num_day{i}"), F.sum(kday * F.col("n")).alias(f"den_day{i}")]
    return band.join(by_day, "date").groupBy("target_date").agg(*day_sums)


def _time_term(segs: DataFrame, by_second_day: DataFrame, hours: list[int], time_bws: list[float], n_segs: int) -> DataFrame:
    """Per target date and target time, the time kernel's sums over seconds of the day before that date."""
    sec_seg = (_assign_segment(by_second_day, segs).groupBy("seconds", "seg")
               .agg(F.sum("n").alias("n"), F.sum("sv").alias("sv")))
    times = F.array(*[F.struct(F.lit(hour_label(h)).alias("target_time"), F.lit(3600 * h).alias("ts"))
                      for h in hours])
    exploded = sec_seg.withColumn("t", F.explode(times))
    t_parts = []
    for i, h in enumerate(time_bws):
        kt = gaussian(F.col("t.ts") - F.col("seconds"), h)
        per_seg = (exploded.groupBy(F.col("t.target_time").alias("tt"), "seg")
                   .agg(F.sum(kt * F.col("sv")).alias("sv"), F.sum(kt * F.col("n")).alias("n")))
        cum = _dense_cumulative(per_seg, "tt", n_segs).select(
            "tt", "seg", F.col("csv").alias(f"num_t{i}"), F.col("cn").alias(f"den_t{i}"))
        t_parts.append(cum)
    time_cum = t_parts[0]
    for part in t_parts[1:]:
        time_cum = time_cum.join(part, ["tt", "seg"])
    return (segs.select("target_date", (F.col("seg") - 1).alias("seg")).join(time_cum, "seg")
              .withColumnRenamed("tt", "target_time").drop("seg"))


def additive_terms(temps: DataFrame, stations: DataFrame, targets: DataFrame, hours: list[int] | None = None,
                   distance_bws: list[float] = (100.0,), day_bws: list[float] = (3.0,),
                   time_bws: list[float] = (10800.0,), radius_km: float = EARTH_RADIUS_KM,
                   swap_axes: bool = False, summaries: ReadingSummaries | None = None) -> DataFrame:
    """The three kernel terms of the summed-kernel forecast, for several bandwidths of each kernel at once.

    Targets are (target_id, latitude, longitude, target_date). Returns one row per target with an earlier reading
    and target time: target_id, target_time, and for bandwidth i of a kernel the numerator and denominator sums
    ``num_d{i}``/``den_d{i}`` (distance), ``num_day{i}``/``den_day{i}`` (day) and ``num_t{i}``/``den_t{i}``
    (time of day). A forecast is (num_d + num_day + num_t) / (den_d + den_day + den_t) for one choice per kernel,
    so every combination of bandwidths is available without another pass. ``summaries`` from
    ``summarise_readings`` may be passed in to reuse them across calls (they must cover the targets' dates).
    """
    hours = hours or target_hours()
    spark = temps.sparkSession
    coords = station_coordinates(stations)
    segs = _segments(targets).cache()
    n_segs = segs.count()
    if n_segs == 0:
        segs.unpersist()
        sums = [f"{part}_{kernel}{i} double" for kernel, bws in (("d", distance_bws), ("day", day_bws), ("t", time_bws))
                for i in range(len(bws)) for part in ("num", "den")]
        return spark.createDataFrame([], ", ".join(["target_id long", "target_time string", *sums]))
    last = F.lit(segs.agg(F.max("target_date")).first()[0])
    if summaries is None:
        summaries = summarise_readings(temps, coords, last)
    # Days on or after the last target date are never "before" a target; they must not fall into a segment.
    s = ReadingSummaries(summaries.by_station_day.where(F.col("date") < last),
                         summaries.by_day.where(F.col("date") < last),
                         summaries.by_second_day.where(F.col("date") < last))

    # Distance term: per target, sum over stations of kd(station, point) times the station's totals before D.
    station_seg = (_assign_segment(s.by_station_day, segs).groupBy("station", "seg")
                   .agg(F.sum("n").alias("n"), F.sum("sv").alias("sv")))
    tgt = targets.join(F.broadcast(segs), "target_date").select(
        "target_id", "latitude", "longitude", "target_date", (F.col("seg") - 1).alias("prev_seg"))
    places = coords.withColumnRenamed("latitude", "s_lat").withColumnRenamed("longitude", "s_lon")
    station_cum = _dense_cumulative(station_seg, "station", n_segs)
    pairs = tgt.join(station_cum, F.col("prev_seg") == F.col("seg")).join(places, "station")
    pairs = pairs.withColumn("dist", point_distance_km(F.col("s_lat"), F.col("s_lon"), F.col("latitude"), F.col("longitude"),
                                                       radius_km, swap_axes))
    d_sums = [F.sum("cn").alias("n_before")]
    for i, h in enumerate(distance_bws):
        kd = gaussian(F.col("dist"), h)
        d_sums += [F.sum(kd * F.col("csv")).alias(f"num_d{i}"), F.sum(kd * F.col("cn")).alias(f"den_d{i}")]
    term_d = pairs.groupBy("target_id").agg(*d_sums)

    term_day = _day_term(segs, s.by_day, day_bws)
    term_t = _time_term(segs, s.by_second_day, hours, time_bws, n_segs)
    day_cols = [c for i in range(len(day_bws)) for c in (f"num_day{i}", f"den_day{i}")]
    return (tgt.select("target_id", "target_date").join(term_d, "target_id").where(F.col("n_before") > 0)
            .join(term_day, "target_date", "left").fillna(0.0, subset=day_cols)
            .join(term_t, "target_date").drop("target_date"))


def combine_terms(terms: DataFrame, d: int = 0, day: int = 0, t: int = 0) -> Column:
    """The forecast from one bandwidth choice per kernel (indices into the lists given to ``additive_terms``)."""
    num = F.col(f"num_d{d}") + F.col(f"num_day{day}") + F.col(f"num_t{t}")
    den = F.col(f"den_d{d}") + F.col(f"den_day{day}") + F.col(f"den_t{t}")
    return F.when(den != 0, num / den)


def additive_forecasts(temps: DataFrame, stations: DataFrame, targets: DataFrame, hours: list[int] | None = None,
                       bandwidths: Bandwidths = DEFAULT_BANDWIDTHS, radius_km: float = EARTH_RADIUS_KM,
                       swap_axes: bool = False) -> DataFrame:
    """target_id, target_time, forecast for every target (target_id, latitude, longitude, target_date).

    Summed kernels only. Targets without an earlier reading give no rows.
    """
    terms = additive_terms(temps, stations, targets, hours, [bandwidths.distance_km], [bandwidths.days],
                           [bandwidths.seconds], radius_km, swap_axes)
    return terms.select("target_id", "target_time", combine_terms(terms).alias("forecast"))


def request_forecasts(temps: DataFrame, stations: DataFrame, requests: DataFrame, hours: list[int] | None = None,
                      bandwidths: Bandwidths = DEFAULT_BANDWIDTHS,
                      summaries: ReadingSummaries | None = None) -> DataFrame:
    """request_id, target_time, forecast for every forecast request (its own point and day).

    Requests repeating a point and day are forecast once and share the result.
    """
    points = (requests.select("latitude", "longitude", "target_date").distinct()
              .withColumn("target_id", F.xxhash64("latitude", "longitude", "target_date")))
    terms = additive_terms(temps, stations, points, hours, [bandwidths.distance_km], [bandwidths.days],
                           [bandwidths.seconds], summaries=summaries)
    if "num_d0" not in terms.columns:
        return requests.sparkSession.createDataFrame([], "request_id long, target_time string, forecast double")
    fc = terms.select("target_id", "target_time", combine_terms(terms).alias("forecast"))
    ids = requests.join(points, ["latitude", "longitude", "target_date"]).select("request_id", "target_id")
    return ids.join(fc, "target_id").select("request_id", "target_time", "forecast")


def grid_points(lat_range: tuple[float, float, float] = (57.8, 58.9, 0.1),
                lon_range: tuple[float, float, float] = (14.5, 16.9, 0.1)) -> list[tuple[float, float]]:
    """Grid coordinates as the decimal numbers written (first, last, step), e.g. 57.8, 57.9, ..., 58.9."""
    def axis(first, last, step):
        n = int(round((last - first) / step)) + 1
        places = max(0, -int(math.floor(math.log10(step))))
        return [round(first + i * step, places) for i in range(n)]
    return [(la, lo) for la in axis(*lat_range) for lo in axis(*lon_range)]


def forecast_grid(temps: DataFrame, stations: DataFrame, date=DEFAULT_DATE,
                  points: list[tuple[float, float]] | None = None, hours: list[int] | None = None,
                  bandwidths: Bandwidths = DEFAULT_BANDWIDTHS) -> DataFrame:
    """latitude, longitude, target_time, forecast over a grid of points for one day (a forecast map)."""
    spark = temps.sparkSession
    pts = points or grid_points()
    grid = spark.createDataFrame([(i, la, lo, _as_date(date)) for i, (la, lo) in enumerate(pts)],
                                 "target_id long, latitude double, longitude double, target_date date")
    fc = additive_forecasts(temps, stations, grid, hours, bandwidths)
    return (grid.join(fc, "target_id").select("latitude", "longitude", "target_time", "forecast"))


def nearest_stations(requests: DataFrame, stations: DataFrame, k: int = 5, radius_km: float = EARTH_RADIUS_KM,
                     cell_degrees: float = 0.5, first_level: int = 2) -> DataFrame:
    """request_id, rank, station, distance_km: the k registered stations closest to each request's point.

    Exact search without pairing every request with every station. Stations are bucketed into cells of
    ``cell_degrees``; a request looks at the (2L+1) x (2L+1) cells around its own, starting at L =
    ``first_level``. Its top k there are final when there are k of them and the k-th is strictly closer than any
    point outside the block can be (a lower bound from the block's latitude and longitude margins). Requests not
    yet settled look again with L doubled; once the block covers every occupied cell, all stations are candidates
    and every request settles. Columns of cells go round the earth, so ``cell_degrees`` must divide 360. Equal distances are ordered by station id. Each level is checkpointed once to
    the shared folder, which keeps lineage short across levels.
    """
    spark = requests.sparkSession
    enable_checkpoints(spark)
    coords = station_coordinates(stations)
    cells = coords.select("station", F.col("latitude").alias("s_lat"), F.col("longitude").alias("s_lon"),
                          F.floor(F.col("latitude") / cell_degrees).cast("int").alias("ci"),
                          F.floor(F.col("longitude") / cell_degrees).cast("int").alias("cj")).checkpoint()
    pending = requests.select("request_id", "latitude", "longitude",
                              F.floor(F.col("latitude") / cell_degrees).cast("int").alias("ri"),
                              F.floor(F.col("longitude") / cell_degrees).cast("int").alias("rj")).checkpoint()
    extent = cells.agg(F.count(F.lit(1)), F.min("ci"), F.max("ci"), F.min("cj"), F.max("cj")).first()
    n_stations = extent[0]
    empty = spark.createDataFrame([], "request_id long, rank int, station string, distance_km double")
    if n_stations == 0:
        return empty
    # The level at which the block around every request reaches every occupied cell.
    covering = pending.agg(F.max(F.greatest(F.abs(F.col("ri") - extent[1]), F.abs(F.col("ri") - extent[2]),
                                            F.abs(F.col("rj") - extent[3]), F.abs(F.col("rj") - extent[4])))).first()[0]
    if covering is None:
        return empty
    need = min(k, n_stations)
    columns = round(360 / cell_degrees)
    cells = cells.withColumn("cj", F.pmod("cj", F.lit(columns)))
    settled = []
    level = max(1, min(first_level, covering))
    while True:
        final = level >= covering
        beside = F.sequence(F.lit(-min(level, columns // 2)), F.lit(min(level, (columns - 1) // 2)))  # each column once
        probe = (pending.withColumn("a", F.explode(F.sequence(F.lit(-level), F.lit(level)))).withColumn("b", F.explode(beside))
                 .select("request_id", "latitude", "longitude", "ri", "rj",
                         (F.col("ri") + F.col("a")).alias("ci"), F.pmod(F.col("rj") + F.col("b"), F.lit(columns)).alias("cj")))
        cand = probe.join(cells, ["ci", "cj"]).select(
            "request_id", "latitude", "longitude", "ri", "rj", "station",
            great_circle_km(F.col("s_lat"), F.col("s_lon"), F.col("latitude"), F.col("longitude"), radius_km)
            .alias("distance_km"))
        w = Window.partitionBy("request_id").orderBy(F.col("distance_km").asc(), F.col("station").asc())
        top = cand.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= need)
        # Lower bound on the distance from the request to any station outside its block.
        lat_lo = (F.col("ri") - level) * cell_degrees
        lat_hi = (F.col("ri") + level + 1) * cell_degrees
        lon_lo = (F.col("rj") - level) * cell_degrees
        lon_hi = (F.col("rj") + level + 1) * cell_degrees
        lat_margin = F.least(F.col("latitude") - lat_lo, lat_hi - F.col("latitude"))
        lon_margin = F.least(F.col("longitude") - lon_lo, lon_hi - F.col("longitude"))
        cos_min = F.cos(F.radians(F.least(F.greatest(F.abs(lat_lo), F.abs(lat_hi)), F.lit(90.0))))
        bound = F.least(F.lit(radius_km) * F.radians(lat_margin),
                        F.lit(2 * radius_km) * F.asin(F.least(F.lit(1.0), cos_min * F.sin(F.radians(lon_margin) / 2))))
        verdict = (top.groupBy("request_id").agg(F.count(F.lit(1)).alias("found"),
                                                  F.max("distance_km").alias("kth"), F.first(bound).alias("bound"))
                   .select("request_id", (F.lit(final) | ((F.col("found") >= need) & (F.col("kth") < F.col("bound"))))
                           .alias("ok")))
        # One row per pending request: its verdict (false when no candidate was found at this level).
        status = pending.join(verdict, "request_id", "left").fillna(False, subset=["ok"]).checkpoint()
        settled.append(top.join(status.where("ok").select("request_id"), "request_id", "left_semi")
                       .select("request_id", F.col("rank").cast("int"), "station", "distance_km"))
        pending = status.where(~F.col("ok")).drop("ok")
        if final or pending.isEmpty():
            break
        level = min(level * 2, covering)
    out = settled[0]
    for part in settled[1:]:
        out = out.unionByName(part)
    return out


def _distance_sql(lat: str, lon: str, plat: str, plon: str) -> str:
    return (f"2 * 6367 * asin(sqrt(pow(sin((radians({plat}) - radians({lat})) / 2), 2) + cos(radians({lat})) "
            f"* cos(radians({plat})) * pow(sin((radians({plon}) - radians({lon})) / 2), 2)))")


_SECONDS_SQL = ("split_part(time, ':', 1)::INTEGER * 3600 + split_part(time, ':', 2)::INTEGER * 60 "
                "+ split_part(time, ':', 3)::INTEGER")
_HOURS_SQL = "(SELECT unnest(range(4, 25, 2)) AS hour)"
_LABEL_SQL = "lpad(hour::VARCHAR, 2, '0') || ':00:00'"


def _single_forecast_sql(weight: str, lat: str = "s.latitude", lon: str = "s.longitude",
                         plat: str = "58.4104", plon: str = "15.563") -> str:
    return f"""
WITH s AS (SELECT DISTINCT station, latitude, longitude FROM stations),
f AS (SELECT {_distance_sql(lat, lon, plat, plon)} AS d, (t.date - DATE '2013-06-04')::INTEGER AS o,
             {_SECONDS_SQL} AS sec, t.value
      FROM temperature_readings t JOIN s ON t.station = s.station
      WHERE t.date < DATE '2013-06-04' AND t.value IS NOT NULL),
w AS (SELECT hour, value, {weight} AS w FROM f, {_HOURS_SQL})
SELECT {_LABEL_SQL} AS target_time, CASE WHEN sum(w) <> 0 THEN sum(w * value) / sum(w) END AS forecast
FROM w GROUP BY hour
"""


_SUM_W = "exp(-pow(d / 100, 2)) + exp(-pow(o / 3, 2)) + exp(-pow((hour * 3600 - sec) / 10800, 2))"
_PROD_W = "exp(-pow(d / 100, 2)) * exp(-pow(o / 3, 2)) * exp(-pow((hour * 3600 - sec) / 10800, 2))"

# DuckDB statements of what each operator returns over the raw tables (used as test oracles).
STATION_DISTANCES_TO_POINT_SQL = f"""
SELECT station, {_distance_sql('latitude', 'longitude', '58.4104', '15.563')} AS distance_km
FROM (SELECT DISTINCT station, latitude, longitude FROM stations)
"""

FORECAST_FEATURES_SQL = f"""
WITH s AS (SELECT DISTINCT station, latitude, longitude FROM stations)
SELECT t.station, {_distance_sql('s.latitude', 's.longitude', '58.4104', '15.563')} AS distance_km,
       (t.date - DATE '2013-06-04')::INTEGER AS day_offset, {_SECONDS_SQL} AS seconds, t.value
FROM temperature_readings t JOIN s ON t.station = s.station
WHERE t.date < DATE '2013-06-04' AND t.value IS NOT NULL
"""

FORECAST_KERNEL_WEIGHTS_SQL = f"""
SELECT station, distance_km, day_offset, seconds, value, {_LABEL_SQL} AS target_time,
       exp(-pow(distance_km / 100, 2)) + exp(-pow(day_offset / 3, 2))
       + exp(-pow((hour * 3600 - seconds) / 10800, 2)) AS weight
FROM ({FORECAST_FEATURES_SQL}), {_HOURS_SQL}
"""

KERNEL_TEMPERATURE_FORECAST_SQL = _single_forecast_sql(_SUM_W)
KERNEL_FORECAST_PRODUCT_SQL = _single_forecast_sql(_PROD_W)
KERNEL_FORECAST_SWAPPED_AXES_SQL = _single_forecast_sql(_SUM_W, lat="s.longitude", lon="s.latitude",
                                                        plat="15.563", plon="58.4104")

BATCH_KERNEL_FORECASTS_SQL = f"""
WITH s AS (SELECT DISTINCT station, latitude, longitude FROM stations),
f AS (SELECT r.request_id, {_distance_sql('s.latitude', 's.longitude', 'r.latitude', 'r.longitude')} AS d,
             (t.date - r.target_date)::INTEGER AS o, {_SECONDS_SQL} AS sec, t.value
      FROM forecast_requests r JOIN temperature_readings t ON t.date < r.target_date
      JOIN s ON t.station = s.station WHERE t.value IS NOT NULL),
w AS (SELECT request_id, hour, value, {_SUM_W} AS w FROM f, {_HOURS_SQL})
SELECT request_id, {_LABEL_SQL} AS target_time, sum(w * value) / sum(w) AS forecast FROM w GROUP BY 1, hour
"""

KERNEL_FORECAST_GRID_SQL = f"""
WITH s AS (SELECT DISTINCT station, latitude, longitude FROM stations),
g AS (SELECT round(57.8 + i * 0.1, 1)::DOUBLE AS latitude, round(14.5 + j * 0.1, 1)::DOUBLE AS longitude
      FROM range(0, 12) a(i), range(0, 25) b(j)),
st AS (SELECT t.station, {_SECONDS_SQL} AS sec, (t.date - DATE '2013-06-04')::INTEGER AS o, t.value
       FROM temperature_readings t WHERE t.date < DATE '2013-06-04' AND t.value IS NOT NULL),
f AS (SELECT g.latitude, g.longitude, {_distance_sql('s.latitude', 's.longitude', 'g.latitude', 'g.longitude')} AS d,
             o, sec, value FROM st JOIN s ON st.station = s.station, g),
w AS (SELECT latitude, longitude, hour, value, {_SUM_W} AS w FROM f, {_HOURS_SQL})
SELECT latitude, longitude, {_LABEL_SQL} AS target_time, sum(w * value) / sum(w) AS forecast
FROM w GROUP BY latitude, longitude, hour
"""

NEAREST_STATIONS_TO_REQUESTS_SQL = f"""
WITH s AS (SELECT DISTINCT station, latitude, longitude FROM stations),
d AS (SELECT r.request_id, s.station, {_distance_sql('s.latitude', 's.longitude', 'r.latitude', 'r.longitude')}
             AS distance_km FROM forecast_requests r, s),
k AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance_km, station) AS rank FROM d)
SELECT request_id, rank::INTEGER AS rank, station, distance_km FROM k WHERE rank <= 5
"""
