"""Temperature maps with uncertainty, by ordinary kriging.

How much stations differ at a distance is fitted as a straight line (the variogram) for each calendar month, from all pairs of
stations and months. A point's temperature is then the weighted mean of the nearest stations that reported, with the weights that
make the expected error least under that variogram; the expected error is returned too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaframe.functions.geo import EARTH_RADIUS_KM
from climaframe.operators.near import blocks_around, cosine_of, on_sphere
from climaframe.operators.selection import station_coordinates


def variograms(monthly: DataFrame, stations: DataFrame, radius_km: float = 300.0) -> DataFrame:
    """month, nugget, slope: half the mean squared difference of two stations in a month is nugget + slope * km.

    The stations of a year meet in one task, which finds their distances once for all months and returns sums over pairs only.
    """
    sums = ["n", "km", "km_km", "half", "half_km"]

    def compare(year: pd.DataFrame) -> pd.DataFrame:
        places, known, value = _by_month(year)
        # Differences stay the same, and squares stay small.
        value = np.where(known > 0, value - value.sum() / max(known.sum(), 1), 0)
        total = np.zeros((len(sums), 12))
        offered = np.hstack((known, value, value * value))
        for rows, columns, cosines in blocks_around(places, places, radius_km):
            near = (cosines >= cosine_of(radius_km)) & (rows[:, None] < columns)
            km = np.where(near, EARTH_RADIUS_KM * np.arccos(np.clip(cosines, -1, 1)), 0)
            close = np.flatnonzero(near & (cosines > 1 - 1e-7))  # where the arc cosine is not exact
            a, b = np.unravel_index(close, near.shape)
            km[a, b] = 2 * EARTH_RADIUS_KM * np.arcsin(np.linalg.norm(places[rows[a]] - places[columns[b]], axis=1) / 2)
            k, v = known[rows], value[rows]
            for weights, n, half in ((near.astype(float), 0, 3), (km, 1, 4)):
                count, of_value, of_square = np.split(weights @ offered[columns], 3, axis=1)
                total[n] += (k * count).sum(axis=0)
                total[half] += (v * v * count - 2 * v * of_value + k * of_square).sum(axis=0) / 2
            total[2] += (k * ((km * km) @ known[columns])).sum(axis=0)
        return pd.DataFrame(dict(zip(sums, total))).assign(month=np.arange(1, 13))

    placed = monthly.join(F.broadcast(station_coordinates(stations)), "station")
    fits = (placed.groupBy("year").applyInPandas(compare, ", ".join(f"{c} double" for c in sums) + ", month int")
            .groupBy("month").agg(*(F.sum(c).alias(c) for c in sums)).where("n > 0"))
    spread = F.col("n") * F.col("km_km") - F.col("km") * F.col("km")
    fits = fits.select("month", F.when(spread > 1e-9 * F.col("n") * F.col("km_km"), (F.col("n") * F.col("half_km") - F.col("km") * F.col("half")) / spread).alias("slope"),
                       (F.col("half") / F.col("n")).alias("middle"), (F.col("km") / F.col("n")).alias("km"))
    # Stations never get more alike with distance, and no place differs from itself by less than nothing.
    slope = F.greatest(F.least(F.coalesce("slope", F.lit(0.0)), F.col("middle") / F.col("km")), F.lit(1e-6))
    return fits.select("month", F.greatest(F.col("middle") - slope * F.col("km"), F.lit(0.0)).alias("nugget"), slope.alias("slope"))


def _by_month(year: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the stations of a year in order of their names: places on the unit sphere, and for each month whether they have a mean, and the mean."""
    station, names = pd.factorize(year["station"], sort=True)
    first = np.unique(station, return_index=True)[1]
    known, value = np.zeros((2, len(names), 12))
    known[station, year["month"] - 1], value[station, year["month"] - 1] = 1, year["avg_temp"]
    return on_sphere(*(year[c].to_numpy()[first] for c in ("latitude", "longitude"))), known, value


def _km(lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray) -> np.ndarray:
    half = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def solve(values: np.ndarray, lat: np.ndarray, lon: np.ndarray, km: np.ndarray, nugget: np.ndarray, slope: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimates and their standard errors for many points (rows) with equally many stations each (columns)."""
    points, n = values.shape
    nugget, slope = nugget[:, None], slope[:, None]
    lat, lon = np.radians(lat), np.radians(lon)
    between = _km(lat[:, :, None], lon[:, :, None], lat[:, None], lon[:, None])
    system = np.ones((points, n + 1, n + 1))
    system[:, :n, :n] = nugget[:, None] * ~np.eye(n, dtype=bool) + slope[:, None] * between
    system[:, range(n), range(n)] = -1e-9  # keeps stations at the same place solvable
    system[:, n, n] = 0
    target = np.ones((points, n + 1))
    target[:, :n] = nugget + slope * km
    weights = np.linalg.solve(system, target[:, :, None])[:, :, 0]
    return (weights[:, :n] * values).sum(1), np.sqrt(np.maximum((weights * target).sum(1), 0))


def krige(points: DataFrame, monthly: DataFrame, stations: DataFrame, radius_km: float = 300.0, most_stations: int = 8) -> DataFrame:
    """latitude, longitude, year, month, avg_temp, std_error, n_stations for each of ``points`` (``latitude``, ``longitude``) and each
    month in which a station within ``radius_km`` reported."""
    found = ["avg_temp", "lat", "lon", "distance_km"]

    def nearest(points: pd.DataFrame, year: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(points) and len(year):
            _, known, value = _by_month(year)
            lat, lon = year.drop_duplicates("station").sort_values("station")[["latitude", "longitude"]].to_numpy().T
            for a, b in points[["latitude", "longitude"]].to_numpy():
                km = _km(*np.radians((a, b)), np.radians(lat), np.radians(lon))
                near = np.flatnonzero(km <= radius_km)
                near = near[np.argsort(km[near], kind="stable")]
                for month in np.flatnonzero(known[near].any(axis=0)):
                    chosen = near[known[near, month] > 0][:most_stations]
                    rows.append((a, b, year["year"].iloc[0], month + 1, value[chosen, month], lat[chosen], lon[chosen], km[chosen]))
        return pd.DataFrame(rows, columns=["latitude", "longitude", "year", "month", *found])

    placed = monthly.join(F.broadcast(station_coordinates(stations)), "station")
    asked = points.select("latitude", "longitude").distinct().crossJoin(monthly.select(F.col("year").alias("asked")).distinct())
    lists = (asked.groupBy("asked").cogroup(placed.groupBy("year"))
             .applyInPandas(nearest, "latitude double, longitude double, year int, month int, " + ", ".join(f"{c} array<double>" for c in found))
             .join(F.broadcast(variograms(monthly, stations, radius_km)), "month"))

    def estimate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for n, rows in frame.groupby(frame["avg_temp"].str.len()):
                found, error = solve(*(np.stack(rows[c]) for c in ("avg_temp", "lat", "lon", "distance_km")), rows["nugget"].to_numpy(), rows["slope"].to_numpy())
                yield rows[["latitude", "longitude", "year", "month"]].assign(avg_temp=found, std_error=error, n_stations=n)

    return lists.mapInPandas(estimate, "latitude double, longitude double, year int, month int, avg_temp double, std_error double, n_stations int")


def map_points(stations: DataFrame, step: float = 1.0) -> DataFrame:
    """A regular grid of points, ``step`` degrees apart, over the area of the stations."""
    ends = station_coordinates(stations).agg(*(F.struct(F.floor(F.min(c) / step).alias("a"), F.ceil(F.max(c) / step).alias("b")).alias(c)
                                               for c in ("latitude", "longitude"))).dropna()
    axis = lambda c: F.explode(F.transform(F.sequence(F.col(c)["a"], F.col(c)["b"]), lambda x: x * F.lit(step)))
    return ends.select(axis("latitude").alias("lat"), "longitude").select(F.col("lat").alias("latitude"), axis("longitude").alias("longitude"))
