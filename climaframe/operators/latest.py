"""What stations last measured before a day (as-of join)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaframe.operators.near import near_stations
from climaframe.operators.selection import dealt_out


def latest_readings(requests: DataFrame, temps: DataFrame, stations: DataFrame, radius_km: float = 100.0) -> DataFrame:
    """request_id, station, distance_km, date, time, value, age_days: for each request and station around its point, the station's
    last reading dated before the target date.

    Readings are reduced to the last one of each day, and requests to the days they ask a station about. One pass over a
    station's days then answers all of them, so neither a busy station nor many requests for one place make a large task. Readings
    are dealt out by day before they are reduced, as picking the last one sorts them: a task sorts its days, not a whole file.
    """
    near = near_stations(requests.select("request_id", "latitude", "longitude", "target_date"), stations, radius_km)
    asked = near.select("station", F.col("target_date").alias("day")).distinct()
    latest = F.max(F.struct("time", "received_at", "value")).alias("latest")
    # At most one row per registered station, so no station's readings have to meet in one task.
    around = F.broadcast(asked.select("station").distinct())
    measured = (temps.where(F.col("value").isNotNull()).select("station", "date", "time", "received_at", "value")
                .join(around, "station", "left_semi"))
    days = (dealt_out(measured, temps.count(), "station", "date").groupBy("station", "date").agg(latest)
            .select("station", F.col("date").alias("day"), F.struct("date", "latest.time", "latest.value").alias("found")))
    # On its own day, a question comes before the readings.
    timeline = days.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
    until = Window.partitionBy("station").orderBy("day", F.col("asked").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    answers = (timeline.withColumn("found", F.last("found", ignorenulls=True).over(until)).where(F.col("asked") & F.col("found").isNotNull())
               .select("station", F.col("day").alias("target_date"), "found"))
    return near.join(answers, ["station", "target_date"]).select(
        "request_id", "station", "distance_km", "found.date", "found.time", "found.value",
        F.datediff("target_date", "found.date").cast("int").alias("age_days"))


# DuckDB statement of what the operator returns over the raw tables (used as a test oracle).
LATEST_READINGS_SQL = """
WITH s AS (SELECT DISTINCT station, latitude, longitude FROM stations),
n AS (SELECT * FROM (SELECT r.request_id, r.target_date, s.station, 2 * 6367 * asin(sqrt(
        pow(sin((radians(s.latitude) - radians(r.latitude)) / 2), 2) + cos(radians(r.latitude)) * cos(radians(s.latitude))
        * pow(sin((radians(s.longitude) - radians(r.longitude)) / 2), 2))) AS distance_km
      FROM forecast_requests r CROSS JOIN s) WHERE distance_km <= 100)
SELECT n.request_id, n.station, n.distance_km, t.date, t.time, t.value, (n.target_date - t.date)::INTEGER AS age_days
FROM n JOIN temperature_readings t ON n.station = t.station AND t.date < n.target_date AND t.value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY n.request_id, n.station ORDER BY t.date DESC, t.time DESC, t.received_at DESC, t.value DESC) = 1
"""
