"""Climate regions: stations grouped by the course of their temperature over the year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climaframe.operators.climate import station_monthly_temperature
from climaframe.session import enable_checkpoints

MONTHS = [f"m{k}" for k in range(1, 13)]


def yearly_profiles(temps: DataFrame) -> DataFrame:
    """station and twelve columns: its mean temperature in each calendar month. Stations lacking a month are left out."""
    monthly = station_monthly_temperature(temps)
    means = (F.avg(F.when(F.col("month") == k, F.col("avg_temp"))).alias(name) for k, name in enumerate(MONTHS, 1))
    return monthly.groupBy("station").agg(*means).dropna()


def climate_groups(profiles: DataFrame, groups: int = 5) -> DataFrame:
    """station, climate_group (from 1), distance to the group's centre, by k-means.

    Stations start in groups of equal size by their mean temperature, and move until none does. Only the centres reach the
    driver; a station's group follows from them. The start needs all stations in order, one row each.
    """
    enable_checkpoints(profiles.sparkSession)
    profiles = profiles.checkpoint()
    n = profiles.count()
    warmth = sum((F.col(m) for m in MONTHS[1:]), F.col(MONTHS[0])) / len(MONTHS)
    position = F.row_number().over(Window.orderBy(warmth, "station")) - 1
    current = profiles.withColumn("group", (F.floor(groups * position / F.lit(max(n, 1))) + 1).cast("int")).checkpoint()
    group: Column = F.col("group")
    while True:
        found = current.withColumn("now", group).groupBy("now").agg(*(F.avg(m).alias(m) for m in MONTHS)).orderBy("now").collect()
        if not found:
            return current.select("station", F.col("group").alias("climate_group"), F.lit(0.0).alias("distance"))
        nearest = F.array_min(F.array(*(F.struct(
            F.sqrt(sum(((F.col(m) - centre[m]) * (F.col(m) - centre[m]) for m in MONTHS), F.lit(0.0))).alias("distance"),
            F.lit(centre.now).alias("group")) for centre in found)))
        if current.where(nearest["group"] != group).isEmpty():
            return current.select("station", nearest["group"].alias("climate_group"), nearest["distance"].alias("distance"))
        group = nearest["group"]
