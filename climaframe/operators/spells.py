"""Spells: runs of consecutive calendar days on which something holds at a station.

Readings are first reduced to one row for each station and day, so a run is found among at most the days of the archive, however
often a station reports. Any day without the property ends a run; the end of a month or year does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climaframe.functions.calendar import restrict_years
from climaframe.functions.exact import exact_literal
from climaframe.operators.precipitation import daily_totals_exact


def with_run(days: DataFrame) -> DataFrame:
    """``days`` (``station`` and ``date``, each pair once) with ``run``, a date that all days of one run share."""
    # Along a run, the date and the position among the station's days grow together.
    position = F.row_number().over(Window.partitionBy("station").orderBy("date"))
    return days.withColumn("run", F.date_sub("date", position))


def warm_spells(temps: DataFrame, years: tuple[int, int] = (1950, 2014), degrees: float = 10.0, least_days: int = 5) -> DataFrame:
    """station, first_date, last_date, n_days, max_temp of each run of at least ``least_days`` days with a reading above
    ``degrees``."""
    warm = restrict_years(temps, *years).where(F.col("value") > degrees).groupBy("station", "date").agg(F.max("value").alias("highest"))
    spells = with_run(warm).groupBy("station", "run").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").cast("int").alias("n_days"),
        F.max("highest").alias("max_temp"))
    return spells.where(F.col("n_days") >= least_days).drop("run")


def _days_of_spells(days: DataFrame, least_days: int, name: str) -> DataFrame:
    """The days of each long enough run, with its first and last day."""
    whole = Window.partitionBy("station", "run")
    return (with_run(days).select("station", "date", F.min("date").over(whole).alias(f"{name}_from"), F.max("date").over(whole).alias(f"{name}_to"))
            .where(F.datediff(f"{name}_to", f"{name}_from") + 1 >= least_days))


def dry_frost_spells(temps: DataFrame, precip: DataFrame, least_days: int = 3, dry_below: float = 1.0) -> DataFrame:
    """station, frost_from, frost_to, dry_from, dry_to, n_common_days for each frost spell and dry spell that meet.

    Spells are joined by their days, not compared with each other, so the work grows with the days only.
    """
    frost = temps.where(F.col("value") < 0).select("station", "date").distinct()
    dry = daily_totals_exact(precip).where(F.col("total") < exact_literal(dry_below)).select("station", "date")
    common = _days_of_spells(frost, least_days, "frost").join(_days_of_spells(dry, least_days, "dry"), ["station", "date"])
    return common.groupBy("station", "frost_from", "frost_to", "dry_from", "dry_to").agg(F.count("*").cast("int").alias("n_common_days"))


def _runs_sql(days: str) -> str:
    return f"SELECT *, date - CAST(row_number() OVER (PARTITION BY station ORDER BY date) AS INTEGER) AS run FROM ({days})"


# DuckDB statements of what each operator returns over the raw tables (used as test oracles).
WARM_SPELLS_SQL = f"""
SELECT station, min(date) AS first_date, max(date) AS last_date, count(*)::INTEGER AS n_days, max(v) AS max_temp
FROM ({_runs_sql('''SELECT station, date, max(value) AS v FROM temperature_readings
      WHERE value > 10 AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' GROUP BY 1, 2''')})
GROUP BY station, run HAVING count(*) >= 5
"""

DRY_FROST_SPELLS_SQL = f"""
WITH f AS (SELECT station, min(date) AS a, max(date) AS b FROM ({_runs_sql(
    "SELECT DISTINCT station, date FROM temperature_readings WHERE value < 0")}) GROUP BY station, run HAVING count(*) >= 3),
d AS (SELECT station, min(date) AS a, max(date) AS b FROM ({_runs_sql(
    "SELECT station, date FROM precipitation_readings WHERE value IS NOT NULL GROUP BY 1, 2 HAVING sum(value::DECIMAL(18,6)) < 1")})
      GROUP BY station, run HAVING count(*) >= 3)
SELECT f.station, f.a AS frost_from, f.b AS frost_to, d.a AS dry_from, d.b AS dry_to,
       (least(f.b, d.b) - greatest(f.a, d.a) + 1)::INTEGER AS n_common_days
FROM f JOIN d ON f.station = d.station AND f.a <= d.b AND d.a <= f.b
"""
