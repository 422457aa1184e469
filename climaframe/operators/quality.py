"""Archive housekeeping: repeated and conflicting rows, unknown stations, service periods, completeness,
compaction and idempotent merges.

Row equality treats nulls as equal (Spark grouping already does). Reports aggregate the big archive first and
join the result to the registry afterwards, so joins see one row per key rather than one per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climaframe.functions.calendar import utc_date, year_of
from climaframe.operators.selection import dealt_out

ROW_COLUMNS = ["station", "date", "time", "value", "quality", "received_at"]
READING_KEY = ["station", "date", "time", "value", "quality"]


def duplicate_rows(temps: DataFrame) -> DataFrame:
    """The six columns and n_copies of every archive row that occurs two or more times."""
    return (temps.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") >= 2))


def conflicting_readings(temps: DataFrame) -> DataFrame:
    """station, date, time, n_values, n_rows, min_value, max_value for slots holding different values.

    Counted in two hash aggregations, (slot, value) and then slot, rather than with a distinct aggregate.
    """
    per_value = (temps.where(F.col("value").isNotNull()).groupBy("station", "date", "time", "value")
                 .agg(F.count(F.lit(1)).alias("n")))
    slots = per_value.groupBy("station", "date", "time").agg(
        F.count(F.lit(1)).alias("n_values"), F.sum("n").alias("n_rows"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    return slots.where(F.col("n_values") >= 2)


def _kind_counts(temps: DataFrame, precip: DataFrame) -> DataFrame:
    t = temps.groupBy("station").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("kind", F.lit("temperature"))
    p = precip.groupBy("station").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("kind", F.lit("precipitation"))
    return t.unionByName(p)


def unknown_station_readings(temps: DataFrame, precip: DataFrame, stations: DataFrame) -> DataFrame:
    """kind, station, n_rows for archive stations that have no registry row."""
    known = stations.select("station").distinct()
    return _kind_counts(temps, precip).join(known, "station", "left_anti").select("kind", "station", "n_rows")


def registry_duplicates(stations: DataFrame) -> DataFrame:
    """station, n_rows, conflicting for stations listed more than once in the registry."""
    variants = stations.groupBy(*stations.columns).agg(F.count(F.lit(1)).alias("n"))
    per_station = variants.groupBy("station").agg(F.sum("n").alias("n_rows"),
                                                  (F.count(F.lit(1)) > 1).alias("conflicting"))
    return per_station.where(F.col("n_rows") >= 2)


def late_readings(temps: DataFrame, max_delay_days: int = 30) -> DataFrame:
    """Readings that reached the archive more than ``max_delay_days`` days (UTC calendar days) after their date."""
    delay = F.datediff(utc_date("received_at"), F.col("date")).cast("int")
    return (temps.select("station", "date", "time", "value", "received_at", delay.alias("delay_days"))
            .where(F.col("delay_days") > max_delay_days))


def service_periods(stations: DataFrame) -> DataFrame:
    """station, start, end: one period per station (identical repeated rows count once; a null end is open)."""
    return stations.groupBy("station").agg(
        F.min("readings_from").alias("start"),
        F.when(F.count_if(F.col("readings_to").isNull()) > 0, F.lit(None).cast("date"))
        .otherwise(F.max("readings_to")).alias("end"))


def readings_outside_service(temps: DataFrame, precip: DataFrame, stations: DataFrame) -> DataFrame:
    """kind, station, n_rows, first_date, last_date of readings dated outside their station's service period.

    Readings are first reduced to (kind, station, date) counts, so the join with the registry sees at most one
    row per station-day.
    """
    days = (temps.groupBy("station", "date").agg(F.count(F.lit(1)).alias("n")).withColumn("kind", F.lit("temperature"))
            .unionByName(precip.groupBy("station", "date").agg(F.count(F.lit(1)).alias("n"))
                         .withColumn("kind", F.lit("precipitation"))))
    periods = service_periods(stations)
    outside = (F.col("date") < F.col("start")) | (F.col("end").isNotNull() & (F.col("date") > F.col("end")))
    return (days.join(periods, "station", "inner").where(outside).groupBy("kind", "station")
            .agg(F.sum("n").alias("n_rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")))


def data_completeness(temps: DataFrame) -> DataFrame:
    """station, year, n_rows, n_distinct_rows, n_null_values, n_days, n_suspect per station-year."""
    rows = temps.groupBy(*ROW_COLUMNS).agg(F.count(F.lit(1)).alias("c"))
    days = rows.groupBy("station", year_of().alias("year"), "date").agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("d"),
        F.sum(F.when(F.col("value").isNull(), F.col("c")).otherwise(0)).alias("nulls"),
        F.max(F.col("value").isNotNull().cast("int")).alias("has_value"),
        F.sum(F.when(F.col("quality") == "Y", F.col("c")).otherwise(0)).alias("suspect"))
    return days.groupBy("station", "year").agg(
        F.sum("c").alias("n_rows"), F.sum("d").alias("n_distinct_rows"), F.sum("nulls").alias("n_null_values"),
        F.sum("has_value").cast("bigint").alias("n_days"), F.sum("suspect").alias("n_suspect"))


def compact_archive(temps: DataFrame) -> DataFrame:
    """One row per distinct (station, date, time, value, quality) with its earliest received_at.

    Few readings are copies, so they are dealt out before they are grouped: a task that reads a large file would otherwise
    hold nearly all of its readings as groups.
    """
    return (dealt_out(temps, temps.count(), *READING_KEY).groupBy(*READING_KEY).agg(F.min("received_at").alias("received_at"))
            .select(*ROW_COLUMNS))


def with_year(temps: DataFrame) -> DataFrame:
    """Every archive row plus its calendar year, the partition column of the year-partitioned archive."""
    return temps.select(*ROW_COLUMNS, year_of().alias("year"))


def _matching_key(other: DataFrame, prefix: str):
    """Null-safe equality of READING_KEY against the same columns of ``other`` renamed with a prefix."""
    renamed = other.select(*[F.col(c).alias(prefix + c) for c in READING_KEY])
    cond = None
    for c in READING_KEY:
        term = F.col(c).eqNullSafe(F.col(prefix + c))
        cond = term if cond is None else cond & term
    return renamed, cond


def rows_to_add(archive: DataFrame, new_rows: DataFrame) -> DataFrame:
    """New readings not yet in the archive, once per (station, date, time, value, quality), earliest arrival.

    The archive is only probed: its readings of the days that new ones are from (at most one row per day of the calendar) are
    semi-joined to the (small) set of new keys, and the new rows are then anti-joined to the keys found. So the archive is
    scanned, but never the build side of a join, and its other days are not shuffled.
    """
    fresh = new_rows.groupBy(*READING_KEY).agg(F.min("received_at").alias("received_at"))
    keys, cond = _matching_key(fresh, "k_")
    days = F.broadcast(new_rows.select(F.col("date").alias("new_date")).distinct())
    of_days = archive.select(*READING_KEY).join(days, F.col("date").eqNullSafe(F.col("new_date")), "left_semi")
    present = of_days.join(keys, cond, "left_semi").distinct()
    found, cond = _matching_key(present, "p_")
    return fresh.join(found, cond, "left_anti").select(*ROW_COLUMNS)


def merge_into_archive(archive: DataFrame, new_rows: DataFrame) -> DataFrame:
    """The archive unchanged (duplicates kept) plus the rows that ``rows_to_add`` finds."""
    return archive.select(*ROW_COLUMNS).unionByName(rows_to_add(archive, new_rows))


def region_list_check(region: DataFrame, stations: DataFrame) -> DataFrame:
    """station, n_listed, n_names, in_registry for listed stations that are repeated or unregistered."""
    per_name = region.groupBy("station", "name").agg(F.count(F.lit(1)).alias("n"))
    listed = per_name.groupBy("station").agg(F.sum("n").alias("n_listed"), F.count(F.lit(1)).alias("n_names"))
    known = stations.select("station").distinct().withColumn("in_registry", F.lit(True))
    checked = listed.join(known, "station", "left").withColumn("in_registry", F.coalesce("in_registry", F.lit(False)))
    return (checked.where((F.col("n_listed") > 1) | ~F.col("in_registry"))
            .select("station", "n_listed", "n_names", "in_registry"))


# DuckDB statements of what each operator returns over the raw tables (used as test oracles).
DUPLICATE_READING_REPORT_SQL = """
SELECT station, date, time, value, quality, received_at, count(*) AS n_copies
FROM temperature_readings GROUP BY ALL HAVING count(*) >= 2
"""

CONFLICTING_READINGS_SQL = """
SELECT station, date, time, count(DISTINCT value) AS n_values, count(*) AS n_rows, min(value) AS min_value,
       max(value) AS max_value
FROM temperature_readings WHERE value IS NOT NULL GROUP BY 1, 2, 3 HAVING count(DISTINCT value) >= 2
"""

UNKNOWN_STATION_READINGS_SQL = """
SELECT kind, station, count(*) AS n_rows FROM (
  SELECT 'temperature' AS kind, station FROM temperature_readings
  UNION ALL SELECT 'precipitation', station FROM precipitation_readings)
WHERE station NOT IN (SELECT station FROM stations) GROUP BY 1, 2
"""

STATION_REGISTRY_DUPLICATES_SQL = """
WITH v AS (SELECT station, count(*) AS n_variants FROM (SELECT DISTINCT * FROM stations) GROUP BY station)
SELECT s.station, count(*) AS n_rows, any_value(v.n_variants) > 1 AS conflicting
FROM stations s JOIN v ON s.station = v.station GROUP BY s.station HAVING count(*) >= 2
"""

LATE_ARRIVING_READINGS_SQL = """
SELECT station, date, time, value, received_at, (CAST(received_at AS DATE) - date)::INTEGER AS delay_days
FROM temperature_readings WHERE (CAST(received_at AS DATE) - date) > 30
"""

READINGS_OUTSIDE_SERVICE_PERIOD_SQL = """
WITH p AS (SELECT station, min(readings_from) AS s,
                  CASE WHEN count(*) > count(readings_to) THEN NULL ELSE max(readings_to) END AS e
           FROM stations GROUP BY station),
r AS (SELECT 'temperature' AS kind, station, date FROM temperature_readings
      UNION ALL SELECT 'precipitation', station, date FROM precipitation_readings)
SELECT kind, r.station, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date
FROM r JOIN p ON r.station = p.station WHERE date < s OR (e IS NOT NULL AND date > e) GROUP BY 1, 2
"""

STATION_DATA_COMPLETENESS_SQL = """
WITH d AS (SELECT station, year(date)::INTEGER AS year, count(*) AS n_distinct_rows
           FROM (SELECT DISTINCT * FROM temperature_readings) GROUP BY 1, 2)
SELECT t.station, year(date)::INTEGER AS year, count(*) AS n_rows, any_value(d.n_distinct_rows) AS n_distinct_rows,
       count(*) FILTER (WHERE value IS NULL) AS n_null_values,
       count(DISTINCT date) FILTER (WHERE value IS NOT NULL) AS n_days,
       count(*) FILTER (WHERE quality = 'Y') AS n_suspect
FROM temperature_readings t JOIN d ON t.station = d.station AND year(t.date) = d.year GROUP BY 1, 2
"""

COMPACT_TEMPERATURE_ARCHIVE_SQL = """
SELECT station, date, time, value, quality, min(received_at) AS received_at
FROM temperature_readings GROUP BY 1, 2, 3, 4, 5
"""

ARCHIVE_READINGS_BY_YEAR_SQL = """
SELECT station, date, time, value, quality, received_at, year(date)::INTEGER AS year FROM temperature_readings
"""

REGION_LIST_CHECK_SQL = """
SELECT station, count(*) AS n_listed, count(DISTINCT name) AS n_names,
       station IN (SELECT station FROM stations) AS in_registry
FROM region_stations GROUP BY station
HAVING count(*) > 1 OR NOT (station IN (SELECT station FROM stations))
"""


def checked_archive_sql(readings: str, contradicted: str) -> str:
    """The verdicts over a statement that gives all readings and one that lists the contradicted ones."""
    return f"""
WITH r AS ({readings}), x AS (SELECT DISTINCT station, date, time, value FROM ({contradicted})),
j AS (SELECT r.*, CASE WHEN r.value IS NULL THEN 'no value' WHEN r.station NOT IN (SELECT station FROM stations) THEN 'unknown station'
                       WHEN x.station IS NOT NULL THEN 'contradicted' END AS fault
      FROM r LEFT JOIN x ON r.station = x.station AND r.date = x.date AND r.time = x.time AND r.value = x.value)
SELECT station, date, time, value, quality, received_at, coalesce(fault, CASE WHEN row_number() OVER (
         PARTITION BY station, date, time, fault IS NULL ORDER BY received_at DESC, value DESC, quality ASC NULLS LAST) = 1 THEN 'published' ELSE 'superseded' END) AS verdict
FROM j
"""
