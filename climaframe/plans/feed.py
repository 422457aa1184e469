"""Jobs over the raw feed: load typed readings, quarantine rejected lines, summarise files, merge into the archive.

Written outputs are keyed by (file, line_no): a rerun appends only lines whose key is not yet in the output, so
running a load twice adds no row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.functions.calendar import month_of, year_of
from climaframe.operators import climate, precipitation, quality
from climaframe.operators.neighbours import CONTRADICTED_READINGS_SQL, with_verdict
from climaframe.operators.selection import in_region
from climaframe.session import run_folder
from climaframe.sources import feed
from climaframe.sources import tables as t
from climaframe.sources.idempotent import append_new
from climaframe.sources.sinks import saved_result, saved_table


def _classified(spark: SparkSession, tables: str) -> DataFrame:
    return feed.classify_lines(t.reading_lines(spark, tables), t.stations(spark, tables))


def _load(spark: SparkSession, tables: str, kind: str, output: str | None) -> DataFrame:
    classified = _classified(spark, tables)
    loaded = feed.loaded_readings(classified, kind)
    output = output or run_folder(spark, f"{kind}-feed")
    append_new(loaded, f"{output}/readings", ["file", "line_no"])
    append_new(feed.quarantine(classified.where(classified.kind == kind)), f"{output}/quarantine", ["file", "line_no"])
    return spark.read.schema(feed.LOADED_SCHEMA).parquet(f"{output}/readings")


def load_temperature_feed(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Typed temperature readings from the feed, after writing them and the quarantine to ``output`` or a new folder."""
    return _load(spark, tables, "temperature", output)


def load_precipitation_feed(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Typed precipitation readings from the feed; negative values are rejected as well."""
    return _load(spark, tables, "precipitation", output)


def quarantine_feed_lines(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Every rejected feed line, whatever its folder, with the first rule it breaks."""
    rejected = feed.quarantine(_classified(spark, tables))
    output = output or run_folder(spark, "quarantine")
    append_new(rejected, output, ["file", "line_no"])
    return spark.read.schema(rejected.schema).parquet(output)


def feed_file_summary(spark: SparkSession, tables: str) -> DataFrame:
    lines = t.reading_lines(spark, tables)
    return feed.file_summary(lines, feed.classify_lines(lines, t.stations(spark, tables)))


def merge_feed_into_temperature_archive(spark: SparkSession, tables: str, archive: str | None = None) -> DataFrame:
    """The temperature archive plus newly loaded feed readings that it does not hold yet.

    With ``archive`` (a Parquet table folder), the new rows are appended to that table; a second run finds them
    present and appends nothing. Without it, the merged archive is written to a new folder.
    """
    new_rows = load_temperature_feed(spark, tables)
    if archive:
        current = spark.read.schema(t.READING_SCHEMA).parquet(archive)
        added = quality.rows_to_add(current, new_rows)
        added.write.mode("append").parquet(archive)
        return spark.read.schema(t.READING_SCHEMA).parquet(archive)
    return saved_table(quality.merge_into_archive(t.temperature_readings(spark, tables), new_rows), None)


def publish_checked_temperature_archive(spark: SparkSession, tables: str, archive: str | None = None, output: str | None = None) -> DataFrame:
    """Take in the feed, check every reading, and publish one trusted value for each station and moment.

    New feed readings are added once (to ``archive``, if given). ``output`` or a new folder receives two tables, written in one go:
    ``table=published``, and ``table=quarantine`` with all other readings and their verdict.
    """
    output = output or run_folder(spark, "checked-archive")
    readings, stations = merge_feed_into_temperature_archive(spark, tables, archive), t.stations(spark, tables)
    table = F.when(F.col("verdict") == "published", "published").otherwise("quarantine")
    return saved_table(with_verdict(readings, stations).withColumn("table", table), output, partition_by=["table"]).drop("table")


def refresh_region_climate_report(spark: SparkSession, tables: str, archives: str | None = None,
                                  output: str | None = None) -> DataFrame:
    """Add the feed's new readings to both archives and publish the region's monthly climate report from them.

    With ``archives`` (a folder of ``temperature_readings.parquet`` and ``precipitation_readings.parquet``), new readings are
    appended there, so a second run adds none. Without it, the enlarged archives are written to the output folder. That folder
    (``output`` or a new one) also receives the readings added, the rejected lines and the report, latest month first.
    """
    output = output or run_folder(spark, "region-report")
    # Stored, since the lines are parsed for the quarantine and for both archives.
    classified = saved_table(_classified(spark, tables), None)
    saved_table(feed.quarantine(classified), f"{output}/quarantine")
    enlarged, added = {}, {}
    for kind in ("temperature", "precipitation"):
        name = f"{kind}_readings"
        current = t.read_table(spark, archives or tables, name)
        # Written before the archive grows: afterwards, nothing would count as new.
        added[kind] = saved_table(quality.rows_to_add(current, feed.loaded_readings(classified, kind)), f"{output}/added/{name}")
        if archives:
            added[kind].write.mode("append").parquet(t.table_path(archives, name))
            enlarged[kind] = t.read_table(spark, archives, name)
        else:
            enlarged[kind] = saved_table(current.unionByName(added[kind]), t.table_path(output, name))
    region = t.region_stations(spark, tables)
    report = region_climate_report(enlarged["temperature"], enlarged["precipitation"],
                                   added["temperature"].unionByName(added["precipitation"]), region)
    return saved_result(report, f"{output}/report", [F.col("year").desc(), F.col("month").desc()])


def region_climate_report(temps: DataFrame, precip: DataFrame, added: DataFrame, region: DataFrame,
                          years: tuple[int, int] = (1993, 2016)) -> DataFrame:
    """year, month, avg_temp, difference from the 1950-1980 baseline, avg_precip and n_added, the number of ``added`` readings
    of the region, for each month with a temperature or precipitation value. What a month lacks is null."""
    warmth = climate.region_monthly_temperature(temps, region, years).join(climate.monthly_baseline(temps, region), "month", "left")
    rain = precipitation.region_monthly_precipitation(precip, region, years)
    news = (in_region(added, region).groupBy(year_of().alias("year"), month_of().alias("month"))
            .agg(F.count("*").alias("n_added")))
    return (warmth.join(rain, ["year", "month"], "full").join(news, ["year", "month"], "left")
            .select("year", "month", "avg_temp", (F.col("avg_temp") - F.col("baseline")).alias("difference"), "avg_precip",
                    F.coalesce("n_added", F.lit(0)).alias("n_added")))


_TEMPERATURES = feed.MERGE_FEED_INTO_TEMPERATURE_ARCHIVE_SQL
_PRECIPITATION = (_TEMPERATURES.replace("temperature_readings", "precipitation_readings")
                  .replace("kind = 'temperature'", "kind = 'precipitation'"))

REGION_CLIMATE_REPORT_SQL = f"""
WITH r AS (SELECT DISTINCT station FROM region_stations),
t AS (SELECT * FROM ({_TEMPERATURES}) SEMI JOIN r USING (station)),
p AS (SELECT * FROM ({_PRECIPITATION}) SEMI JOIN r USING (station)),
days AS (SELECT station, date, (min(value) + max(value)) / 2 AS v FROM t WHERE value IS NOT NULL GROUP BY 1, 2),
warmth AS (SELECT year, month, avg(v) AS avg_temp
           FROM (SELECT year(date) AS year, month(date) AS month, station, avg(v) AS v FROM days GROUP BY 1, 2, 3) GROUP BY 1, 2),
base AS (SELECT month, avg(avg_temp) AS baseline FROM warmth WHERE year BETWEEN 1950 AND 1980 GROUP BY 1),
rain AS (SELECT year, month, avg(v) AS avg_precip
         FROM (SELECT year(date) AS year, month(date) AS month, station, sum(value::DECIMAL(18,6))::DOUBLE AS v
               FROM p WHERE value IS NOT NULL GROUP BY 1, 2, 3) GROUP BY 1, 2),
n AS (SELECT year(date) AS year, month(date) AS month, sum(k) AS n_added
      FROM (SELECT date, 1 AS k FROM t UNION ALL SELECT date, 1 FROM p
            UNION ALL SELECT date, -1 FROM temperature_readings SEMI JOIN r USING (station)
            UNION ALL SELECT date, -1 FROM precipitation_readings SEMI JOIN r USING (station)) GROUP BY 1, 2)
SELECT year::INTEGER AS year, month::INTEGER AS month, avg_temp, avg_temp - baseline AS difference, avg_precip, n_added::BIGINT AS n_added
FROM warmth FULL JOIN rain USING (year, month) LEFT JOIN base USING (month) LEFT JOIN n USING (year, month)
WHERE year BETWEEN 1993 AND 2016
"""

_CONTRADICTED = CONTRADICTED_READINGS_SQL.replace("FROM temperature_readings", "FROM merged")

CHECKED_TEMPERATURE_ARCHIVE_SQL = quality.checked_archive_sql(
    _TEMPERATURES, _CONTRADICTED.replace("WITH s AS", f"WITH merged AS ({_TEMPERATURES}), s AS"))
