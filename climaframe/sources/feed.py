"""The raw reading feed: delivered ``;``-separated files, one table row per line.

A line is checked in a fixed order and the first failing check names its rejection reason:

1. ``unknown_feed``: the file is in neither the temperature nor the precipitation folder;
2. ``empty``: nothing is left once a leading byte-order mark, a trailing carriage return and blanks are removed;
3. ``too_few_fields``: fewer than five ``;``-separated fields (extra fields are ignored; there is no quoting);
4. ``bad_station``: the station is not one or more ASCII digits (a header or a quoted id lands here);
5. ``bad_date``: not a real calendar date written ``YYYY-MM-DD``;
6. ``bad_time``: not ``HH:MM:SS`` with hour 00-23 and minutes and seconds 00-59;
7. ``bad_value``: not an optional sign, digits and an optional ``.`` with digits (no comma, NaN, infinity or
   exponent); precipitation also rejects negative values;
8. ``bad_quality``: an empty quality flag;
9. ``unknown_station``: well formed, but the station is not in the registry.

Each field is trimmed of ASCII blanks before it is checked. A line delivered more than once counts once, with its
earliest delivery time. All checks are built-in column expressions; the registry lookup is a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEMPERATURE_FOLDER = "temperature-readings/"
PRECIPITATION_FOLDER = "precipitation-readings/"

LOADED_COLUMNS = ["file", "line_no", "station", "date", "time", "value", "quality", "received_at"]
QUARANTINE_COLUMNS = ["file", "line_no", "line", "reason", "received_at"]
LOADED_SCHEMA = ("file string, line_no bigint, station string, date date, time string, value double, "
                 "quality string, received_at timestamp")

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIME = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_VALUE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_STATION = r"^[0-9]+\z"


def _trim_blanks(col: Column) -> Column:
    return F.regexp_replace(col, r"^[ \t]+|[ \t]+\z", "")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """file, line_no, line, received_at: each (file, line_no) once, as first delivered."""
    return (lines.groupBy("file", "line_no")
            .agg(F.min_by("line", "received_at").alias("line"), F.min("received_at").alias("received_at")))


def feed_kind(file: Column) -> Column:
    return (F.when(file.startswith(TEMPERATURE_FOLDER), F.lit("temperature"))
            .when(file.startswith(PRECIPITATION_FOLDER), F.lit("precipitation")))


def classify_lines(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Every (file, line_no) once, with its parsed fields, ``kind`` and ``reason`` (null for a valid line)."""
    first = first_deliveries(lines)
    body = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r\\z", "")
    fields = F.split(body, ";", -1)
    parsed = first.select(
        "file", "line_no", "line", "received_at", feed_kind(F.col("file")).alias("kind"),
        (_trim_blanks(body) == "").alias("is_empty"), F.size(fields).alias("n_fields"),
        *[_trim_blanks(F.coalesce(F.get(fields, i), F.lit(""))).alias(name)
          for i, name in enumerate(["f_station", "f_date", "f_time", "f_value", "f_quality"])])
    known = stations.select(F.col("station").alias("f_station")).distinct().withColumn("registered", F.lit(True))
    parsed = parsed.join(known, "f_station", "left")

    date = F.try_to_date(F.col("f_date"), "yyyy-MM-dd")
    value = F.col("f_value").try_cast("double")
    value_ok = F.col("f_value").rlike(_VALUE) & (F.abs(value) < float("inf")) & ((F.col("kind") != "precipitation") | (value >= 0))
    reason = (F.when(F.col("kind").isNull(), "unknown_feed")
              .when(F.col("is_empty"), "empty")
              .when(F.col("n_fields") < 5, "too_few_fields")
              .when(~F.col("f_station").rlike(_STATION), "bad_station")
              .when(~F.col("f_date").rlike(_DATE) | date.isNull(), "bad_date")
              .when(~F.col("f_time").rlike(_TIME), "bad_time")
              .when(~value_ok, "bad_value")
              .when(F.col("f_quality") == "", "bad_quality")
              .when(F.col("registered").isNull(), "unknown_station"))
    return parsed.select(
        "file", "line_no", "line", "received_at", "kind", reason.alias("reason"),
        F.col("f_station").alias("station"), F.when(reason.isNull(), date).alias("date"),
        F.col("f_time").alias("time"), F.when(reason.isNull(), value).alias("value"),
        F.col("f_quality").alias("quality"))


def loaded_readings(classified: DataFrame, kind: str) -> DataFrame:
    """The valid lines of one feed ('temperature' or 'precipitation') as typed readings."""
    return classified.where(F.col("reason").isNull() & (F.col("kind") == kind)).select(*LOADED_COLUMNS)


def quarantine(classified: DataFrame) -> DataFrame:
    """Every rejected line with its reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def file_summary(lines: DataFrame, classified: DataFrame) -> DataFrame:
    """file, n_lines, n_loaded, n_rejected, n_deliveries, first_received per delivered file."""
    counts = classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("reason").isNull()).alias("n_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("n_rejected"))
    deliveries = (lines.groupBy("file", "received_at").agg(F.count(F.lit(1)).alias("n"))
                  .groupBy("file").agg(F.count(F.lit(1)).alias("n_deliveries"),
                                       F.min("received_at").alias("first_received")))
    return counts.join(deliveries, "file", "inner").select(
        "file", "n_lines", "n_loaded", "n_rejected", "n_deliveries", "first_received")


_FEED_CTE = r"""
WITH first AS (
  SELECT file, line_no, arg_min(line, received_at) AS line, min(received_at) AS received_at
  FROM reading_lines GROUP BY file, line_no),
b AS (
  SELECT *, CASE WHEN starts_with(file, 'temperature-readings/') THEN 'temperature'
                 WHEN starts_with(file, 'precipitation-readings/') THEN 'precipitation' END AS kind,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS body
  FROM first),
f AS (
  SELECT *, string_split(body, ';') AS parts, regexp_replace(body, '^[ \t]+|[ \t]+$', '', 'g') = '' AS is_empty
  FROM b),
t AS (
  SELECT *, len(parts) AS n_fields,
         regexp_replace(coalesce(parts[1], ''), '^[ \t]+|[ \t]+$', '', 'g') AS f_station,
         regexp_replace(coalesce(parts[2], ''), '^[ \t]+|[ \t]+$', '', 'g') AS f_date,
         regexp_replace(coalesce(parts[3], ''), '^[ \t]+|[ \t]+$', '', 'g') AS f_time,
         regexp_replace(coalesce(parts[4], ''), '^[ \t]+|[ \t]+$', '', 'g') AS f_value,
         regexp_replace(coalesce(parts[5], ''), '^[ \t]+|[ \t]+$', '', 'g') AS f_quality
  FROM f),
c AS (
  SELECT *, CASE
    WHEN kind IS NULL THEN 'unknown_feed'
    WHEN is_empty THEN 'empty'
    WHEN n_fields < 5 THEN 'too_few_fields'
    WHEN NOT regexp_full_match(f_station, '[0-9]+') THEN 'bad_station'
    WHEN NOT regexp_full_match(f_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         OR try_strptime(f_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
    WHEN NOT regexp_full_match(f_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN 'bad_time'
    WHEN NOT regexp_full_match(f_value, '[+-]?[0-9]+(\.[0-9]+)?')
         OR (kind = 'precipitation' AND f_value::DOUBLE < 0) THEN 'bad_value'
    WHEN f_quality = '' THEN 'bad_quality'
    WHEN f_station NOT IN (SELECT station FROM stations) THEN 'unknown_station'
  END AS reason
  FROM t)
"""

# DuckDB statements of what the feed jobs return over the raw tables (used as test oracles).
LOAD_TEMPERATURE_FEED_SQL = _FEED_CTE + """
SELECT file, line_no, f_station AS station, f_date::DATE AS date, f_time AS time, f_value::DOUBLE AS value,
       f_quality AS quality, received_at
FROM c WHERE reason IS NULL AND kind = 'temperature'
"""

LOAD_PRECIPITATION_FEED_SQL = LOAD_TEMPERATURE_FEED_SQL.replace("kind = 'temperature'", "kind = 'precipitation'")

QUARANTINE_FEED_LINES_SQL = _FEED_CTE + """
SELECT file, line_no, line, reason, received_at FROM c WHERE reason IS NOT NULL
"""

FEED_FILE_SUMMARY_SQL = _FEED_CTE + """
SELECT c.file, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_loaded,
       count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected, any_value(d.n_deliveries) AS n_deliveries,
       any_value(d.first_received) AS first_received
FROM c JOIN (SELECT file, count(DISTINCT received_at) AS n_deliveries, min(received_at) AS first_received
             FROM reading_lines GROUP BY file) d ON c.file = d.file
GROUP BY c.file
"""

STREAM_FEED_INGEST_RESTARTABLE_SQL = _FEED_CTE + """
SELECT kind AS feed, file, line_no, f_station AS station, f_date::DATE AS date, f_time AS time,
       f_value::DOUBLE AS value, f_quality AS quality, received_at
FROM c WHERE reason IS NULL
"""

MERGE_FEED_INTO_TEMPERATURE_ARCHIVE_SQL = _FEED_CTE + """,
fresh AS (SELECT f_station AS station, f_date::DATE AS date, f_time AS time, f_value::DOUBLE AS value,
                 f_quality AS quality, min(received_at) AS received_at
          FROM c WHERE reason IS NULL AND kind = 'temperature' GROUP BY 1, 2, 3, 4, 5)
SELECT station, date, time, value, quality, received_at FROM temperature_readings
UNION ALL
SELECT * FROM fresh f WHERE NOT EXISTS (
  SELECT 1 FROM temperature_readings a
  WHERE a.station IS NOT DISTINCT FROM f.station AND a.date IS NOT DISTINCT FROM f.date
    AND a.time IS NOT DISTINCT FROM f.time AND a.value IS NOT DISTINCT FROM f.value
    AND a.quality IS NOT DISTINCT FROM f.quality)
"""
