"""Readers for the delimited text form of the archives: one record per line, ``;``-separated, no header, no
quoting, positions fixed, extra trailing fields ignored.

Fields are read as text (PERMISSIVE, quoting off, so a ``"`` is an ordinary character) and then typed. A
required field that is missing or does not parse fails the job when it is evaluated, with the offending text in
the message: a silently dropped or nulled reading would change every aggregate downstream. ``NaN`` and
infinities are refused as values, since ``NaN > 10`` is true in Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _read(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    schema = ", ".join(f"{n} string" for n in names)
    return (spark.read.schema(schema).option("sep", ";").option("quote", "").option("header", "false")
            .option("mode", "PERMISSIVE").option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))


def _required(text: Column, typed: Column, what: str) -> Column:
    message = F.concat(F.lit(f"unreadable {what}: "), F.coalesce(text, F.lit("<missing>")))
    return F.when(typed.isNull(), F.raise_error(message)).otherwise(typed)


def _number(col: str) -> Column:
    text = F.col(col)
    typed = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return _required(text, typed, col)


def _date(col: str) -> Column:
    return _required(F.col(col), F.try_to_date(F.col(col), "yyyy-MM-dd"), col)


def _present(col: str) -> Column:
    return _required(F.col(col), F.col(col), col)


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """station, date, time, value, quality from ``station;date;time;value;quality`` lines."""
    raw = _read(spark, path, ["station", "date", "time", "value", "quality"])
    return raw.select(_present("station").alias("station"), _date("date").alias("date"),
                      _present("time").alias("time"), _number("value").alias("value"), F.col("quality"))


def read_temperatures(spark: SparkSession, path: str) -> DataFrame:
    return read_readings(spark, path)


def read_precipitation(spark: SparkSession, path: str) -> DataFrame:
    return read_readings(spark, path)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """station, latitude, longitude from fields 0, 3 and 4 of registry lines (fields 1 and 2 are skipped)."""
    raw = _read(spark, path, ["station", "f1", "f2", "latitude", "longitude"])
    return raw.select(_present("station").alias("station"), _number("latitude").alias("latitude"),
                      _number("longitude").alias("longitude"))


def read_region_stations(spark: SparkSession, path: str) -> DataFrame:
    """station, name from fields 0 and 1 of the region list."""
    raw = _read(spark, path, ["station", "name"])
    return raw.select(_present("station").alias("station"), F.col("name"))


def _fields(spark: SparkSession, path: str) -> DataFrame:
    """Each line as a list of fields, exactly as written; an empty field stays an empty text."""
    return spark.read.text(path).select(F.split("value", ";").alias("f"))


def _typed(field: Column, kind: str) -> Column:
    """An empty field as null; one that does not parse fails the job."""
    typed = field.try_cast(kind)
    return F.when(field == "", None).when(typed.isNull(), F.raise_error(F.concat(F.lit(f"unreadable {kind}: "), field))).otherwise(typed)


def read_archive_readings(spark: SparkSession, path: str) -> DataFrame:
    """station, date, time, value, quality of an archive file; unlike a delivery, it may lack values and quality flags."""
    f = [F.get("f", k) for k in range(5)]
    return _fields(spark, path).select(
        f[0].alias("station"), _required(f[1], _typed(f[1], "date"), "date").alias("date"), f[2].alias("time"),
        _typed(f[3], "double").alias("value"), F.nullif(f[4], F.lit("")).alias("quality"))


def read_archive_stations(spark: SparkSession, path: str) -> DataFrame:
    """station, latitude, longitude from the first, fourth and fifth field."""
    f = [F.get("f", k) for k in range(5)]
    return _fields(spark, path).select(f[0].alias("station"), _typed(f[3], "double").alias("latitude"), _typed(f[4], "double").alias("longitude"))


def read_archive_region(spark: SparkSession, path: str) -> DataFrame:
    """station, name of the region list."""
    return _fields(spark, path).select(F.get("f", 0).alias("station"), F.get("f", 1).alias("name"))
