"""Typed readers for the archive tables.

Every table is read with a declared schema, so nothing is inferred from the data and a changed file fails loudly.
Readers return lazy DataFrames: filters and column choices made later reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

READING_SCHEMA = ("station string, date date, time string, value double, quality string, "
                  "received_at timestamp")

SCHEMAS = {
    "temperature_readings": READING_SCHEMA,
    "precipitation_readings": READING_SCHEMA,
    "stations": ("station string, name string, height double, latitude double, longitude double, "
                 "readings_from date, readings_to date, elevation double"),
    "region_stations": "station string, name string",
    "reading_lines": "file string, line_no bigint, line string, received_at timestamp",
    "forecast_requests": ("request_id bigint, latitude double, longitude double, target_date date, "
                          "requested_at timestamp"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one named table from a folder of Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def temperature_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "temperature_readings")


def precipitation_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "precipitation_readings")


def stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stations")


def region_stations(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "region_stations")


def reading_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "reading_lines")


def forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_requests")


def year_partitioned_readings(spark: SparkSession, path: str) -> DataFrame:
    """A reading archive stored partitioned by year (one ``year=...`` folder per year), with its ``year`` column.

    Operators that restrict years filter this column as well as the date, so only the folders of the years asked
    for are listed and read.
    """
    return spark.read.schema(READING_SCHEMA + ", year int").parquet(path)
