"""Archive housekeeping jobs: reports on repeated, conflicting, late and misplaced readings, and rewrites of the
archive (compacted, partitioned by year)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climaframe.operators import quality
from climaframe.session import run_folder
from climaframe.sources import tables as t
from climaframe.sources import text
from climaframe.sources.sinks import saved_table


def duplicate_reading_report(spark: SparkSession, tables: str) -> DataFrame:
    return quality.duplicate_rows(t.temperature_readings(spark, tables))


def conflicting_readings(spark: SparkSession, tables: str) -> DataFrame:
    return quality.conflicting_readings(t.temperature_readings(spark, tables))


def unknown_station_readings(spark: SparkSession, tables: str) -> DataFrame:
    return quality.unknown_station_readings(t.temperature_readings(spark, tables),
                                            t.precipitation_readings(spark, tables), t.stations(spark, tables))


def station_registry_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    return quality.registry_duplicates(t.stations(spark, tables))


def late_arriving_readings(spark: SparkSession, tables: str) -> DataFrame:
    return quality.late_readings(t.temperature_readings(spark, tables))


def readings_outside_service_period(spark: SparkSession, tables: str) -> DataFrame:
    return quality.readings_outside_service(t.temperature_readings(spark, tables),
                                            t.precipitation_readings(spark, tables), t.stations(spark, tables))


def station_data_completeness(spark: SparkSession, tables: str) -> DataFrame:
    return quality.data_completeness(t.temperature_readings(spark, tables))


def region_list_check(spark: SparkSession, tables: str) -> DataFrame:
    return quality.region_list_check(t.region_stations(spark, tables), t.stations(spark, tables))


def compact_temperature_archive(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The archive with re-delivered copies once (earliest arrival), written as Parquet to ``output`` or a new folder.

    Compacting the written table again returns it unchanged.
    """
    result = quality.compact_archive(t.temperature_readings(spark, tables))
    return saved_table(result, output)


def archive_readings_by_year(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The archive with its year column; written partitioned by year so that a year range
    reads only its folders."""
    result = quality.with_year(t.temperature_readings(spark, tables))
    # Ranges split a large year over several tasks, and keep each task to few years.
    return saved_table(result.repartitionByRange("year", "date", "station"), output, partition_by=["year"])


def load_text_archive(spark: SparkSession, files: str, output: str | None = None) -> DataFrame:
    """Load the ``;``-separated files ``temperature_readings``, ``precipitation_readings``, ``stations`` and ``region_stations``
    of a folder into typed tables of the same names, and return all readings with their ``kind``.

    Tables go to ``output`` or to a new folder of this run. A date or number that does not parse fails the job.
    """
    output = output or run_folder(spark, "text-archive")
    saved_table(text.read_archive_stations(spark, f"{files}/stations"), f"{output}/stations.parquet")
    saved_table(text.read_archive_region(spark, f"{files}/region_stations"), f"{output}/region_stations.parquet")
    loaded = [saved_table(text.read_archive_readings(spark, f"{files}/{kind}_readings"), f"{output}/{kind}_readings.parquet")
              .select(F.lit(kind).alias("kind"), "*") for kind in ("temperature", "precipitation")]
    return loaded[0].unionByName(loaded[1])
