"""Writers for result folders and tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from climaframe.session import run_folder

_CSV = {"sep": ";", "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_result(df: DataFrame, path: str, order_by: list[Column] | None = None, fmt: str = "csv",
                 mode: str = "errorifexists") -> None:
    """Save a result as a folder of part files, optionally globally sorted.

    A sort is range-partitioned, so part files follow one another in order and no single task holds the whole
    result. CSV output is ``;``-separated with a header; ``read_result`` gives every text back as it was. The default mode
    refuses to overwrite an existing folder.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode(mode)
    if fmt == "csv":
        writer.options(**_CSV).csv(path)
    else:
        writer.format(fmt).save(path)


def read_result(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A CSV folder that ``write_result`` wrote. Texts keep their blanks, quotes and line breaks, and an empty text differs from a
    missing one, which is written as nothing at all."""
    return spark.read.schema(schema).options(**_CSV, multiLine="true", nullValue="\u0000").csv(path)


def saved_result(df: DataFrame, path: str | None, order_by: list[Column]) -> DataFrame:
    """Save a sorted result (to a new folder of this run without ``path``) and return a read of what was written."""
    path = path or run_folder(df.sparkSession, "result")
    write_result(df, path, order_by)
    return read_result(df.sparkSession, path, df.schema)


def saved_table(df: DataFrame, path: str | None, partition_by: list[str] | None = None) -> DataFrame:
    """Save a table (to a new folder of this run without ``path``) and return a read of what was written."""
    path = path or run_folder(df.sparkSession, "table")
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Save a table as Parquet, optionally partitioned by columns (one folder per value)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
