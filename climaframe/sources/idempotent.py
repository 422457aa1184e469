"""Idempotent appends to keyed Parquet tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


def unseen_rows(df: DataFrame, path: str, key: list[str]) -> DataFrame:
    """Rows of ``df`` whose key is not yet in the table at ``path`` (all rows when there is no table yet).

    The stored table is only probed: it is semi-joined to the keys of ``df``, and ``df`` is then anti-joined to
    the keys found. The growing table is never the build side of a join, and only its key columns are read.
    """
    spark = df.sparkSession
    try:
        stored = spark.read.parquet(path).select(*key)
    except AnalysisException:
        return df
    found = stored.join(df.select(*key).distinct(), key, "left_semi").distinct()
    return df.join(found, key, "left_anti")


def append_new(df: DataFrame, path: str, key: list[str]) -> None:
    """Append the rows of ``df`` whose key is not yet in the table at ``path`` (creating it if absent).

    Rerunning with the same input appends nothing.
    """
    unseen_rows(df, path, key).write.mode("append").parquet(path)
