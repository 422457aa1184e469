"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from climaframe.session import enable_checkpoints, shared_root


#: Texts are sent to Python in batches of about this size, whatever their lengths; else 10,000 rows would be one batch.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder, so lost executors cost no rerun. From then on, the
    session sends bounded batches to Python, unless it has a bound of its own."""
    spark = df.sparkSession
    enable_checkpoints(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name of its own for this run under the shared folder."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def boxed(rows: DataFrame) -> DataFrame:
    """``rows`` as one column, ``row``, so that columns added beside it clash with none of theirs. ``select("row.*")`` undoes it."""
    return rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))


def small_side(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """``rows`` (a few numbers each) with a broadcast hint if there are at most ``most``; more are shuffled like any side."""
    return F.broadcast(rows) if rows.count() <= most else rows


def array_total(df: DataFrame, kind: type = np.int64, finish: Callable[[np.ndarray], np.ndarray] = np.asarray) -> np.ndarray | None:
    """The element-wise sum of the arrays (of ``kind``) in the only (binary) column of ``df``, after ``finish``; None without
    rows. The tasks add up in two steps, so the driver gets a single array. No task needs a second Python worker beside the one
    that makes its arrays: idle workers keep their memory for a while, also when the next operator needs it."""

    def added(last: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                for value in batch.column(0):
                    own = np.frombuffer(value.as_buffer(), kind)
                    total = own.copy() if total is None else np.add(total, own, out=total)
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array([(finish(total) if last else total).tobytes()], pa.binary())], ["total"])
        return add

    middle = math.ceil(math.sqrt(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    sums = df.repartition(middle).mapInArrow(added(False), "total binary")
    total = sums.repartition(1).mapInArrow(added(True), "total binary").collect()
    return np.frombuffer(total[0].total, finish(np.zeros(1, kind)).dtype) if total else None
