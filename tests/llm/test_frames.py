"""Helpers of the corpus operators."""

import numpy as np
import pytest

from climaframe.llm.frames import array_total


def test_array_total_needs_no_second_python_worker(spark, monkeypatch):
    df = spark.createDataFrame([(np.arange(4).tobytes(),)] * 7, "counts binary").repartition(5)
    # An RDD of rows would go through a worker of its own in the tasks that make the arrays.
    monkeypatch.setattr(type(df), "rdd", property(lambda self: pytest.fail("rows went to a second worker")))
    assert array_total(df).tolist() == [0, 7, 14, 21]
    assert array_total(df, np.int64, lambda total: np.minimum(total, 9).astype(np.uint8)).tolist() == [0, 7, 9, 9]
    assert array_total(df.limit(0)) is None
