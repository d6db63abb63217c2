"""Jobs that run user code over the number feed.

``udf_scalar`` applies a user mapping (double the number, declared as a
64-bit result) and a user predicate (the number is even) as vectorised
functions. ``udf_lifecycle`` applies a mapping that needs a per-task resource
and job parameters: a scaler is opened once per task with the job's factor
and offset, counts the rows it served and is closed when the task ends.
"""

from __future__ import annotations

import contextlib

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from keyedflow.operators.udfs import map_with_lifecycle, predicate_udf, scalar_udf
from keyedflow.plans.lines import numbers


def _double(s: pd.Series) -> pd.Series:
    return s.astype("int64") * 2


def _is_even(s: pd.Series) -> pd.Series:
    return s % 2 == 0


def udf_scalar(spark: SparkSession, base: str) -> DataFrame:
    """Per valid number: the user mapping's result and whether the user predicate accepts it."""
    double = scalar_udf(_double, "bigint")
    even = predicate_udf(_is_even)
    return numbers(spark, base).select("seq", "num", double("num").alias("mapped"),
                                       even("num").alias("accepted"))


class Scaler:
    """A per-task resource: scales numbers by a factor and adds an offset."""

    def __init__(self, factor: int, offset: int):
        self.factor, self.offset, self.rows = factor, offset, 0
        self.open = True

    def apply(self, values: pd.Series) -> pd.Series:
        self.rows += len(values)
        return values.astype("int64") * self.factor + self.offset

    def close(self) -> None:
        self.open = False


@contextlib.contextmanager
def open_scaler(params: dict):
    scaler = Scaler(int(params["factor"]), int(params["offset"]))
    try:
        yield scaler
    finally:
        scaler.close()


def _scale(scaler: Scaler, pdf: pd.DataFrame, params: dict) -> pd.DataFrame:
    return pd.DataFrame({"seq": pdf["seq"], "num": pdf["num"], "value": scaler.apply(pdf["num"])})


def udf_lifecycle(spark: SparkSession, base: str, factor: int = 3, offset: int = 1) -> DataFrame:
    """Per valid number: ``num * factor + offset`` from a scaler opened once per task."""
    rows = numbers(spark, base).select("seq", "num")
    return map_with_lifecycle(rows, open_scaler, _scale, "seq long, num int, value long",
                              {"factor": factor, "offset": offset})

