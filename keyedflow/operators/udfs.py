"""User functions: scalar mappings and predicates, and mappings with a task lifecycle.

Prefer a column expression; when user code is needed, it runs on Arrow
batches (``pandas_udf`` / ``mapInPandas``), never one row per call across the
JVM boundary.
"""

from __future__ import annotations

import contextlib
from typing import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType


def scalar_udf(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a vectorised user mapping ``Series -> Series`` with its declared result type."""
    return F.pandas_udf(fn, return_type)


def predicate_udf(fn: Callable[[pd.Series], pd.Series]) -> Callable[..., Column]:
    """Wrap a vectorised user predicate; rows where it is not true are filtered out by ``where``."""
    return F.pandas_udf(fn, BooleanType())


def map_with_lifecycle(df: DataFrame, open_resource: Callable[[dict], contextlib.AbstractContextManager],
                       fn: Callable[[object, pd.DataFrame, dict], pd.DataFrame],
                       schema: str, params: dict | None = None) -> DataFrame:
    """Apply ``fn(resource, batch, params)`` with a resource opened once per task.

    ``open_resource(params)`` returns a context manager: it is entered before
    the task's first batch (setup, e.g. opening a client) and exited after its
    last (teardown), also when the task fails. ``params`` are job parameters,
    shipped to every task with the closure.
    """
    params = dict(params or {})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with open_resource(params) as resource:
            for pdf in batches:
                yield fn(resource, pdf, params)

    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, udtf_class, args: Sequence[str], return_type: str,
             use_arrow: bool = True) -> DataFrame:
    """Apply a user function that emits 0..n rows per input row (a Python UDTF).

    ``udtf_class`` has ``eval(self, *args)`` yielding tuples of
    ``return_type``; each input row is joined laterally with the rows its call
    yields, so a row that yields nothing disappears. Arrow batches carry rows
    to and from Python. Prefer ``explode`` / ``posexplode`` of a built-in
    expression where one exists.
    """
    fn = F.udtf(udtf_class, returnType=return_type, useArrow=use_arrow)
    return df.lateralJoin(fn(*[F.col(a).outer() for a in args]))
