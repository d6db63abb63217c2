"""Small literal inputs: values with their position, and integer ranges.

For examples and tests; jobs over real data read tables or streams.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_values(spark: SparkSession, values: Iterable, value_type: str = "string",
                name: str = "value") -> DataFrame:
    """Rows ``(seq, value)``, where ``seq`` is each value's position (its arrival order)."""
    rows = [(i, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"seq bigint, {name} {value_type}")


def sequence(spark: SparkSession, first: int, last: int, num_partitions: int | None = None) -> DataFrame:
    """The integers ``first..last``, both ends included, generated in parallel."""
    return spark.range(first, last + 1, numPartitions=num_partitions).select(F.col("id").alias("value"))
