"""A stored table in parts (such as days) that can be rebuilt while it is read.

A rebuild writes the new rows of its parts to a folder of its own and then one set
of ledger rows, from which on readers see the new parts. A rebuild that fails
before that leaves the table as it was, and one that is repeated gives the same
table. Replaced parts stay on disk until their owner clears them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keyedflow.sources.tables import read_if_present

LEDGER = "version bigint, attempt string, part string"


@dataclass
class PartedTable:
    """Rows under ``path``, stored in one folder per value of column ``part``; one job at a time may rebuild it."""

    spark: SparkSession
    path: str
    part: str

    def _ledger(self) -> DataFrame | None:
        return read_if_present(self.spark, f"{self.path}/ledger", LEDGER)

    def replace(self, rows: DataFrame, parts: Sequence[str] | None = None) -> None:
        """Put ``rows`` in place of the named parts, or of the whole table.

        Parts are named by their value as text. Those without new rows become empty.
        """
        if parts is not None:
            rows = rows.where(F.col(self.part).cast("string").isin(list(parts)))
        attempt = uuid.uuid4().hex
        rows.write.partitionBy(self.part).parquet(f"{self.path}/rows/attempt={attempt}")
        ledger = self._ledger()
        version = 1 + (ledger.agg(F.max("version")).first()[0] if ledger is not None else 0)
        # A row without a part is a new beginning of the whole table.
        named = [(version, attempt, p) for p in ([None] if parts is None else parts)]
        self.spark.createDataFrame(named, LEDGER).coalesce(1).write.mode("append").parquet(f"{self.path}/ledger")

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The present rows; filters on the part column skip the folders of other parts.

        A table that may have no rows at all can only be read with its ``schema``.
        """
        ledger = self._ledger()
        if ledger is None:
            raise FileNotFoundError(f"no table at {self.path}")
        entries = sorted(tuple(e) for e in ledger.where(F.col("version") >= ledger.where("part IS NULL").agg(
            F.coalesce(F.max("version"), F.lit(0))).first()[0]).collect())
        latest = {part: attempt for _, attempt, part in entries if part is not None}
        whole = next((attempt for _, attempt, part in entries if part is None), None)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(StructType([*schema.fields, StructField("attempt", StringType())]))
        rows = reader.parquet(f"{self.path}/rows")
        part = F.coalesce(F.col(self.part).cast("string"), F.lit(""))
        shown = (F.col("attempt") == F.lit(whole)) & ~part.isin(list(latest)) if whole else F.lit(False)
        for name, attempt in latest.items():
            shown = shown | (F.col("attempt") == F.lit(attempt)) & (part == F.lit(name))
        return rows.where(shown).drop("attempt")
