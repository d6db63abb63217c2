"""Keyed upserts into a database table, optionally one transaction per micro-batch.

Each micro-batch is reduced to one row per key and written in parallel by the
executors to a staging table with Spark's JDBC writer; a single ``MERGE``
statement then moves it into the target. In transactional mode the merge and
a ledger row ``(query_id, batch_id)`` commit together, and a batch whose
ledger row exists is skipped, so a replayed micro-batch is never applied
twice; a failure rolls the transaction back and the batch is redone.

The merge statement runs over one JDBC connection opened on the Spark driver
(it moves no rows; the database does the work). The ``MERGE`` form is the
SQL-standard one; pass ``merge_sql``, with ``{staging}`` for the staging table,
for a database that spells upserts differently. A JDBC driver for the database must be on Spark's classpath.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from hashlib import sha256
from typing import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from keyedflow.sinks.keyed_store import one_row_per_key, running_query_id


@dataclass
class JdbcUpsertSink:
    spark: SparkSession
    url: str
    table: str
    keys: Sequence[str]
    values: Sequence[str]
    properties: dict = field(default_factory=dict)
    ledger_table: str | None = None
    merge_sql: str | None = None

    def staging(self, query_id: str) -> str:
        """The staging table of one job; jobs that write to the same target don't share it."""
        return f"{self.table}_staging_{sha256(query_id.encode()).hexdigest()[:12]}"

    def default_merge_sql(self, staging: str) -> str:
        on = " AND ".join(f"t.{k} = s.{k}" for k in self.keys)
        sets = ", ".join(f"{v} = s.{v}" for v in self.values)
        cols = [*self.keys, *self.values]
        return (f"MERGE INTO {self.table} t USING {staging} s ON ({on}) "
                f"WHEN MATCHED THEN UPDATE SET {sets} "
                f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) "
                f"VALUES ({', '.join('s.' + c for c in cols)})")

    def _connection(self):
        jvm = self.spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in self.properties.items():
            props.setProperty(k, str(v))
        return jvm.java.sql.DriverManager.getConnection(self.url, props)

    def write_batch(self, rows: DataFrame, batch_id: int, query_id: str, order: str | None = None) -> bool:
        """Upsert one micro-batch; returns False when its ledger row already exists."""
        staging = self.staging(query_id)
        conn = self._connection()
        try:
            conn.setAutoCommit(False)
            if self.ledger_table and self._seen(conn, query_id, batch_id):
                conn.rollback()
                rows.write.format("noop").mode("overwrite").save()
                return False
            batch = one_row_per_key(rows, self.keys, order).select(*self.keys, *self.values)
            (batch.write.format("jdbc").option("url", self.url).option("dbtable", staging)
             .option("truncate", "true").options(**self.properties).mode("overwrite").save())
            stmt = conn.createStatement()
            stmt.executeUpdate((self.merge_sql or self.default_merge_sql(staging)).format(staging=staging))
            if self.ledger_table:
                done = conn.prepareStatement(f"INSERT INTO {self.ledger_table} (query_id, batch_id) VALUES (?, ?)")
                done.setString(1, query_id)
                done.setLong(2, int(batch_id))
                done.executeUpdate()
            conn.commit()
            return True
        except Exception:
            conn.rollback()
            raise
        finally:
            conn.close()

    def _seen(self, conn, query_id: str, batch_id: int) -> bool:
        stmt = conn.prepareStatement(
            f"SELECT 1 FROM {self.ledger_table} WHERE query_id = ? AND batch_id = ?")
        stmt.setString(1, query_id)
        stmt.setLong(2, int(batch_id))
        return bool(stmt.executeQuery().next())

    def foreach_batch(self, order: str | None = None) -> Callable:
        """A ``foreachBatch`` function that upserts each micro-batch under its query's own id, which its checkpoint keeps."""

        def write(batch_df: DataFrame, batch_id: int) -> None:
            self.write_batch(batch_df, batch_id, running_query_id(self.spark), order)

        return write
