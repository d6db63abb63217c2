"""Sinks that hand records to code: printing and a per-task recorder.

Both run inside the tasks that produce the records, never on the Spark
driver, so they scale with the cluster like any other sink.
"""

from __future__ import annotations

import json

from pyspark import TaskContext
from pyspark.sql import DataFrame


def print_rows(df: DataFrame, label_col: str = "label") -> None:
    """Print each row from its task as ``<label>:<task>> v1,v2,...``."""
    others = [c for c in df.columns if c != label_col]

    def emit(rows) -> None:
        task = TaskContext.get().partitionId() if TaskContext.get() else 0
        for r in rows:
            print(f"{r[label_col]}:{task}> " + ",".join("" if r[c] is None else str(r[c]) for c in others))

    df.foreachPartition(emit)


class JsonLinesRecorder:
    """A ``foreach`` writer that records each row with the index of its task.

    Every ``(epoch, task)`` writes one JSON-lines file
    ``<folder>/epoch=<n>/part-<task>.json`` through the Arrow file system
    layer, so the folder may be local, HDFS or an object store. A replayed
    epoch rewrites the same files, so each record is kept once.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs as pafs

        self.partition_id = partition_id
        filesystem, root = pafs.FileSystem.from_uri(self.folder) if "://" in self.folder else (
            pafs.LocalFileSystem(), self.folder.removeprefix("file:"))
        folder = f"{root}/epoch={epoch_id}"
        filesystem.create_dir(folder, recursive=True)
        self.out = filesystem.open_output_stream(f"{folder}/part-{partition_id:05d}.json")
        return True

    def process(self, row) -> None:
        rec = {"partition_index": self.partition_id, **row.asDict()}
        self.out.write((json.dumps(rec, ensure_ascii=False) + "\n").encode("utf-8"))

    def close(self, error) -> None:
        self.out.close()
        if error is not None:
            raise error
