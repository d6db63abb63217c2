"""Following a folder of growing text files, as a resumable stream.

Spark's file source reads a file once and ignores bytes appended later, so
growing files need their own source. This one is a Python data source
(``spark.readStream.format("keyedflow_tail")``):

- its offset is a byte position per file: the end of the last complete line
  handed out; it is saved in the query's checkpoint, so a restarted query
  continues exactly there;
- a micro-batch covers, per file, the bytes from the previous position to the
  last newline now present; a line still being written is left for a later
  batch, and is emitted once whole;
- each file's new bytes are split into ranges of ``splitBytes`` that are read
  in parallel by executors; a range owns the lines that start inside it;
- a file that is shorter than its saved position fails the query.

The driver only lists files and looks backwards from each file's end for the
last newline; file contents are read by tasks. Rows are ``file_index``
(the file name without ``.txt``), ``byte_pos`` (where the line starts) and
``line``; :func:`number_new_lines` adds 1-based line numbers.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from keyedflow.operators.running import Agg, ordinal_chunk, running_aggregate
from keyedflow.streaming.carried import CarriedRecords

TAIL_SCHEMA = "file_index string, byte_pos bigint, line string"
_BACK_BLOCK = 1 << 16
RANGE_BYTES = 64 << 20

def _fs(folder: str):
    from pyarrow import fs as pafs

    if "://" in folder:
        return pafs.FileSystem.from_uri(folder)
    return pafs.LocalFileSystem(), folder.removeprefix("file:")

def _last_newline_end(f, lo: int, hi: int) -> int:
    """Position just after the last ``\\n`` in bytes ``[lo, hi)``, or ``lo`` if none."""
    pos = hi
    while pos > lo:
        start = max(lo, pos - _BACK_BLOCK)
        f.seek(start)
        block = f.read(pos - start)
        i = block.rfind(b"\n")
        if i >= 0:
            return start + i + 1
        pos = start
    return lo

class _Range(InputPartition):
    def __init__(self, path: str, index: str, start: int, end: int, owner_start: int):
        self.path, self.index, self.start, self.end, self.owner_start = path, index, start, end, owner_start

class TailStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.folder = options["path"].rstrip("/")
        self.suffix = options.get("suffix", ".txt")
        self.split_bytes = int(options.get("splitBytes", RANGE_BYTES))

    def initialOffset(self) -> dict:
        return {"files": {}}

    def latestOffset(self) -> dict:
        from pyarrow import fs as pafs

        filesystem, root = _fs(self.folder)
        infos = filesystem.get_file_info(pafs.FileSelector(root, recursive=False))
        seen = getattr(self, "_latest", {})
        gone = set(seen) - {info.base_name for info in infos}
        if gone:
            raise IOError(f"followed files are gone: {sorted(gone)}")
        latest = {}
        for info in infos:
            if info.type != pafs.FileType.File or not info.base_name.endswith(self.suffix):
                continue
            prev = seen.get(info.base_name, 0)
            if info.size < prev:
                raise IOError(f"file shrank below its read position: {info.path}")
            with filesystem.open_input_file(info.path) as f:
                latest[info.base_name] = _last_newline_end(f, prev, info.size)
        self._latest = latest
        return {"files": latest}

    def partitions(self, start: dict, end: dict):
        begin = start.get("files", {})
        gone = set(begin) - set(end.get("files", {}))
        if gone:
            raise IOError(f"followed files are gone: {sorted(gone)}")
        parts = []
        for name, stop in sorted(end.get("files", {}).items()):
            first = begin.get(name, 0)
            if stop < first:
                raise IOError(f"file shrank below its saved position: {name}")
            if stop == first:
                continue
            index = name[: -len(self.suffix)] if name.endswith(self.suffix) else name
            path = posixpath.join(self.folder, name)
            s = first
            while s < stop:
                e = min(stop, s + self.split_bytes)
                parts.append(_Range(path, index, s, e, first))
                s = e
        return parts

    def read(self, partition: _Range):
        filesystem, path = _fs(partition.path)
        with filesystem.open_input_file(path) as f:
            pos = partition.start
            if pos > partition.owner_start:
                f.seek(pos - 1)
                if f.read(1) != b"\n":
                    rest = _read_line(f, pos)
                    pos += len(rest)
            f.seek(pos)
            while pos < partition.end:
                raw = _read_line(f, pos)
                if not raw.endswith(b"\n"):
                    break
                yield (partition.index, pos, raw[:-1].decode("utf-8", errors="replace"))
                pos += len(raw)

def _read_line(f, pos: int, block: int = 1 << 16) -> bytes:
    """The bytes from ``pos`` up to and including the next newline (or end of file)."""
    f.seek(pos)
    chunks = []
    while True:
        b = f.read(block)
        if not b:
            break
        i = b.find(b"\n")
        if i >= 0:
            chunks.append(b[: i + 1])
            break
        chunks.append(b)
    return b"".join(chunks)

class TailDataSource(DataSource):
    """``format("keyedflow_tail")``: options ``path``, ``suffix`` and ``splitBytes``."""

    @classmethod
    def name(cls) -> str:
        return "keyedflow_tail"

    def schema(self) -> str:
        return TAIL_SCHEMA

    def streamReader(self, schema):
        return TailStreamReader(self.options)

def register(spark: SparkSession) -> None:
    spark.dataSource.register(TailDataSource)

def tail_stream(spark: SparkSession, folder: str, split_bytes: int | None = None) -> DataFrame:
    """Raw complete lines appended to ``folder/<i>.txt`` files since the last batch."""
    register(spark)
    reader = spark.readStream.format("keyedflow_tail").option("path", folder)
    if split_bytes:
        reader = reader.option("splitBytes", str(split_bytes))
    return reader.load()


def number_new_lines(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> CarriedRecords:
    """The job that adds a 1-based ``line_no`` per file to the lines of :func:`tail_stream`; run it on every micro-batch.

    Lines are counted per range of bytes, the counts are added up along each
    file, and the file's number of earlier lines comes from the micro-batches
    before. A large file is thus numbered by as many tasks as it has ranges.
    """
    def step(lines: DataFrame, before: DataFrame | None) -> DataFrame:
        counted = running_aggregate(lines, ["file_index"], ["byte_pos"], [Agg("_n", "count")],
                                    [ordinal_chunk("byte_pos", range_bytes)], summary_from_local=True)
        held = job.attach(counted, before, "struct<lines:bigint>")
        number = F.coalesce("before.lines", F.lit(0)) + F.col("_n")
        return held.select("file_index", "byte_pos", "line", F.struct(number.alias("lines")).alias("record"))

    job = CarriedRecords(spark, folder, keys=["file_index"], order="byte_pos", step=step)
    return job
