"""Folders of plain text files, read as lines with their file and line number.

Only ``\\n`` ends a line (a carriage return stays inside the line), files are
UTF-8, and empty lines and lines of blanks are kept as written.

Line numbers are exact at any file size: a large file is read in several
splits, each split numbers its own lines, and the line counts of earlier
splits of the same file are added with the two-level prefix scan of
:mod:`keyedflow.operators.running`, so no file has to be read by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.running import Agg, running_aggregate


def _relative(path_col, root: str | None):
    # Spark gives paths with percent escapes; a plus sign in them stands for itself.
    path_col = F.url_decode(F.replace(path_col, F.lit("+"), F.lit("%2B")))
    if not root:
        return path_col
    root = root.rstrip("/") + "/"
    # Paths come back as URIs (``file:/...``, ``hdfs://...``); keep what follows the root.
    return F.regexp_extract(path_col, "^.*?" + _regex_quote(root.split(":", 1)[-1].lstrip("/")) + "(.*)$", 1)


def _regex_quote(s: str) -> str:
    return "\\Q" + s + "\\E"


def number_lines(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Add ``path`` (relative to ``root``) and a 1-based ``line_no`` per file.

    ``raw`` is a text read that still carries ``_file``, ``_block`` and
    ``_row`` (row order within the read task).
    """
    numbered = running_aggregate(
        raw, keys=["_file"], order=["_block", "_row"], aggs=[Agg("line_no", "count")],
        chunk=[F.col("_block")])
    return numbered.select(_relative(F.col("_file"), root).alias("path"),
                           F.col("line_no").cast("bigint").alias("line_no"), "value")


def _raw_lines(df: DataFrame) -> DataFrame:
    return df.select(
        "value",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
    )


def read_text_folder(spark: SparkSession, folder: str, glob: str = "*.txt",
                     recursive: bool = True) -> DataFrame:
    """Read every text file under ``folder``: ``path, line_no, value``."""
    df = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", str(recursive).lower())
          .option("pathGlobFilter", glob).text(folder))
    return number_lines(_raw_lines(df), folder)


def text_folder_stream(spark: SparkSession, folder: str, glob: str = "*.txt",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Files dropped into ``folder`` as a stream of raw lines with file metadata.

    A file is always read whole within one micro-batch, so
    :func:`number_lines` applied to each micro-batch (``foreachBatch``) gives
    the same line numbers as a batch read.
    """
    reader = (spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.text(folder)
    return df.select("value", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"))
