"""Parquet tables read as batches or as streams of their files."""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_stream(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None, schema: StructType | None = None) -> DataFrame:
    """Stream the files of table ``<base>/<name>.parquet`` (a file or a folder).

    Without a ``schema`` it is taken from the table once; files are read in the order
    they appeared, and the files already read are recorded in the checkpoint.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        folder, fname = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", fname).parquet(folder)
    return reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(posixpath.basename(path.rstrip("/")))


def read_if_present(spark: SparkSession, path: str, schema: str, root: str | None = None) -> DataFrame | None:
    """Parquet files under ``path``, or None where there is no such path; other errors are raised.

    ``root`` is the folder at which partition folders such as ``batch=3`` begin.
    """
    try:
        return spark.read.schema(schema).option("basePath", root or path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
