"""Jobs over folders of files: text folders, growing files and dropped-in feeds.

Each takes the folder to read and works from there; where output or a
checkpoint is needed it goes under the session's checkpoint folder unless a
path is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.plans.words import tokens, word_totals, write_totals_text
from keyedflow.session import work_dir
from keyedflow.sources.tail import RANGE_BYTES, number_new_lines, tail_stream
from keyedflow.sources.text import number_lines, read_text_folder, text_folder_stream
from keyedflow.streaming.runner import DEFAULT_RESTARTS, run_available_now


def text_read(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files under ``folder``: ``path, line_no, value``."""
    return read_text_folder(spark, folder)


def text_stream_once(spark: SparkSession, folder: str, out: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files present in ``folder`` once as a stream that then stops.

    Each micro-batch numbers the lines of the whole files it holds and appends
    them to ``out``; the file source's log of files read (in the checkpoint)
    and the per-batch output folders mean no line is read or written twice.
    """
    work = work_dir(spark, "text_stream_once")
    out = out or f"{work}/lines"
    raw = text_folder_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        raw_rows = df.withColumn("_row", F.monotonically_increasing_id())
        number_lines(raw_rows, folder).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_available_now(lambda: raw.writeStream.foreachBatch(batch), f"{work}/checkpoint")
    return spark.read.parquet(out).select("path", "line_no", "value")


def wordcount_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Count every word in the text files under ``folder`` and write ``(word,count)`` lines."""
    totals = word_totals(tokens(read_text_folder(spark, folder)))
    out = out or f"{work_dir(spark, 'wordcount_batch')}/totals"
    write_totals_text(totals, out)
    return totals


def follow_files(spark: SparkSession, folder: str, checkpoint: str, out: str,
                 split_bytes: int | None = None, restarts: int = DEFAULT_RESTARTS) -> DataFrame:
    """Run one catch-up pass of the file follower and return all lines emitted so far.

    Complete lines appended to ``folder/<i>.txt`` since the saved positions
    are numbered per file and appended to ``out``. Calling it again after the
    files grew continues from the checkpoint.
    """
    job = number_new_lines(spark, out, split_bytes or RANGE_BYTES)
    lines = tail_stream(spark, folder, split_bytes)
    run_available_now(lambda: lines.writeStream.foreachBatch(job.write_batch), checkpoint, restarts=restarts)
    return job.read("rows").select("file_index", F.col("record.lines").alias("line_no"), "line")


def line_feed(spark: SparkSession, folder: str, checkpoint: str, out: str,
              max_files_per_trigger: int = 1) -> DataFrame:
    """Deliver the ``(seq, line)`` records of files dropped into ``folder``.

    At most ``max_files_per_trigger`` new files per micro-batch, in the order
    they arrived; positions live in the checkpoint and the file sink writes
    each record once, also across restarts. Returns all records delivered so far.
    """
    schema = "seq bigint, line string"
    feed = (spark.readStream.schema(schema).option("maxFilesPerTrigger", str(max_files_per_trigger))
            .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder))
    run_available_now(lambda: feed.writeStream.format("parquet").option("path", out), checkpoint)
    return spark.read.parquet(out).select("seq", "line")
