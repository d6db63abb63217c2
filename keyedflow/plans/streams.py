"""Streaming jobs: topic ingestion, keyed counts into stores, word counts, keyed state.

Each job is written once as a streaming plan and run to the end of its input
(``availableNow``) on a checkpoint under the session's checkpoint folder, then
its sink is read back. A job called again with the same ``work`` folder continues
where it stopped; without one it starts anew in a folder of its own. Run on a live source with
:func:`keyedflow.streaming.runner.start_continuous`, the same plans keep
running; a stopped or failed job restarts from its checkpoint without losing
or repeating input, and its sinks apply each micro-batch at most once.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.plans.activity import GEO_TOPIC, PROV_TOPIC, parse_topic, with_locations
from keyedflow.functions.text import starts_with
from keyedflow.plans.words import DEFAULT_CHUNK_LINES, line_chunk, running_word_counts, tokens, word_totals
from keyedflow.operators.parse import parse_pairs
from keyedflow.operators.running import ordinal_chunk
from keyedflow.session import read_table, work_dir
from keyedflow.sinks.feeds import print_rows
from keyedflow.sinks.files import CSV_OPTIONS
from keyedflow.sinks.keyed_store import TableKeyedStore, running_query_id
from keyedflow.sources.tables import table_stream
from keyedflow.sources.topics import RECORD_KEY, distinct_records, landed_topics_stream
from keyedflow.streaming.carried import CarriedRecords, DistinctRecords
from keyedflow.streaming.runner import run_available_now
from keyedflow.streaming.state import (running_count_bucketed, running_count_record_state,
                                       running_sum_value_state)

TOKEN_ORDER = ["path", "line_no", "pos"]


# --------------------------------------------------------------------------- activity

def activity_field(aid: Column, event_type: Column, province: Column) -> Column:
    """Hash field ``<aid>_<event_type>_<province>``; a null province is the text ``null``."""
    return F.concat_ws("_", aid, event_type.cast("string"), F.coalesce(province, F.lit("null")))


def province_counts(messages: DataFrame, regions: DataFrame) -> DataFrame:
    """Positioned messages per ``(aid, event_type, province)``, named by their field in hash ``ACT_COUNT``."""
    counts = with_locations(messages, regions).groupBy("aid", "event_type", "province").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.lit("ACT_COUNT").alias("hash_name"),
                         activity_field(F.col("aid"), F.col("event_type"), F.col("province")).alias("field"), "n")


def count_into_store(messages: DataFrame, count: Callable[[DataFrame], DataFrame], store: TableKeyedStore, work: str,
                     kind: str = "bigint") -> None:
    """Keep the totals of a stream of messages in ``store`` as values of type ``kind``, each landed record counted once.

    ``count`` gives the number ``n`` per key of the store for a table of messages.
    Copies are removed first, whenever they come; then the micro-batch's counts are
    added to the totals so far, and the new totals of the keys it changed are stored.
    """
    spark, keys = store.spark, list(store.keys)
    value = store.values[0]

    def add(counts: DataFrame, before: DataFrame | None) -> DataFrame:
        held = totals.attach(counts, before, "struct<total:bigint>")
        total = F.coalesce("before.total", F.lit(0)) + F.col("n")
        return held.select(*keys, "n", F.struct(total.alias("total")).alias("record"))

    fresh = DistinctRecords(spark, f"{work}/records", keys=["topic", "kpartition"])
    totals = CarriedRecords(spark, f"{work}/totals", keys=keys, order="n", step=add)

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh.write_batch(batch, batch_id)
        totals.write_batch(count(fresh.batch_rows(batch_id)), batch_id)
        changed = totals.batch_rows(batch_id).select(*keys, F.col("record.total").cast(kind).alias(value))
        store.write_batch(changed, batch_id, running_query_id(spark))

    run_available_now(lambda: messages.writeStream.foreachBatch(write), f"{work}/checkpoint")


def _kv_store(spark: SparkSession, base: str, path: str) -> TableKeyedStore:
    store = TableKeyedStore(spark, path, ["hash_name", "field"], ["value"])
    return store.initialize(read_table(spark, base, "kv_store").select("hash_name", "field", "value"))


def _positions(spark: SparkSession, base: str) -> DataFrame:
    """The stream of valid coordinate-form messages, with what counting needs of them."""
    feed = landed_topics_stream(spark, base, "activity_feed", [GEO_TOPIC])
    return parse_topic(feed, "geo").valid.select(*RECORD_KEY, "aid", "event_type", "longitude", "latitude")


def activity_count_by_province(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Flagship: stream the activity topic, resolve provinces, keep counts in hash ``ACT_COUNT``.

    Returns the final content of ``ACT_COUNT``: untouched fields keep their
    old values, counted groups hold their totals.
    """
    work = work or work_dir(spark, "activity_count_by_province")
    store = _kv_store(spark, base, f"{work}/store")
    regions = read_table(spark, base, "region_boxes")
    count_into_store(_positions(spark, base), lambda messages: province_counts(messages, regions), store, work, "string")
    return store.read().where(F.col("hash_name") == "ACT_COUNT").select("field", "value")


def activity_count_by_type(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stream coordinate-form messages and upsert counts per ``(aid, event_type)``.

    The target keyed table ``t_activity_counts(aid, event_type, counts)``
    receives the current totals of the groups each micro-batch changed.
    """
    work = work or work_dir(spark, "activity_count_by_type")
    table = TableKeyedStore(spark, f"{work}/t_activity_counts", ["aid", "event_type"], ["counts"])
    count_into_store(_positions(spark, base), lambda messages: messages.groupBy("aid", "event_type").agg(F.count(F.lit(1)).alias("n")),
                     table, work)
    return table.read()


def activity_topics_ingest(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Both activity topics as one stream of distinct records, landed as Parquet.

    Read positions, seen offsets and landed rows are committed together, so
    every record is written exactly once, also across a stop and restart.
    """
    work = work or work_dir(spark, "activity_topics_ingest")
    feed = landed_topics_stream(spark, base, "activity_feed", [GEO_TOPIC, PROV_TOPIC])
    job = DistinctRecords(spark, f"{work}/records", keys=["topic", "kpartition"])
    columns = ["topic", "kpartition", "koffset", "kafka_ts", "value"]
    run_available_now(lambda: feed.select(*columns).writeStream.foreachBatch(job.write_batch), f"{work}/checkpoint")
    return job.read("rows").select(*columns)


def topic_read_one(spark: SparkSession, base: str, topic: str = GEO_TOPIC,
                   starting_offsets: str | dict = "earliest") -> DataFrame:
    """Records of one topic from its starting offsets.

    ``earliest`` reads every landed record, ``latest`` none of those already
    landed, and a mapping ``{partition: offset}`` starts each partition at an
    offset (partitions not named start at the earliest).
    """
    from keyedflow.sources.topics import landed_topics

    recs = distinct_records(landed_topics(spark, f"{base.rstrip('/')}/activity_feed.parquet", [topic]))
    if starting_offsets == "latest":
        recs = recs.where(F.lit(False))
    elif isinstance(starting_offsets, dict):
        cond = F.lit(True)
        for part, off in starting_offsets.items():
            cond = cond & ((F.col("kpartition") != int(part)) | (F.col("koffset") >= int(off)))
        recs = recs.where(cond)
    return recs.select("kpartition", "koffset", "value")


# --------------------------------------------------------------------------- words

def text_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, base, "text_lines", max_files_per_trigger)


def stream_tokens(lines: DataFrame) -> DataFrame:
    return tokens(lines).withColumn("pos", F.col("pos").cast("int"))


def running_counts(toks: DataFrame) -> DataFrame:
    """Per token, its word's running count; counts are kept per hash bucket of words."""
    return running_count_bucketed(toks, "word", TOKEN_ORDER, "count")


def keyed_running_counts(toks: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """Per token, its word's running count, kept as one stored value per word."""
    return running_sum_value_state(toks.withColumn("one", F.lit(1)), ["word"], TOKEN_ORDER,
                                   "one", "count", before=before, chunk=line_chunk())


def carry_and_read(rows: DataFrame, work: str, keys: list[str], order: str,
                   step: Callable[[DataFrame, DataFrame | None], DataFrame]) -> DataFrame:
    """Run ``step`` on a stream with one stored record per key (see :class:`CarriedRecords`); returns all its rows."""
    job = CarriedRecords(rows.sparkSession, f"{work}/state", keys=keys, order=order, step=step)
    run_available_now(lambda: rows.writeStream.foreachBatch(job.write_batch), f"{work}/checkpoint")
    return job.read("rows")


def _count_words(lines: DataFrame, work: str, lines_per_chunk: int = DEFAULT_CHUNK_LINES) -> CarriedRecords:
    """Count the words of a stream of lines; the job's rows are the tokens with their word's running count.

    A micro-batch is counted in chunks of lines, and the counts that earlier ones
    left are joined to it, so a word that makes up a third of the text is spread over tasks.
    The counts to carry on are plain totals of the lines, which are far fewer rows than the tokens written.
    """
    def add(counted: DataFrame, before: DataFrame | None, *columns: str) -> DataFrame:
        held = job.attach(counted, before, "struct<count:bigint>")
        count = F.coalesce("before.count", F.lit(0)) + F.col("count")
        return held.select(*columns, "word", F.struct(count.alias("count")).alias("record"))

    job = CarriedRecords(lines.sparkSession, f"{work}/counts", keys=["word"],
                         step=lambda toks, before: add(running_word_counts(toks, lines_per_chunk), before, *TOKEN_ORDER),
                         latest=lambda toks, before: add(word_totals(toks), before))
    toks = stream_tokens(lines)
    run_available_now(lambda: toks.writeStream.foreachBatch(job.write_batch), f"{work}/checkpoint")
    return job


def count_words_live(lines: DataFrame, work: str, lines_per_chunk: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Per token of a stream of lines, its word's running count so far."""
    return _count_words(lines, work, lines_per_chunk).read("rows").select(*TOKEN_ORDER, "word", "record.count")


def word_updates(lines: DataFrame, work: str) -> DataFrame:
    """Every running word-count update of a stream of lines, itself a stream that a sink can follow."""
    return _count_words(lines, work).stream("rows").select("word", "record.count")


def wordcount_stream(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per token occurrence in a stream of lines, the word's running count."""
    return count_words_live(text_stream(spark, base), work or work_dir(spark, "wordcount_stream"))


def wordcount_keyed_state(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Running word counts held as one stored value per word, restored after a stop."""
    def step(toks: DataFrame, before: DataFrame | None) -> DataFrame:
        return keyed_running_counts(toks, before).withColumnRenamed("count", "record")

    counted = carry_and_read(stream_tokens(text_stream(spark, base)), work or work_dir(spark, "wordcount_keyed_state"),
                             ["word"], "record", step)
    return counted.select(*TOKEN_ORDER, "word", F.col("record").alias("count"))


def wordcount_record_state(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Running word counts with the ``(word, count)`` record as the stored state."""
    def step(toks: DataFrame, before: DataFrame | None) -> DataFrame:
        return running_count_record_state(toks, "word", TOKEN_ORDER, "count", before=before, chunk=line_chunk())

    counted = carry_and_read(stream_tokens(text_stream(spark, base)), work or work_dir(spark, "wordcount_record_state"),
                             ["word"], "count", step)
    return counted.select(*TOKEN_ORDER, "word", "count")


def word_totals_stream(lines: DataFrame, word_filter: Callable[[Column], Column] | None = None) -> DataFrame:
    toks = stream_tokens(lines)
    if word_filter is not None:
        toks = toks.where(word_filter(F.col("word")))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def _totals_into_table(spark: SparkSession, base: str, name: str, work: str | None, value_name: str = "count",
                       word_filter=None) -> DataFrame:
    work = work or work_dir(spark, name)
    table = TableKeyedStore(spark, f"{work}/table", ["word"], [value_name])
    totals = word_totals_stream(text_stream(spark, base), word_filter).withColumnRenamed("count", value_name)
    run_available_now(lambda: totals.writeStream.outputMode("update")
                      .foreachBatch(table.foreach_batch()), f"{work}/checkpoint")
    return table.read()


def wordcount_stream_totals(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Current total per word, upserted once per micro-batch for the words it changed."""
    return _totals_into_table(spark, base, "wordcount_stream_totals", work)


def wordcount_prefix(spark: SparkSession, base: str, prefix: str = "h", work: str | None = None) -> DataFrame:
    """Totals of the words that start with ``prefix`` (case-sensitive)."""
    return _totals_into_table(spark, base, "wordcount_prefix", work,
                              word_filter=lambda w: starts_with(w, prefix))


def resumable_word_totals(spark: SparkSession, lines: DataFrame, work: str,
                          stop_after: int | None = None) -> DataFrame:
    """Word totals of a stream of lines, continued from wherever ``work`` says the last run stopped.

    Offsets, state and totals are committed with every micro-batch. A failed
    query is restarted up to 3 times, 2 s apart, on the same checkpoint, and a
    replayed batch writes the same absolute totals again. With ``stop_after``
    the job is stopped once it has committed that many micro-batches.
    """
    table = TableKeyedStore(spark, f"{work}/table", ["word"], ["count"])
    totals = word_totals_stream(lines)
    run_available_now(lambda: totals.writeStream.outputMode("update").foreachBatch(table.foreach_batch()),
                      f"{work}/checkpoint", stop_after=stop_after)
    return table.read()


def wordcount_transactional(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Word totals upserted into ``t_wordcount(word, counts)``, one ledgered commit per batch."""
    return _totals_into_table(spark, base, "wordcount_transactional", work, value_name="counts")


def wordcount_to_hash(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Word totals written to hash ``WORD_COUNT`` of the key-value store, replacing old values."""
    work = work or work_dir(spark, "wordcount_to_hash")
    store = _kv_store(spark, base, f"{work}/store")
    totals = word_totals_stream(text_stream(spark, base))
    rows = totals.select(F.lit("WORD_COUNT").alias("hash_name"), F.col("word").alias("field"),
                         F.col("count").cast("string").alias("value"))
    run_available_now(lambda: rows.writeStream.outputMode("update")
                      .foreachBatch(store.foreach_batch()), f"{work}/checkpoint")
    return store.read()




def wordcount_csv_updates(spark: SparkSession, base: str, target: str | None = None, work: str | None = None) -> DataFrame:
    """Every running word-count update as a CSV record ``word,count``.

    A new job refuses to start when ``target`` already exists, so nothing is
    overwritten; quoting follows CSV rules (a quote is doubled).
    """
    work = work or work_dir(spark, "wordcount_csv_updates")
    target = target or f"{work}/csv"
    if _path_exists(spark, target) and not _path_exists(spark, f"{work}/checkpoint"):
        raise FileExistsError(f"output already exists: {target}")
    counted = word_updates(text_stream(spark, base), f"{work}/counted")
    writer = counted.writeStream.format("csv").option("path", target)
    for k, v in CSV_OPTIONS.items():
        writer = writer.option(k, v)
    run_available_now(lambda: writer, f"{work}/checkpoint")
    reader = spark.read.schema("word string, count bigint")
    # Words are never null, so no text stands for null: an empty field is the empty word.
    for k, v in {**CSV_OPTIONS, "nullValue": "\u0001"}.items():
        reader = reader.option(k, v)
    return reader.csv(target)


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def wordcount_foreach_sink(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Every running word-count update handed to user sink code with its task index."""
    from keyedflow.sinks.feeds import JsonLinesRecorder

    work = work or work_dir(spark, "wordcount_foreach_sink")
    counted = word_updates(text_stream(spark, base), f"{work}/counted")
    recorder = JsonLinesRecorder(f"{work}/recorded")
    run_available_now(lambda: counted.writeStream.foreach(recorder), f"{work}/checkpoint")
    return (spark.read.schema("partition_index int, word string, count bigint")
            .json(f"{work}/recorded").select("partition_index", "word", "count"))


# --------------------------------------------------------------------------- pairs and feeds

def pair_state_value(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Per line, the word's stored sum after it (one 64-bit value per word in state)."""
    lines = table_stream(spark, base, "pair_lines")
    pairs = parse_pairs(lines).valid

    def step(rows: DataFrame, before: DataFrame | None) -> DataFrame:
        return running_sum_value_state(rows, ["word"], ["seq"], "num", "record", before=before, chunk=[ordinal_chunk("seq")])

    summed = carry_and_read(pairs, work or work_dir(spark, "pair_state_value"), ["word"], "seq", step)
    return summed.select("seq", "word", F.col("record").alias("value"))


def line_feed_print(spark: SparkSession, base: str, label: str = "res", work: str | None = None) -> DataFrame:
    """Print every line of the feed with a label; returns the printed records."""
    work = work or work_dir(spark, "line_feed_print")
    lines = table_stream(spark, base, "pair_lines")
    labelled = lines.select(F.lit(label).alias("label"), "seq", "line")
    printed = f"{work}/printed"

    def batch(df: DataFrame, batch_id: int) -> None:
        print_rows(df)
        df.write.mode("overwrite").parquet(f"{printed}/batch={batch_id}")

    run_available_now(lambda: labelled.writeStream.foreachBatch(batch), f"{work}/checkpoint")
    return spark.read.parquet(printed).select("label", "seq", "line")


def line_feed_to_text(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Append every line of the feed to text files; returns the lines read back."""
    work = work or work_dir(spark, "line_feed_to_text")
    lines = table_stream(spark, base, "pair_lines").select(F.col("line").alias("value"))
    out = f"{work}/text"
    run_available_now(lambda: lines.writeStream.format("text").option("lineSep", "\n").option("path", out),
                      f"{work}/checkpoint")
    return spark.read.option("lineSep", "\n").text(out).select(F.col("value").alias("line"))
