"""Activity jobs: parse the activity topics, enrich, count.

Two message forms arrive on two topics:

- ``activity_prov``: ``uid,aid,time,event_type,province``
- ``activity_geo``:  ``uid,aid,time,event_type,longitude,latitude``

Every job reads the landed topic table ``activity_feed`` under a base folder,
collapses landing copies to one record per ``(topic, kpartition, koffset)``
and parses with the strict rules of :mod:`keyedflow.operators.parse`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.enrich import lookup_name, region_lookup
from keyedflow.operators.parse import (ACTIVITY_GEO_FIELDS, ACTIVITY_PROV_FIELDS,
                                       Parsed, is_valid, parse_activity)
from keyedflow.operators.running import Agg, running_aggregate
from keyedflow.session import read_table, work_dir
from keyedflow.sources.topics import RECORD_KEY, distinct_records, landed_topics

PROV_TOPIC = "activity_prov"
GEO_TOPIC = "activity_geo"
HOUR_US = 3_600_000_000

PROV_COLUMNS = ["kpartition", "koffset", "uid", "aid", "time", "event_type", "province", "count"]
GEO_COLUMNS = ["kpartition", "koffset", "uid", "aid", "time", "event_type", "longitude",
               "latitude", "count"]
LOCATION_COLUMNS = ["kpartition", "koffset", "uid", "aid", "time", "event_type", "longitude",
                    "latitude", "province"]


def feed(spark: SparkSession, base: str) -> str:
    return f"{base.rstrip('/')}/activity_feed.parquet"


def parse_topic(records: DataFrame, form: str) -> Parsed:
    """Parse distinct records of one form; ``kafka_ts`` is carried along."""
    return parse_activity(records, form, keep=(*RECORD_KEY, "kafka_ts"))


def parsed_messages(spark: SparkSession, base: str, form: str) -> Parsed:
    topic = PROV_TOPIC if form == "prov" else GEO_TOPIC
    landed = landed_topics(spark, feed(spark, base), [topic])
    records = distinct_records(landed.select(*RECORD_KEY, "kafka_ts", "value"))
    return parse_topic(records, form)


def _stored(spark: SparkSession, parsed: Parsed, quarantine: str | None, name: str) -> DataFrame:
    """Typed rows of a parse job; with a folder, rows and quarantine are written in one pass."""
    if quarantine == "auto":
        quarantine = work_dir(spark, f"parsed-{name}")
    if quarantine:
        return parsed.store(quarantine)
    return parsed.valid


def activity_parse_prov(spark: SparkSession, base: str, quarantine: str | None = "auto") -> DataFrame:
    """Typed province-form messages; malformed ones go to the quarantine folder.

    ``quarantine`` is a folder (``"auto"``: one under the checkpoint folder)
    that receives the typed rows under ``valid=true`` and the malformed
    messages, with topic, partition, offset and text, under ``valid=false``.
    """
    p = parsed_messages(spark, base, "prov")
    return _stored(spark, p, quarantine, "activity_prov").select(*PROV_COLUMNS)


def activity_parse_geo(spark: SparkSession, base: str, quarantine: str | None = "auto") -> DataFrame:
    """Typed coordinate-form messages; malformed ones go to the quarantine folder."""
    p = parsed_messages(spark, base, "geo")
    return _stored(spark, p, quarantine, "activity_geo").select(*GEO_COLUMNS)


def with_names(messages: DataFrame, activities: DataFrame) -> DataFrame:
    """Add ``activity_name`` from the latest dimension row of each activity id."""
    return lookup_name(messages, activities, row_key="aid", dim_key="id", dim_value="name",
                       version="updated_at", out="activity_name")


def activity_names(spark: SparkSession, base: str) -> DataFrame:
    """Province-form messages with the current name of their activity (null on a miss)."""
    msgs = parsed_messages(spark, base, "prov").valid
    named = with_names(msgs, read_table(spark, base, "activities"))
    return named.select("kpartition", "koffset", "uid", "aid", "activity_name", "time",
                        "event_type", "province")


def activity_count_by_name(spark: SparkSession, base: str) -> DataFrame:
    """Message count per activity, current name and event type."""
    return (activity_names(spark, base)
            .groupBy("aid", "activity_name", "event_type")
            .agg(F.count(F.lit(1)).alias("count")))


def with_locations(messages: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the ``province`` whose region box holds each message's position."""
    return region_lookup(messages, regions, "longitude", "latitude", "province")


def located_messages(spark: SparkSession, base: str) -> DataFrame:
    msgs = parsed_messages(spark, base, "geo").valid
    return with_locations(msgs, read_table(spark, base, "region_boxes"))


def activity_locations(spark: SparkSession, base: str) -> DataFrame:
    """Coordinate-form messages resolved to the province of their region box."""
    return located_messages(spark, base).select(*LOCATION_COLUMNS)


def written_time(text: Column) -> Column:
    """A time written exactly as ``yyyy-MM-dd HH:mm:ss``, read as UTC; null unless it is a real date and time."""
    shape = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    # The offset is written out, so the reading does not depend on the session time zone.
    return F.when(shape, F.try_to_timestamp(F.concat(text, F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss XXX")))


def event_hour_counts(located: DataFrame) -> DataFrame:
    """Hourly message counts per province and event type, by the written event time.

    Messages without a real time are skipped. Late messages count in their own
    hour - on a stored log nothing is ever too late.
    """
    d = located.withColumn("_s", F.unix_seconds(written_time(F.col("time")))).where(F.col("_s").isNotNull())
    d = d.withColumn("_h", F.col("_s") - F.pmod(F.col("_s"), F.lit(3600)))
    g = d.groupBy("province", "event_type", "_h").agg(F.count(F.lit(1)).alias("count"))
    return g.select("province", "event_type",
                    F.timestamp_seconds("_h").alias("window_start"),
                    F.timestamp_seconds(F.col("_h") + F.lit(3600)).alias("window_end"),
                    "count")


def activity_province_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly counts of positioned messages per province and event type."""
    return event_hour_counts(located_messages(spark, base))


def running_count_carry(located: DataFrame, chunk_us: int = HOUR_US) -> DataFrame:
    """Per message, the running count of its ``(aid, event_type, province)`` group.

    Order is broker time, then partition, then offset. ``uid``, ``time`` and
    the position are carried from the group's first message, as a keyed
    running sum that keeps the first record's other fields. Chunks are
    ``chunk_us`` of broker time, so a hot group is spread over many tasks.
    """
    first = F.struct("uid", "time", "longitude", "latitude")
    chunk = [((F.unix_micros("kafka_ts") - F.pmod(F.unix_micros("kafka_ts"), F.lit(chunk_us)))
              / F.lit(chunk_us)).cast("bigint")]
    out = running_aggregate(
        located.select("kafka_ts", "kpartition", "koffset", "aid", "event_type", "province",
                       "uid", "time", "longitude", "latitude"),
        keys=["aid", "event_type", "province"],
        order=["kafka_ts", "kpartition", "koffset"],
        aggs=[Agg("count", "count"), Agg("_first", "first", first)],
        chunk=chunk,
        summary_from_local=True,
    )
    return out.select("kpartition", "koffset", "aid", "event_type", "province",
                      F.col("count").cast("bigint").alias("count"),
                      F.col("_first.uid").alias("uid"), F.col("_first.time").alias("time"),
                      F.col("_first.longitude").alias("longitude"),
                      F.col("_first.latitude").alias("latitude"))


def activity_running_count_carry(spark: SparkSession, base: str) -> DataFrame:
    """Running group counts of positioned messages, first-message fields carried."""
    return running_count_carry(located_messages(spark, base))


def feed_quality(landed: DataFrame) -> DataFrame:
    """Per topic: landed rows, distinct records, tombstones, invalid and valid messages.

    One hash aggregate over the record (copies are equal in every column)
    collapses copies while counting them, then a tiny aggregate per topic.
    """
    rec = landed.groupBy(*RECORD_KEY, "value").agg(F.count(F.lit(1)).alias("_copies"))
    v = F.col("value")
    valid = (F.when(F.col("topic") == PROV_TOPIC, is_valid(v, ACTIVITY_PROV_FIELDS))
             .when(F.col("topic") == GEO_TOPIC, is_valid(v, ACTIVITY_GEO_FIELDS))
             .otherwise(F.lit(False)))
    rec = rec.withColumn("_null", v.isNull()).withColumn("_valid", v.isNotNull() & valid)
    g = rec.groupBy("topic").agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("_null").cast("bigint")).alias("tombstones"),
        F.sum((~F.col("_null") & ~F.col("_valid")).cast("bigint")).alias("invalid"),
        F.sum(F.col("_valid").cast("bigint")).alias("valid"),
    )
    return g


def activity_feed_quality(spark: SparkSession, base: str) -> DataFrame:
    """Data-quality counts of the landed activity feed, per topic."""
    return feed_quality(landed_topics(spark, feed(spark, base)))


def with_cached_locations(messages: DataFrame, cache: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``province`` from a cache of geocoder answers, else from the region boxes.

    ``cache`` holds one answer per exact position (``longitude``, ``latitude``,
    ``province``). A cached answer wins even when it names no province; the
    boxes answer only positions the cache has never seen. ``source`` tells
    which one answered.
    """
    c = cache.select(F.col("longitude").alias("_clon"), F.col("latitude").alias("_clat"),
                     F.col("province").alias("_cprov"), F.lit(True).alias("_hit"))
    cond = (messages["longitude"] == c["_clon"]) & (messages["latitude"] == c["_clat"])
    joined = messages.join(c, cond, "left").drop("_clon", "_clat")
    boxed = with_locations(joined, regions)
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    return boxed.select(
        *[c for c in messages.columns],
        F.when(hit, F.col("_cprov")).otherwise(F.col("province")).alias("province"),
        F.when(hit, F.lit("cache")).otherwise(F.lit("boxes")).alias("source"))


def activity_locations_cached(spark: SparkSession, base: str) -> DataFrame:
    """Coordinate-form messages resolved through logged geocoder answers first.

    Positions with a usable logged reply take its province (the latest reply
    per position); the rest fall back to the region boxes.
    """
    from keyedflow.plans.replies import latest_usable_replies

    msgs = parsed_messages(spark, base, "geo").valid
    cache = latest_usable_replies(read_table(spark, base, "geo_replies"))
    located = with_cached_locations(msgs, cache, read_table(spark, base, "region_boxes"))
    return located.select(*LOCATION_COLUMNS, "source")
