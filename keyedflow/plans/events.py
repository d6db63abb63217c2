"""Jobs over activity events: one stored table of both topics, daily reach, visits and related activities.

An event is a valid message of either topic with a real date and time. A message
that its producer sent again, with the same text on the same topic, is the same event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.overlap import most_similar
from keyedflow.operators.parse import parse_activity
from keyedflow.operators.windows import with_session_start
from keyedflow.plans.activity import GEO_TOPIC, PROV_TOPIC, feed, with_locations, with_names, written_time
from keyedflow.session import read_table, work_dir
from keyedflow.sinks.parts import PartedTable
from keyedflow.sources.topics import RECORD_KEY, landed_topics

EVENT_COLUMNS = ["topic", "kpartition", "koffset", "uid", "aid", "activity_name", "event_type", "event_time", "province"]
VISIT_GAP_US = 30 * 60 * 1_000_000


def _messages(spark: SparkSession, base: str, form: str) -> tuple[DataFrame, DataFrame]:
    """Valid messages of one form with their ``event_time`` (null: not a real time), and the malformed ones."""
    landed = landed_topics(spark, feed(spark, base), [GEO_TOPIC if form == "geo" else PROV_TOPIC])
    records = landed.select(*RECORD_KEY, "kafka_ts", "value", F.col("value").alias("message"))
    parsed = parse_activity(records, form, keep=(*RECORD_KEY, "kafka_ts", "message"))
    return parsed.valid.withColumn("event_time", written_time(F.col("time"))), parsed.invalid


def events(spark: SparkSession, base: str, form: str) -> DataFrame:
    """The events of one form, each as it was sent first: by broker time, then partition, then offset."""
    valid, _ = _messages(spark, base, form)
    place = ["longitude", "latitude"] if form == "geo" else ["province"]
    sent = F.struct("kafka_ts", "kpartition", "koffset", "uid", "aid", "event_type", "event_time", *place)
    first = valid.where("event_time IS NOT NULL").groupBy("topic", "message").agg(F.min(sent).alias("first"))
    return first.select("topic", "first.*")


def all_events(spark: SparkSession, base: str) -> DataFrame:
    """``(topic, kpartition, koffset, uid, aid, event_time)`` of both forms."""
    return events(spark, base, "geo").unionByName(events(spark, base, "prov"), allowMissingColumns=True).select(
        *RECORD_KEY, "uid", "aid", "event_time")


def with_known_province(rows: DataFrame, regions: DataFrame) -> DataFrame:
    """``rows`` with a written province replaced by that of a region equal but for case and outer spaces, else null."""
    same = F.lower(F.trim("province"))
    known = regions.groupBy(same.alias("_same")).agg(F.min("province").alias("_known"))
    return rows.withColumn("_same", same).join(known, "_same", "left").withColumn("province", F.col("_known")).drop("_same", "_known")


def rejected_messages(spark: SparkSession, base: str) -> DataFrame:
    """Messages of both topics that are malformed or have no real time: topic, partition, offset and value."""
    parts = []
    for form in ("geo", "prov"):
        valid, invalid = _messages(spark, base, form)
        parts += [invalid.select(*RECORD_KEY, F.col("message").alias("value")),
                  valid.where("event_time IS NULL").select(*RECORD_KEY, F.col("message").alias("value"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3]).distinct()


def activity_event_table(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """Build, or rebuild, the stored event table under ``target``, one folder per UTC day, and return its rows.

    Rejected messages go to ``target/rejected``, kept in the same way. Lookups
    neither lose nor repeat an event. Readers see the earlier table until the new one is whole.
    """
    target = target or work_dir(spark, "activity_events")
    regions = read_table(spark, base, "region_boxes")
    located = with_locations(events(spark, base, "geo"), regions).select(*RECORD_KEY, "uid", "aid", "event_type", "event_time", "province")
    both = located.unionByName(with_known_province(events(spark, base, "prov"), regions).select(*located.columns))
    named = with_names(both, read_table(spark, base, "activities")).select(*EVENT_COLUMNS)
    # Days are counted from the epoch in UTC, whatever the session's time zone.
    rows = named.withColumn("day", F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int")))
    table = PartedTable(spark, f"{target}/events", "day")
    table.replace(rows)
    rejected = PartedTable(spark, f"{target}/rejected", "topic")
    rejected.replace(rejected_messages(spark, base))
    return table.read(rows.schema).select(*EVENT_COLUMNS)


# --------------------------------------------------------------------------- who takes part

def first_days(daily: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """The index ``(aid, uid, day)`` of the first day on which each user took part in each activity.

    With the index of earlier input as ``known``, only new events have to be read to bring it up to date.
    """
    seen = daily.select("aid", "uid", "day")
    return (seen if known is None else seen.unionByName(known.select("aid", "uid", "day"))).groupBy("aid", "uid").agg(F.min("day").alias("day"))


def daily_reach(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Per activity and UTC day: events, distinct users, and users who were never in it before.

    ``rows`` are events with ``aid``, ``uid`` and ``event_time``; ``known`` is the
    index of first days of all events on earlier input. Events are added up per
    user and day first, so neither a busy activity nor a busy user fills a task.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("event_time") / 86400).cast("int"))
    daily = rows.groupBy("aid", "uid", day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
    new = first_days(daily, known).groupBy("aid", "day").agg(F.count(F.lit(1)).alias("new_users"))
    reach = daily.groupBy("aid", "day").agg(F.sum("n").alias("events"), F.count(F.lit(1)).alias("users"))
    return reach.join(new, ["aid", "day"], "left").select("aid", "day", "events", "users", F.coalesce("new_users", F.lit(0)).alias("new_users"))


def activity_daily_users(spark: SparkSession, base: str) -> DataFrame:
    """Daily reach of every activity over both topics."""
    return daily_reach(all_events(spark, base))


def activity_user_visits(spark: SparkSession, base: str, gap_us: int = VISIT_GAP_US) -> DataFrame:
    """Per user, visits that end after 30 minutes without an event, with their events and distinct activities.

    Events are counted per activity of a visit first, so even a user with a third of all events is spread over tasks.
    """
    rows = all_events(spark, base).withColumn("at", F.unix_micros("event_time"))
    started = with_session_start(rows, ["uid"], "at", [], gap_us, out="visit")
    per_activity = started.groupBy("uid", "visit", "aid").agg(F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    visits = per_activity.groupBy("uid", "visit").agg(F.max("last").alias("last"), F.sum("n").alias("events"), F.count(F.lit(1)).alias("activities"))
    return visits.select("uid", F.timestamp_micros("visit").alias("visit_start"), F.timestamp_micros("last").alias("visit_end"), "events", "activities")


def activity_related(spark: SparkSession, base: str, count: int = 5) -> DataFrame:
    """For every activity, the five others whose users overlap most with its own; all valid messages count."""
    members = None
    for form in ("geo", "prov"):
        valid, _ = _messages(spark, base, form)
        members = valid.select("aid", "uid") if members is None else members.unionByName(valid.select("aid", "uid"))
    return most_similar(members.distinct(), "aid", "uid", count).select(
        "aid", "rank", F.col("related").alias("related_aid"), F.col("common").alias("common_users"), "similarity")
