"""Logged geocoder replies: the province they name, and a per-position cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.json import (PROVINCE_PATH, has_regeocode, parse_reply, path_string,
                                      reply_province)
from keyedflow.session import read_table


def geo_reply_province(spark: SparkSession, base: str) -> DataFrame:
    """Per reply, the province it names (status 200 only), else null."""
    r = read_table(spark, base, "geo_replies")
    return r.select("request_id", reply_province(F.col("http_status"), F.col("body")).alias("province"))


def latest_usable_replies(replies: DataFrame) -> DataFrame:
    """Latest usable reply per exact position, as a lookup cache.

    Usable: status 200, valid JSON and a non-empty ``regeocode`` object. The
    latest is by ``fetched_at``, ties to the greater ``request_id``; it is a
    grouped max over a struct, partially aggregated before the shuffle.
    """
    reply = parse_reply(F.col("body"))
    usable = replies.where((F.col("http_status") == 200) & has_regeocode(reply))
    cand = usable.select("longitude", "latitude", F.struct(
        "fetched_at", "request_id", path_string(reply, PROVINCE_PATH).alias("province")).alias("r"))
    best = cand.groupBy("longitude", "latitude").agg(F.max("r").alias("r"))
    return best.select("longitude", "latitude", "r.request_id", "r.fetched_at", "r.province")


def geo_reply_latest(spark: SparkSession, base: str) -> DataFrame:
    return latest_usable_replies(read_table(spark, base, "geo_replies"))
