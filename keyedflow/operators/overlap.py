"""How much the members of sets overlap, for all pairs of sets that share any."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def common_members(members: DataFrame, group: str, member: str, slice_size: int = 1000) -> DataFrame:
    """``(a, b, common)`` with ``a < b``: the number of members that two groups share, where it is 1 or more.

    ``members`` holds each ``(group, member)`` once. A member of n groups links
    n * n / 2 pairs. Its groups are dealt into slices of about ``slice_size``, and
    each two slices meet under a key of their own, so a member of very many groups
    is spread over tasks. Pairs are counted before they are shuffled.
    """
    slices = F.ceil(F.count(F.lit(1)) / slice_size).cast("int")
    sliced = members.join(members.groupBy(member).agg(slices.alias("_slices")), member).select(
        member, F.col(group), F.pmod(F.xxhash64(group), "_slices").cast("int").alias("_own"),
        F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_other"))
    first = sliced.select(member, F.col("_own").alias("_i"), F.col("_other").alias("_j"), F.col(group).alias("a"))
    second = sliced.select(member, F.col("_other").alias("_i"), F.col("_own").alias("_j"), F.col(group).alias("b"))
    return first.join(second, [member, "_i", "_j"]).where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))


def most_similar(members: DataFrame, group: str, member: str, count: int, slice_size: int = 1000) -> DataFrame:
    """``(group, rank, related, common, similarity)``: the ``count`` groups most like each, by shared members over all members.

    Equal similarities are ranked by the lesser group. Groups that share no member are never related.
    """
    pairs = common_members(members, group, member, slice_size)
    both = pairs.select("a", "b", "common").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "common"))
    size = members.groupBy(group).agg(F.count(F.lit(1)).alias("size"))
    sized = both.join(size.select(F.col(group).alias("a"), F.col("size").alias("_a")), "a").join(
        size.select(F.col(group).alias("b"), F.col("size").alias("_b")), "b")
    scored = sized.withColumn("similarity", F.col("common") / (F.col("_a") + F.col("_b") - F.col("common")))
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("similarity"), "b"))
    return scored.withColumn("rank", place).where(F.col("rank") <= count).select(
        F.col("a").alias(group), "rank", F.col("b").alias("related"), "common", "similarity")
