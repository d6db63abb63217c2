"""Secrets in texts: plain patterns, and credentials whose parts stand near each other.

Three patterns are reported wherever they match: assignments to names such as
``password``, access keys and long hexadecimal runs. Weaker candidates (key
ids, random-looking strings, service addresses) are reported only where
complementary parts stand within ``SCOPE`` characters of each other: an
interval join of the candidates of a text pairs them up. Spans are in code
points, with an exclusive end. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tables import stage
from keyedflow.session import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Greedy runs: asking for the least length here gives the same spans as testing it afterwards.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
BASE = ["assign", "access", "hex"]

KEY_ID = r"(?<![A-Za-z0-9])(?:ASIA|AIDA|AROA|AGPA|SK|AC)[A-Z0-9]{14,}(?![A-Za-z0-9])"
# An equals sign may stand before a secret, as in KEY=value; it belongs to one only as padding at the end.
KEY_SECRET = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{24,}={0,2}"
ENDPOINT = r"""[a-z][a-z0-9+.-]{1,15}://[^\s"'<>]+"""
KINDS = [*BASE, "key_id", "key_secret", "endpoint"]
SCOPE = 300
MARK = "[secret]"
GATHERED = 256


def _quick(pattern: str) -> str:
    """A cheap test that every match of the pattern passes."""
    return {ASSIGN: r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]", ENDPOINT: "://"}.get(pattern, pattern)


def gathered(values: Column, none: Column, step: Callable[[Column, Column], tuple[Column, Column]],
             finish: Callable[[Column, Column], Column]) -> Column:
    """Walk over an array with a position that starts at 0.

    ``step(at, value)`` gives the next position and an array of what to keep, and
    ``finish(at, kept)`` the result; ``none`` is an empty array of that kind. Adding to
    an array copies it, so items are gathered in blocks first, which keeps texts with very many matches fast.
    """
    def one(held: Column, value: Column) -> Column:
        at, kept = step(held["at"], value)
        return F.struct(at.alias("at"), F.concat(held["kept"], kept).alias("kept"))

    def block(held: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(held["at"].alias("at"), none.alias("kept")), one, lambda found: F.struct(
            found["at"].alias("at"), F.concat(held["kept"], F.array(found["kept"])).alias("kept")))

    def walk(whole: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(whole) / GATHERED).cast("int"))
        parts = F.transform(numbers, lambda i: F.slice(whole, i * GATHERED + 1, F.lit(GATHERED)))
        return F.aggregate(parts, F.struct(F.lit(0).alias("at"), F.array(none).alias("kept")), block,
                           lambda found: finish(found["at"], F.flatten(found["kept"])))

    # The array is bound to a name, so that it is made once.
    return F.transform(F.array(values), walk)[0]


def matches(text: Column, kind: str, pattern: str) -> Column:
    """All matches of a pattern as an array of ``(start, end, rank, kind, body)``, leftmost first and apart."""
    rank = KINDS.index(kind)
    none = F.array().cast("array<struct<start:int,end:int,rank:int,kind:string,body:string>>")
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("body"))

    def step(at: Column, pair: Column) -> tuple[Column, Column]:
        start = at + F.length(pair["gap"])
        end = start + F.length(pair["body"])
        span = F.struct(start.alias("start"), end.alias("end"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), pair["body"].alias("body"))
        return F.coalesce(end, start), F.when(end.isNull(), none).otherwise(F.array(span))

    return F.when(text.rlike(_quick(pattern)), gathered(pairs, none, step, lambda at, found: found)).otherwise(none)


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``text_key``, the base spans ``base`` and the weak candidates ``parts`` instead of its text."""
    body = F.coalesce(F.col(text), F.lit(""))
    kept = [c for c in docs.columns if c not in (text, "base", "parts", "text_key")]
    assign = F.filter(matches(body, "assign", ASSIGN), lambda m: F.length(F.regexp_extract(m["body"], ASSIGN, 2)) >= 12)
    plain = F.concat(assign, matches(body, "access", ACCESS), matches(body, "hex", HEX))
    weak = F.concat(matches(body, "key_id", KEY_ID), matches(body, "key_secret", KEY_SECRET), matches(body, "endpoint", ENDPOINT))
    bare = lambda spans: F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return docs.select(*kept, F.md5(body).alias("text_key"), bare(plain).alias("base"), bare(weak).alias("parts"))


def linked_parts(scanned: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak candidates with their complement near by: ``text_key`` and ``linked``, an array of spans.

    A secret string needs a key id (an access key counts as one) within the
    scope, and a key id needs a secret string; an address needs both. Equal texts are
    joined once. Each candidate is looked up in every bin from its start to a
    scope past its end, which finds all that start after it however long it is.
    Matches of one kind never overlap, so a scope holds few of them and the
    join stays in proportion to the length of the candidates.
    """
    wanted = scanned.where(F.exists("parts", lambda p: p["kind"] != "endpoint")).select("text_key", "base", "parts")
    parts = wanted.select("text_key", F.explode(F.concat("parts", F.filter("base", lambda s: s["kind"] == "access"))).alias("p")).distinct()
    parts = parts.select("text_key", "p", F.when(F.col("p.kind").isin("access", "key_id"), "id").otherwise(F.col("p.kind")).alias("role"))
    reach = parts.select("*", F.explode(F.expr(f"sequence(p.start div {scope}, (p.end + {scope}) div {scope})")).alias("bin"))
    later = parts.select("text_key", F.col("p").alias("q"), F.col("role").alias("other"), F.expr(f"p.start div {scope}").alias("bin"))
    pairs = (reach.join(later, ["text_key", "bin"]).where("role <> other")
             .where((F.col("q.start") >= F.col("p.start")) & (F.col("q.start") < F.col("p.end") + scope)))
    both = F.array(F.struct("p", "role", "other"), F.struct(F.col("q").alias("p"), F.col("other").alias("role"), F.col("role").alias("other")))
    met = (pairs.select("text_key", F.explode(both).alias("m")).select("text_key", "m.*")
           .groupBy("text_key", "p", "role").agg(F.collect_set("other").alias("others")))
    complete = (F.when(F.col("role") == "id", F.array_contains("others", "key_secret"))
                .when(F.col("role") == "key_secret", F.array_contains("others", "id"))
                .otherwise(F.array_contains("others", "key_secret") & F.array_contains("others", "id")))
    return (met.where(complete & (F.col("p.kind") != "access"))
            .groupBy("text_key").agg(F.array_sort(F.collect_list("p")).alias("linked")))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, by start and then kind, with commas between."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the plain spans, and all spans.

    One row per row of ``documents``.
    """
    scanned = stage(scan(read_table(spark, base, "documents").select("doc_id", "text")), "secret_scan")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    none = F.array().cast(scanned.schema["base"].dataType)
    return scanned.join(linked_parts(scanned), "text_key", "left").select(
        "doc_id", *[count(k) for k in BASE], F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", F.coalesce("linked", none))).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; other texts stay as they are.

    Columns are those of ``docs``; ``n_chars``, where there is one, follows the new text.
    """
    scanned = stage(scan(docs.select("text")).distinct(), "secret_scan")
    found = (scanned.join(linked_parts(scanned), "text_key", "left")
             .withColumn("_spans", F.array_sort(F.concat("base", F.coalesce("linked", F.array().cast(scanned.schema["base"].dataType)))))
             .where(F.size("_spans") > 0).select(F.col("text_key").alias("_key"), "_spans"))

    def cut(at: Column, span: Column) -> tuple[Column, Column]:
        before = F.substring("text", at + 1, span["start"] - at)
        return F.greatest(at, span["end"]), F.when(span["start"] >= at, F.array(before, F.lit(MARK))).otherwise(none)

    none = F.array().cast("array<string>")
    clean = gathered(F.col("_spans"), none, cut, lambda at, kept: F.concat(F.array_join(kept, ""), F.substring("text", at + 1, F.length("text"))))
    out = (docs.join(found, F.md5(F.coalesce("text", F.lit(""))) == F.col("_key"), "left")
           .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(clean)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))
    return out.select(*docs.columns)
