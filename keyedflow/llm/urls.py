"""URL filtering by given rules and by mined combinations of URL tokens.

A rule such as ``example.net/en/`` fits a host with all its subdomains and the
paths that begin with its path; the longest fitting rule decides. The URLs that
rules decide are the labels for FP-growth, which finds token combinations that
nearly always go with one verdict; undecided URLs with the same tokens count as
evidence against it. Rules pruned by support and confidence then
judge the other URLs: an index from each rule's rarest token to the rule brings
up the rules that can fit, and the surest one with all its tokens in the URL
decides. Where none fits, the verdict is ``allow``.

URLs are judged once per distinct set of tokens, so a host with a third of all
pages costs no more than any other. A null URL, or one without ``://``, has an
empty host and path.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm.tables import stage
from keyedflow.session import read_table

# (host, path, verdict)
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_SUPPORT = 0.005
LEAST_CONFIDENCE = 0.9
OTHERWISE = "allow"


def _after_scheme(url: str) -> Column:
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(F.col(url), at + 3, F.length(url))).otherwise("")
    return F.coalesce(rest, F.lit(""))


def with_parts(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lowered) and ``path`` added."""
    rest = _after_scheme(url)
    return (pages.withColumn("host", F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER))
            .withColumn("path", F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)))


def _fits(host: str, path: str) -> Column:
    return ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)


def given_rule(rules: list[tuple[str, str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its text and verdict, else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for host, path, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        found = F.when(_fits(host, path), F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(url: str = "url") -> Column:
    """Distinct tokens of a URL: labels of its host, all parts of its path, its depth, its ending and the names in its query."""
    folders = F.filter(F.split("path", "/"), lambda s: s != "")
    query = F.regexp_extract(_after_scheme(url), r"^[^?#]*\?([^#]*)", 1)
    return F.array_sort(F.array_distinct(F.concat(
        F.transform(F.filter(F.split("host", r"\."), lambda s: s != ""), lambda s: F.concat(F.lit("host:"), s)),
        F.transform(folders, lambda s: F.concat(F.lit("folder:"), s)),
        F.transform(F.filter(F.split(query, "&"), lambda s: s != ""), lambda s: F.concat(F.lit("name:"), F.substring_index(s, "=", 1))),
        F.array(F.concat(F.lit("depth:"), F.least(F.size(folders), F.lit(9)).cast("string")),
                F.concat(F.lit("ending:"), F.regexp_extract("path", r"\.([A-Za-z0-9]{1,5})$", 1))))))


def telling(rules: DataFrame) -> Callable[[Column], Column]:
    """A function that keeps only the tokens that ``rules`` need; least support bounds their number.

    Page numbers and the like would otherwise make every URL a set of its own.
    """
    known = [r.token for r in rules.select(F.explode("needs").alias("token")).distinct().collect()]
    return lambda found: F.filter(found, lambda t: t.isin(known))


def weighed(rules: DataFrame, n_labelled: int, undecided: DataFrame) -> DataFrame:
    """``rules`` with a ``confidence`` that counts the ``undecided`` URLs they fit as evidence against them.

    Without these, tokens that labels cover only in part, such as a host known
    by one folder, would seem sure.
    """
    sets = stage(undecided.select(telling(rules)(F.col("tokens")).alias("tokens")).groupBy("tokens").count(), "undecided_urls")
    against = fitting(sets, rules).join(sets, "tokens").groupBy("needs", "verdict").agg(F.sum("count").alias("against"))
    right = F.round(F.col("support") * n_labelled)
    return (rules.join(against, ["needs", "verdict"], "left")
            .withColumn("confidence", right / (F.round(right / F.col("confidence")) + F.coalesce("against", F.lit(0)))).drop("against"))


def mine(labelled: DataFrame, support: float = LEAST_SUPPORT, confidence: float = LEAST_CONFIDENCE,
         undecided: DataFrame | None = None) -> DataFrame:
    """Token combinations that go with one verdict: ``needs``, ``verdict``, ``confidence``, ``support``.

    ``labelled`` has ``tokens`` and ``verdict``. A combination is dropped when
    a part of it is as sure of the same verdict. ``undecided`` has the ``tokens``
    of URLs without a verdict, which count against every combination they hold.
    """
    marked = labelled.select(F.concat("tokens", F.array(F.concat(F.lit("verdict:"), "verdict"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(marked)
    rules = (model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
             .select(F.array_sort("antecedent").alias("needs"), F.substring(F.col("consequent")[0], 9, 20).alias("verdict"), "confidence", "support"))
    rules = stage(rules, "url_rules")
    if undecided is not None:
        rules = stage(weighed(rules, labelled.count(), undecided).where(F.col("confidence") >= confidence), "url_rules")
    shorter = rules.select(F.explode(F.transform("needs", lambda t: F.array_remove("needs", t))).alias("part"), "needs", "verdict", F.col("confidence").alias("c"))
    idle = (shorter.join(rules.select(F.col("needs").alias("part"), "verdict", "confidence"), ["part", "verdict"])
            .where("confidence >= c").select("needs", "verdict").distinct())
    return rules.join(idle, ["needs", "verdict"], "left_anti")


def fitting(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Each distinct ``tokens`` of ``urls`` with each of the ``rules`` that fits it."""
    distinct = urls.select("tokens").distinct()
    posting = distinct.select("tokens", F.explode("tokens").alias("token"))
    uses = posting.groupBy("token").count()
    entry = (rules.select("*", F.explode("needs").alias("token")).join(uses, "token")
             .groupBy("needs", "verdict", "confidence", "support")
             .agg(F.min(F.struct("count", "token")).getField("token").alias("token")))
    return posting.join(entry, "token").where(F.size(F.array_except("needs", "tokens")) == 0)


def judge(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest mined verdict for each distinct ``tokens`` of ``urls``, where a rule fits."""
    best = F.max(F.struct("confidence", "support", F.size("needs").alias("n"), "needs", "verdict"))
    return fitting(urls, rules).groupBy("tokens").agg(best.getField("verdict").alias("mined"))


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] | None = None, url: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (else null) and ``verdict`` added."""
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    parted = with_parts(pages.select(*kept), url).withColumn("_given", given_rule(RULES if rules is None else rules))
    urls = stage(parted.select(tokens(url).alias("tokens"), "_given"), "urls")
    undecided = urls.where("_given IS NULL").select("tokens")
    found = stage(mine(urls.where("_given IS NOT NULL").select("tokens", "_given.verdict"), undecided=undecided), "url_rules")
    keep = telling(found)
    mined = judge(undecided.select(keep(F.col("tokens")).alias("tokens")), found)
    return (parted.withColumn("_tokens", F.when(F.col("_given").isNull(), keep(tokens(url))))
            .join(mined.withColumnRenamed("tokens", "_tokens"), "_tokens", "left")
            .select(*kept, "host", "path", "_given.rule", F.coalesce("_given.verdict", "mined", F.lit(OTHERWISE)).alias("verdict")))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page, one row per row of ``pages``."""
    return filter_urls(read_table(spark, base, "pages").select("page_id", "url"))
