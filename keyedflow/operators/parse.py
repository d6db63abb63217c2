"""Parsing of delimited text records into typed rows, with a quarantine.

Every parser here follows one rule set: a record is split on a single literal
character without quoting, trailing empty fields are dropped, extra fields are
ignored, and a typed field must match its pattern exactly (no blanks, ASCII
digits) and fit its type. A record that breaks a rule is not dropped silently:
it goes to the ``invalid`` side with its identifying columns and raw text, so a
job can write it to a quarantine folder.

Both sides come from the same lazy plan; nothing is collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.text import (
    field,
    split_keep_leading,
    strict_double,
    strict_int,
    strict_long,
    strict_money,
)

_CONVERTERS = {
    "str": lambda c: c,
    "int": strict_int,
    "long": strict_long,
    "double": strict_double,
    "money": strict_money,
}

# Event times are epoch milliseconds; beyond this a timestamp would overflow.
_MAX_EPOCH_MS = 9_223_372_036_854_775


@dataclass(frozen=True)
class Parsed:
    """The typed rows of a parse and the records set aside."""

    valid: DataFrame
    invalid: DataFrame
    labelled: DataFrame | None = None
    extra: dict | None = None

    def write_quarantine(self, path: str, mode: str = "overwrite") -> None:
        """Write the set-aside records (ids and raw text) as Parquet."""
        self.invalid.write.mode(mode).parquet(path)

    def store(self, folder: str) -> DataFrame:
        """Write every record once, split by validity, and return the typed rows.

        ``folder/valid=true`` holds the typed rows and ``folder/valid=false``
        the quarantine (ids and raw text): one pass over the input instead of
        one for the quarantine and another for the result.
        """
        self.labelled.write.mode("overwrite").partitionBy("valid").parquet(folder)
        spark = self.labelled.sparkSession
        written = spark.read.schema(self.labelled.schema).parquet(folder)
        typed = written.where("valid").select(*self.valid_columns)
        for name, expr in (self.extra or {}).items():
            typed = typed.withColumn(name, expr)
        return typed

    @property
    def valid_columns(self) -> list[str]:
        return [c for c in self.valid.columns if c not in (self.extra or {})]


@dataclass(frozen=True)
class Field:
    """One output field: its 1-based position in the split and its kind."""

    name: str
    index: int
    kind: str = "str"


def _records(text: Column, fields: Sequence[Field], sep: str | None,
             require=None) -> Column:
    """A one-element array holding the parsed record as a struct ``(_ok, fields...)``.

    Higher-order functions bind the split and the typed fields to lambda
    variables, so each is computed once per record however often the rules
    refer to it.
    """
    min_fields = max(f.index for f in fields)
    parts = F.array(F.array(text)) if sep is None else F.array(split_keep_leading(text, sep))
    typed = F.transform(parts, lambda p: F.struct(
        F.size(p).alias("_n"),
        *[_CONVERTERS[f.kind](field(p, f.index)).alias(f.name) for f in fields]))

    def check(t: Column) -> Column:
        ok = text.isNotNull() & (t["_n"] >= min_fields)
        for f in fields:
            if f.kind != "str":
                ok = ok & t[f.name].isNotNull()
        if require is not None:
            ok = ok & require(t)
        return F.struct(F.coalesce(ok, F.lit(False)).alias("_ok"),
                        *[t[f.name].alias(f.name) for f in fields])

    return F.transform(typed, check)


def parse_delimited(df: DataFrame, text_col: str, fields: Sequence[Field],
                    keep: Sequence[str], sep: str | None = ",",
                    extra: dict[str, Column] | None = None,
                    require=None) -> Parsed:
    """Split ``text_col`` and convert ``fields``; see the module rules.

    ``keep`` columns are carried to both outputs. ``sep=None`` takes the whole
    text as field 1. ``require`` maps the typed record (a struct column) to an
    extra validity rule; ``extra`` adds derived columns to the valid side only.
    Valid records are produced by a generator (``inline``) rather than a
    filter, so the parse is not repeated inside a pushed-down predicate.
    """
    recs = _records(F.col(text_col), fields, sep, require)
    valid = df.select(*keep, F.inline(F.filter(recs, lambda r: r["_ok"]))).drop("_ok")
    for name, expr in (extra or {}).items():
        valid = valid.withColumn(name, expr)
    invalid = df.where(F.exists(recs, lambda r: ~r["_ok"])).select(*keep, text_col)
    labelled = df.select(*keep, F.col(text_col).alias("_raw"), F.inline(recs)).select(
        *keep, *[f.name for f in fields],
        F.when(~F.col("_ok"), F.col("_raw")).alias(text_col), F.col("_ok").alias("valid"))
    return Parsed(valid, invalid, labelled, dict(extra or {}))


def parse_numbers(lines: DataFrame, text_col: str = "line",
                  keep: Sequence[str] = ("seq",)) -> Parsed:
    """One signed 32-bit integer per line -> ``num``."""
    return parse_delimited(lines, text_col, [Field("num", 1, "int")], keep, sep=None)


def parse_pairs(lines: DataFrame, text_col: str = "line",
                keep: Sequence[str] = ("seq",)) -> Parsed:
    """``word,num`` lines -> ``word`` (as written) and 32-bit ``num``."""
    return parse_delimited(lines, text_col, [Field("word", 1), Field("num", 2, "int")], keep)


def parse_ticks(lines: DataFrame, text_col: str = "line",
                keep: Sequence[str] = ("seq", "src")) -> Parsed:
    """``epoch_ms,word,num`` lines -> ``ms``, ``event_time``, ``word``, ``num``.

    The first field is taken at face value as milliseconds since the epoch in
    UTC, even when it looks like seconds.
    """
    return parse_delimited(
        lines, text_col,
        [Field("ms", 1, "long"), Field("word", 2), Field("num", 3, "int")], keep,
        require=lambda r: r["ms"].between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS),
        extra={"event_time": F.timestamp_millis("ms")})


def parse_orders(lines: DataFrame, text_col: str = "line",
                 keep: Sequence[str] = ("seq",)) -> Parsed:
    """``province,city,money`` lines -> exact ``money`` as decimal(18,2)."""
    return parse_delimited(
        lines, text_col,
        [Field("province", 1), Field("city", 2), Field("money", 3, "money")], keep)


ACTIVITY_PROV_FIELDS = [
    Field("uid", 1), Field("aid", 2), Field("time", 3),
    Field("event_type", 4, "int"), Field("province", 5),
]
ACTIVITY_GEO_FIELDS = [
    Field("uid", 1), Field("aid", 2), Field("time", 3),
    Field("event_type", 4, "int"), Field("longitude", 5, "double"),
    Field("latitude", 6, "double"),
]
RECORD_ID = ("topic", "kpartition", "koffset")


def parse_activity(records: DataFrame, form: str,
                   keep: Sequence[str] = RECORD_ID) -> Parsed:
    """Parse activity messages of one form, ``"prov"`` or ``"geo"``.

    ``records`` carries the record id columns and ``value``. Each valid
    message counts once (``count = 1``), ready to be summed per key.
    """
    fields = ACTIVITY_PROV_FIELDS if form == "prov" else ACTIVITY_GEO_FIELDS
    return parse_delimited(records, "value", fields, keep,
                           extra={"count": F.lit(1).cast("bigint")})


def is_valid(text: Column, fields: Sequence[Field], sep: str | None = ",") -> Column:
    """The validity rule of :func:`parse_delimited` as one boolean column."""
    return F.exists(_records(text, fields, sep), lambda r: r["_ok"])
