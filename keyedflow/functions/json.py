"""Reading fields out of geocoder replies.

Replies are parsed with ``try_parse_json`` into a VARIANT, which validates the
whole text: a truncated reply is null even when the wanted key appears before
the cut, which a lazy path reader such as ``get_json_object`` would miss.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Where a reverse-geocoding reply keeps the province of the position asked about.
PROVINCE_PATH = "$.regeocode.addressComponent.province"
REGEOCODE_PATH = "$.regeocode"


def parse_reply(body: Column) -> Column:
    """The reply as a VARIANT, or null when the body is null or not valid JSON."""
    return F.try_parse_json(body)


def has_regeocode(reply: Column) -> Column:
    """True when ``regeocode`` is a non-empty JSON object."""
    rg = F.try_variant_get(reply, REGEOCODE_PATH, "variant")
    return (
        F.coalesce(F.schema_of_variant(rg).startswith("OBJECT<"), F.lit(False))
        & (F.coalesce(F.size(F.json_object_keys(F.to_json(rg))), F.lit(0)) > 0)
    )


def path_value_text(reply: Column, path: str) -> Column:
    """A JSON string at ``path`` as its decoded text; any other value as compact JSON."""
    v = F.try_variant_get(reply, path, "variant")
    is_string = F.schema_of_variant(v) == "STRING"
    return (
        F.when(v.isNull() | F.is_variant_null(v), F.lit(None).cast("string"))
        .when(is_string, F.try_variant_get(reply, path, "string"))
        .otherwise(F.to_json(v))
    )


def path_string(reply: Column, path: str) -> Column:
    """A JSON string at ``path`` as its decoded text; null for any other value."""
    v = F.try_variant_get(reply, path, "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(reply, path, "string"))


def reply_province(status: Column, body: Column) -> Column:
    """Province named by a reply: only for status 200 with a non-empty ``regeocode``.

    A string gives its text with escapes decoded; another JSON value, such as
    the empty array used for places in no province, gives its compact JSON.
    """
    reply = parse_reply(body)
    return F.when((status == 200) & has_regeocode(reply), path_value_text(reply, PROVINCE_PATH))
