"""Typed access to JSON request bodies through Spark's VARIANT type.

A body is parsed once with ``try_parse_json``; invalid JSON gives null. Field
checks look at the JSON type of the value (``schema_of_variant``), so the number
5 and the text "5" are told apart, and a JSON null is told apart from a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(body: Column) -> Column:
    """The body's one JSON value; null for invalid JSON and for anything after the value.

    The parser stops at the end of the first value, so the body is read as a field of a
    larger object: text after the value breaks that object or hides its last field.
    """
    whole = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"end_of_body":true}')))
    ended = F.try_variant_get(whole, "$.end_of_body", "boolean")
    return F.when(ended, F.variant_get(whole, "$.body", "variant"))


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object (false for invalid JSON, arrays and scalars)."""
    return F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False))


def _value(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(v: Column, name: str) -> Column:
    """JSON type of a field: null when the key is missing, 'VOID' for a JSON null."""
    return F.schema_of_variant(_value(v, name))


def present(v: Column, name: str) -> Column:
    """The key exists and its value is not JSON null."""
    t = json_type(v, name)
    return t.isNotNull() & (t != "VOID")


def absent(v: Column, name: str) -> Column:
    """The key is missing or holds JSON null."""
    return ~present(v, name)


def is_text(v: Column, name: str) -> Column:
    return F.coalesce(json_type(v, name) == "STRING", F.lit(False))


def is_integer(v: Column, name: str) -> Column:
    t = json_type(v, name)
    return F.coalesce(t.isin(*_INTEGER_TYPES) | t.rlike(r"^DECIMAL\(\d+,0\)$"), F.lit(False))


def is_number(v: Column, name: str) -> Column:
    t = json_type(v, name)
    return F.coalesce(t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL"), F.lit(False))


def get(v: Column, name: str, type_: str) -> Column:
    """The field cast to ``type_``; null when missing, JSON null or not castable."""
    return F.try_variant_get(v, f"$.{name}", type_)


def optional_ok(v: Column, name: str, check) -> Column:
    """An optional field passes when absent/null or when ``check`` holds."""
    return absent(v, name) | check(v, name)
