"""Typed access to JSON held as bytes or text, through Spark's Variant type.

Topic records carry UTF-8 JSON in binary columns. ``parse_bytes`` gives a Variant for a
record that is valid UTF-8 and valid JSON, and null otherwise; the getters below read one
field with an exact type test, so that ``"1500"`` is not mistaken for the number 1500.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_text(text: Column) -> Column:
    """Variant of JSON text, or null when the text is not JSON.

    The parser stops after the first value. As an element of an array that goes on with a
    marker, a text with anything after its value does not parse to that value and the marker.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"~end~"]')))
    return F.when(F.to_json(F.try_variant_get(listed, "$[1]", "variant")) == '"~end~"', F.try_parse_json(text))


def parse_bytes(raw: Column) -> Column:
    """Variant of UTF-8 JSON bytes; null for null, invalid UTF-8 or invalid JSON."""
    return F.when(F.is_valid_utf8(raw), parse_text(raw.cast("string")))


def json_type(v: Column) -> Column:
    """Type name of a Variant value: OBJECT<...>, ARRAY<...>, STRING, BIGINT, VOID (JSON null) ..."""
    return F.schema_of_variant(v)


def unpack(v: Column, names: list) -> Column:
    """A struct of the named keys' Variants when ``v`` holds a JSON object, else null.

    One cast reads every wanted key at once; a key that is absent gives SQL null, a key
    holding JSON null gives a Variant null. Later type tests run on these small scalars
    rather than on the whole object.
    """
    inner = ",".join(f"`{n}`:variant" for n in names)
    return F.try_variant_get(v, "$", f"struct<{inner}>")


def is_object(v: Column) -> Column:
    """True when the Variant holds a JSON object; false for other values and for null."""
    return F.coalesce(unpack(v, ["_"]).isNotNull(), F.lit(False))


def field(v: Column, name: str) -> Column:
    """The Variant of one key of an object; SQL null when the key is absent.

    A key present with JSON null gives a Variant null, which ``is_variant_null`` detects.
    """
    return F.variant_get(v, f"$['{name}']", "variant")


def integer_text(text: Column, spark_type: str = "int") -> Column:
    """Text holding an optionally signed integer, as ``spark_type``; else null."""
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast(spark_type))


def int_of(x: Column, spark_type: str = "bigint") -> Column:
    """A Variant scalar as ``spark_type`` when it is a JSON integer that fits, else null."""
    return F.when(json_type(x) == "BIGINT", F.try_variant_get(x, "$", spark_type))


def text_of(x: Column) -> Column:
    """A Variant scalar when it is a JSON string, else null."""
    return F.when(json_type(x) == "STRING", F.variant_get(x, "$", "string"))


def any_text_of(x: Column) -> Column:
    """Strings unchanged, other values as their JSON text, JSON null and absence as null."""
    t = json_type(x)
    return (F.when(t == "STRING", F.variant_get(x, "$", "string"))
            .when(x.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .otherwise(F.to_json(x)))


def lenient_double_of(x: Column) -> Column:
    """A JSON number, or text that reads as a number, as double; anything else null."""
    t = json_type(x)
    is_number = (t == "BIGINT") | (t == "DOUBLE") | t.startswith("DECIMAL") | (t == "FLOAT")
    text = F.trim(F.when(t == "STRING", F.try_variant_get(x, "$", "string")))
    return (F.when(is_number, F.try_variant_get(x, "$", "double"))
            .when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"), text.try_cast("double")))


def true_text_of(x: Column) -> Column:
    """True when a Variant scalar's text, lower-cased, is 'true'."""
    t = json_type(x)
    as_text = F.when(t == "STRING", F.variant_get(x, "$", "string")).otherwise(F.to_json(x))
    return F.coalesce(F.lower(as_text) == "true", F.lit(False))
