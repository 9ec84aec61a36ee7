"""Which fields occur in a column of JSON text."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "number"}


def _no_constant(name: str):
    raise ValueError(f"{name} is no JSON")


def fields_of(text: str | None) -> list[tuple[str, str]]:
    """The distinct (path, JSON type) pairs of a text's fields at any depth; none if it is no JSON."""
    try:  # numbers are only told from other types, so their digits are not converted
        left = [("", json.loads(text, parse_int=len, parse_float=len, parse_constant=_no_constant))] if text else []
    except (ValueError, RecursionError):
        return []
    found = {}
    while left:
        path, value = left.pop()
        if isinstance(value, list):
            left.extend((path, v) for v in value if isinstance(v, (dict, list)))
        elif isinstance(value, dict):
            for key, v in value.items():
                below = path + key.encode("utf-8", "replace").decode()
                found[below, TYPES[type(v)]] = None
                left.append((below + ".", v))
    return list(found)


def profile_fields(rows: DataFrame, text_col: str, time_col: str) -> DataFrame:
    """Per field path and JSON type: rows that hold it, and their first and last time.

    Arrays add nothing to a path. Each row gives a field once, and fields are counted within each input
    partition before they are shuffled."""
    @F.pandas_udf("array<struct<path: string, json_type: string>>")
    def fields(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"path": p, "json_type": j} for p, j in fields_of(t)])

    return (rows.select(F.col(time_col).alias("_time"), F.explode(fields(F.col(text_col))).alias("_field"))
            .groupBy("_field.path", "_field.json_type")
            .agg(F.count(F.lit(1)).alias("events"), F.min("_time").alias("first_ts"), F.max("_time").alias("last_ts")))
