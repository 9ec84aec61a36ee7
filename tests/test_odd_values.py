"""Odd values in records: trailing text, lenient numbers, short times, rows without an op."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pulsewire.functions.jsonvals import lenient_double_of, parse_text
from pulsewire.functions.times import parse_iso8601

UTC = dt.timezone.utc


def results(spark, values, expression):
    rows = spark.createDataFrame(list(enumerate(values)), "k int, x string").select("k", expression(F.col("x")).alias("y"))
    return [r.y for r in rows.orderBy("k").collect()]


@pytest.mark.parametrize("expression,cases", [
    (lambda x: F.to_json(parse_text(x)), {'{"a":1}': '{"a":1}', '{"a":1} junk': None, "1 2": None, " [1,2] \n": "[1,2]",
                                          "1,2": None, "": None, "null": "null", '"x"': '"x"', "tru": None}),
    (lambda x: lenient_double_of(F.try_parse_json(x)), {'"1500d"': None, '"0x1p3"': None, '"NaN"': None, '" 15.5 "': 15.5,
                                                        '"1e3"': 1000.0, "7": 7.0, '"n/a"': None}),
    (lambda x: F.unix_seconds(parse_iso8601(x)), {
        "2026-03-25T10:11": dt.datetime(2026, 3, 25, 10, 11, tzinfo=UTC).timestamp(),
        "20260325T1011+02:00": dt.datetime(2026, 3, 25, 8, 11, tzinfo=UTC).timestamp(), "2026-03-25": None}),
])
def test_parsing(spark, expression, cases):
    assert results(spark, list(cases), expression) == list(cases.values())


def record(offset, value, minute=0, partition=0):
    return ("t", partition, offset, dt.datetime(2026, 3, 25, 10, minute), b'{"id": 5}',
            None if value is None else json.dumps(value).encode())
