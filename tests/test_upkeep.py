"""Stored totals that follow the topics, erasure of users, payload fields and catalogue differences."""

import json
from pulsewire.operators.payload_fields import profile_fields
from tests.compare import diff


def test_payload_fields(spark):
    # Made-up payloads: nesting, repeated and escaped keys, arrays, and texts that are no JSON.
    texts = ['{"a": 1, "b": {"a": [1, {"c": null}, {"c": "x"}]}}', '{"a": "x", "a": 2.5e3, "\\u0062": true}', '{"b.a": []}',
             '[{"a": 1}, {"a": 2}]', "{broken", "", None, '{"a": NaN}', "7", json.dumps({"a": 10 ** 50})]
    rows = spark.createDataFrame(list(enumerate(texts)), "at int, text string")
    got = {(r.path, r.json_type): (r.events, r.first_ts, r.last_ts) for r in profile_fields(rows, "text", "at").collect()}
    assert got == {("a", "number"): (4, 0, 9), ("b", "object"): (1, 0, 0), ("b.a", "array"): (2, 0, 2),
                   ("b.a.c", "null"): (1, 0, 0), ("b.a.c", "string"): (1, 0, 0), ("b", "boolean"): (1, 1, 1)}
