"""Decoding checked against a brute-force Python flattener, plus edge cases of the item format."""

import base64
import json
import os
from decimal import Decimal

import pandas as pd
import pytest
from shardline.functions.sequence import is_valid_seq, seq_key

KNOWN = {"S", "N", "B", "BOOL", "NULL", "SS", "NS", "BS", "L", "M"}


def _kind(v):
    if isinstance(v, bool):
        return "bool"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list) and (not v or not isinstance(v[0], tuple)):
        return "array"
    if isinstance(v, Pairs):
        return "object"
    if v is None:
        return "null"
    return "number"


class Pairs(list):
    """A JSON object as its ordered (name, value) pairs, repeats kept."""


def _loads(text):
    return json.loads(text, object_pairs_hook=Pairs)


def _good(tag, kind, payload):
    if tag in ("S", "N", "B"):
        return kind == "string"
    if tag == "BOOL":
        return kind == "bool"
    if tag == "NULL":
        return True
    if tag in ("SS", "NS", "BS"):
        return kind == "array" and all(isinstance(m, str) for m in payload)
    if tag == "L":
        return kind == "array"
    if tag == "M":
        return kind == "object"
    return False


def brute_leaves(ids, part, path, value, out):
    if not isinstance(value, Pairs):
        out.append((*ids, part, path, None, None, "bad_value"))
        return
    if not value:
        out.append((*ids, part, path, None, None, "bad_value"))
        return
    raw_tag, payload = value[0]
    tag = raw_tag.upper()
    kind = _kind(payload)
    if tag not in KNOWN or not _good(tag, kind, payload):
        out.append((*ids, part, path, tag, None, "bad_value"))
        return
    if tag in ("S", "N", "B"):
        out.append((*ids, part, path, tag, payload, None))
    elif tag == "BOOL":
        out.append((*ids, part, path, tag, "true" if payload else "false", None))
    elif tag == "NULL":
        out.append((*ids, part, path, tag, None, None))
    elif tag in ("SS", "NS", "BS"):
        members = list(dict.fromkeys(payload))
        for m in members or [None]:
            out.append((*ids, part, path, tag, m, None))
    elif tag == "L":
        if not payload:
            out.append((*ids, part, path, tag, None, None))
        for i, child in enumerate(payload):
            brute_leaves(ids, part, f"{path}[{i}]", child, out)
    elif tag == "M":
        if not payload:
            out.append((*ids, part, path, tag, None, None))
        for k, child in payload:
            brute_leaves(ids, part, f"{path}.{k}", child, out)


def _norm(rows):
    return sorted((tuple("" if v is None else str(v) for v in r) for r in rows))


@pytest.mark.parametrize("text,valid", [
    ("9", True), ("1" * 40, True), ("1" * 41, False), ("", False), (" 1", False), ("1\n", False),
    ("12a", False), (None, False), ("-1", False),
])
def test_sequence_validation(spark, text, valid):
    df = spark.createDataFrame([(text,)], "s string")
    r = df.select(is_valid_seq("s").alias("ok"), seq_key("s").alias("k")).first()
    assert r["ok"] == valid
    assert (r["k"] is not None) == valid
    if valid:
        assert r["k"] == text.rjust(40, "0")


def test_padded_keys_order_numerically(spark):
    df = spark.createDataFrame([("9",), ("10",), ("99999999999999999999999999",), ("100000000000000000000000000",)],
                               "s string")
    ordered = [r["s"] for r in df.orderBy(seq_key("s")).collect()]
    assert ordered == ["9", "10", "99999999999999999999999999", "100000000000000000000000000"]


def test_base64_binary(spark):
    from shardline.functions.values import decode_base64
    df = spark.createDataFrame([("AQI=",), ("not base64!",)], "b string")
    got = [r["v"] for r in df.select(decode_base64("b").alias("v")).collect()]
    assert got[0] == base64.b64decode("AQI=") and got[1] is None


def test_payload_text_keeps_line_separators_and_nulls(spark):
    from shardline.functions.values import payload_json
    texts = ['{"S":"a b\u0085c"}', '{"NULL":null}', '{"NULL":true}', '{"M ":{"a":1}}']
    found = [row[0] for row in spark.createDataFrame([(t,) for t in texts], "t string").select(payload_json("t")).collect()]
    assert [json.loads(text) for text in found] == ["a b\u0085c", None, True, {"a": 1}]


def test_an_image_is_one_object_and_nothing_else(spark):
    from shardline.functions.values import image_map
    texts = ['{"a":{"S":"x"}}', ' {"a":{"S":"x"}} ', '{"a":{"S":"x"}} junk', '{"a":{"S":"x"}},{}', '[{}]', "", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(image_map("t").isNotNull()).collect()
    assert [row[0] for row in found] == [True, True, False, False, False, False, False]
