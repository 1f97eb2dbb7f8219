"""Plain documents: every tag, nesting, defects and converters of the user's own, on made-up images."""

import json
from decimal import Decimal

import pytest

from shardline.operators.documents import plain_document
from shardline.plans.documents import export_plain_documents

DEEP = 60
IMAGES = [
    ('{"a":{"S":"x"},"b":{"n":"00012"},"c":{"BOOL":false},"d":{"NULL":true},"e":{"B":"AQI="}}',
     {"a": "x", "b": 12, "c": False, "d": None, "e": "0102"}, 0),
    ('{"s":{"SS":["b","a","b"]},"n":{"NS":["10","9","1E1"]},"b":{"BS":["/w==","AQI="]},"none":{"SS":[]}}',
     {"s": ["a", "b"], "n": [9, 10], "b": ["0102", "ff"], "none": []}, 0),
    ('{"l":{"L":[{"N":"-0"},{"M":{"k":{"L":[{"NS":["2","x"]},{"S":1}]}}},{}]},"u":{"XX":"1"}}',
     {"l": [0, {"k": [None, None]}, None], "u": None}, 4),
    ('{"n":{"N":"123456789012345678901234567890123456789012345.5"}}', {"n": Decimal("123456789012345678901234567890123456789012345.5")}, 0),
    ('{"x":' + '{"L":[' * DEEP + '{"N":"7"}' + "]}" * DEEP + "}", None, 0),
    ('{"s":{"S":"café \\ud800"}}', {"s": "café \ud800"}, 0),
    ('{"a":{"S":"x"}} more', None, 1), ("[1]", None, 1), ("", None, 1), ("{}", {}, 0)]


def test_documents_hold_plain_values_at_every_depth(spark):
    rows = spark.createDataFrame([(k, image) for k, (image, _, _) in enumerate(IMAGES)] + [(99, None)], "k int, image string")
    found = {row.k: row.plain for row in rows.select("k", plain_document("image").alias("plain")).collect()}
    assert found[99].document is None and found[99].n_errors is None
    for k, (image, expected, n_errors) in enumerate(IMAGES):
        assert found[k].n_errors == n_errors, image
        document = found[k].document and json.loads(found[k].document, parse_float=Decimal)
        if k == 4:
            for _ in range(DEEP):
                document = document["x"] if isinstance(document, dict) else document[0]
            expected = [7]
        assert document == expected, image


def test_a_converter_of_each_tag_applies_inside_lists_maps_and_sets(spark):
    def named(tag):
        return lambda value: f"{tag}({','.join(value) if isinstance(value, (list, dict)) else value})"
    tags = ("S", "N", "B", "BOOL", "NULL", "SS", "NS", "BS", "L", "M")
    image = ('{"a":{"L":[{"S":"x"},{"N":"1"},{"B":"AQ=="},{"BOOL":true},{"NULL":true}]},'
             '"b":{"L":[{"SS":["x"]},{"NS":["1"]},{"BS":["AQ=="]},{"M":{"k":{"S":"y"}}}]}}')
    row = spark.createDataFrame([(image,)], "image string").select(
        plain_document("image", {tag: named(tag) for tag in tags}).alias("plain")).first().plain
    assert json.loads(row.document) == {
        "a": "L(S(x),N(1),B(AQ==),BOOL(True),NULL(None))", "b": "L(SS(S(x)),NS(N(1)),BS(B(AQ==)),M(k))"}
    with pytest.raises(ValueError, match="XX"):
        plain_document("image", {"XX": str})


def test_export_writes_each_image_once_and_replaces_the_last_export(spark, tmp_path):
    rows = [("s", "sh", "e1", "1", 2, '{"a":{"S":"late"}}', None), ("s", "sh", "e1", "1", 1, '{"a":{"S":"first"}}', None),
            ("s", "sh", "e2", "2", 1, '{"a":{"N":"?"}}', '{"a":{"N":"5"}}'), ("s", "sh", "e3", "3", 1, None, None)]
    spark.createDataFrame(rows, "stream_arn string, shard_id string, event_id string, sequence_number string, at long, new_image string, "
                          "old_image string").selectExpr("*", "timestamp_seconds(at) AS fetched_at").write.parquet(f"{tmp_path}/change_records.parquet")
    for _ in range(2):
        found = export_plain_documents(spark, str(tmp_path), root=f"{tmp_path}/export").collect()
        assert sorted((r.event_id, r.part, r.document, r.n_errors) for r in found) == [
            ("e1", "new", '{"a":"first"}', 0), ("e2", "new", '{"a":null}', 1), ("e2", "old", '{"a":5}', 0)]
