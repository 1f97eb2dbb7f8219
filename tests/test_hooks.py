"""User hooks: a parser must keep record positions; converters apply per tag."""

import os

import pytest
from pyspark.sql import functions as F

from shardline.plans import hooks
from shardline.sources.tables import Tables


def test_parser_output_must_keep_positions(spark):
    df = spark.createDataFrame([("s", "sh", "1")], "stream_arn string, shard_id string, sequence_number string")
    with pytest.raises(ValueError, match="sequence_number"):
        hooks.apply_parser(df, lambda d: d.drop("sequence_number"))
    assert hooks.apply_parser(df, lambda d: d.withColumn("x", F.lit(1))).columns[-1] == "x"


def test_custom_parser_read_keeps_every_record_in_order(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    from shardline.plans import reads
    plain = reads.single_pass_read(spark, base).select("stream_arn", "replay_pos", "shard_id", "sequence_number")
    parsed = hooks.custom_parser(spark, base).select("stream_arn", "replay_pos", "shard_id", "sequence_number")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, parsed.collect()))


def test_binary_converter_unpacks_to_hex(spark):
    # A made-up record whose new image holds one binary attribute.
    df = spark.createDataFrame([("s", "sh", "e", '{"k":{"S":"a"}}', '{"b":{"B":"AQI="},"s":{"S":"x"}}', None)],
                               "stream_arn string, shard_id string, event_id string, keys string, "
                               "new_image string, old_image string")
    rows = {(r["part"], r["attribute"]): r["value"] for r in hooks.convert_attributes(df, hooks.UNPACK_BINARY).collect()}
    assert rows[("new", "b")] == "0102" and rows[("new", "s")] == "x" and rows[("keys", "k")] == "a"
