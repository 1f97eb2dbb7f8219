"""User hooks: a custom record parser in place of the default one, and per-tag value converters."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shardline.functions.sequence import seq_key
from shardline.functions.values import as_map, canonical_json
from shardline.operators.ordering import number_rows
from shardline.operators.reads import single_pass
from shardline.operators.typed import _parsed_sql
from shardline.sources.tables import Tables

Parser = Callable[[DataFrame], DataFrame]
POSITION_COLUMNS = ("stream_arn", "shard_id", "sequence_number")


def apply_parser(records: DataFrame, parser: Parser) -> DataFrame:
    """Apply a user's record transform; its output must still carry the record's position.

    Raises ``ValueError`` when the transform drops stream_arn, shard_id or
    sequence_number, because delivery order and progress depend on them.
    """
    parsed = parser(records)
    missing = [c for c in POSITION_COLUMNS if c not in parsed.columns]
    if missing:
        raise ValueError(f"the record parser must keep the position columns; missing: {', '.join(missing)}")
    return parsed


def key_and_size_parser(records: DataFrame) -> DataFrame:
    """Example parser: the record's position, event, canonical item key and attribute counts."""
    return records.select(
        *POSITION_COLUMNS, "event_name", canonical_json("keys").alias("item_key"),
        F.size(as_map("new_image")).alias("n_new_attributes"), F.size(as_map("old_image")).alias("n_old_attributes"))


def read_with_parser(records: DataFrame, listing: DataFrame, parser: Parser,
                     position: str = "TRIM_HORIZON", number: str | None = None) -> DataFrame:
    """A bounded read whose records go through ``parser`` instead of the default parser, in replay order."""
    res = single_pass(records, listing, position, number)
    parsed = apply_parser(res.selected.select(*records.columns), parser)
    # A record's place follows from its shard and number, both of which the parser keeps.
    place = res.shards.select("stream_arn", "shard_id", F.col("depth").alias("_depth"), F.col("start_key").alias("_start"))
    placed = parsed.join(place, on=["stream_arn", "shard_id"], how="inner").withColumn("_number", seq_key("sequence_number"))
    order = [F.col("_depth").asc_nulls_last(), F.col("_start").asc_nulls_last(), "shard_id", "_number"]
    return number_rows(placed, ["stream_arn"], order, out="replay_pos").drop("_depth", "_start", "_number")


def custom_parser(spark: SparkSession, base_dir: str, parser: Parser = key_and_size_parser) -> DataFrame:
    """A bounded read from the trim horizon with a user's parser in place of the default one."""
    t = Tables(spark, base_dir)
    return read_with_parser(t.change_records, t.shard_listing, parser)


SqlConverter = Callable[[str], str]

# Example conversions: binary payloads unpacked to hex, everything else kept as text.
UNPACK_BINARY: Mapping[str, SqlConverter] = {
    "B": lambda p: f"hex(CASE WHEN {p} RLIKE r'\\A(?:[A-Za-z0-9+/]{{4}})*(?:[A-Za-z0-9+/]{{2}}==|[A-Za-z0-9+/]{{3}}=)?\\z' "
                   f"THEN unbase64({p}) END)",
    "BS": lambda p: f"array_join(transform(from_json({p}, 'array<string>'), m -> hex(unbase64(m))), ',')",
}


def convert_attributes(records: DataFrame, converters: Mapping[str, SqlConverter],
                       id_cols=("stream_arn", "shard_id", "event_id")) -> DataFrame:
    """Every top-level attribute of every image converted by tag.

    ``converters`` maps a tag to a function from the payload's SQL to the
    converted value's SQL; tags without a converter keep the payload text.
    """
    from shardline.operators.decode import image_parts, top_values
    vals = top_values(image_parts(records, list(id_cols)), list(id_cols))
    parsed = vals.withColumn("_p", F.expr(_parsed_sql("value")))
    cases = " ".join(f"WHEN _p.tag = '{tag}' THEN CAST({fn('_p.payload')} AS STRING)"
                     for tag, fn in converters.items())
    converted = F.expr(f"CASE {cases} ELSE _p.payload END") if cases else F.col("_p.payload")
    return parsed.select(*id_cols, "part", "attribute", F.col("_p.tag").alias("tag"), converted.alias("value"))


def custom_converter(spark: SparkSession, base_dir: str,
                     converters: Mapping[str, SqlConverter] = UNPACK_BINARY) -> DataFrame:
    """Every attribute of every landed image converted with user per-tag conversions."""
    from shardline.operators.records import first_landing
    recs = first_landing(Tables(spark, base_dir).change_records.select(
        "stream_arn", "shard_id", "event_id", "sequence_number", "fetched_at", "keys", "new_image", "old_image"))
    return convert_attributes(recs, converters)
