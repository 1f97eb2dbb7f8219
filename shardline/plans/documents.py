"""Exports of item images for readers that know nothing of type tags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shardline.operators.decode import PARTS, image_parts
from shardline.operators.documents import Converter, plain_document
from shardline.operators.records import RECORD_ID, first_landing
from shardline.session import scratch_path
from shardline.sources.sinks import VersionedTable
from shardline.sources.tables import Tables


def export_plain_documents(spark: SparkSession, base_dir: str, converters: Mapping[str, Converter] | None = None,
                           root: str | None = None) -> DataFrame:
    """Write every record's new and old image as a plain JSON document, one row per image.

    ``converters`` replaces the conversion of some tags. The export is a new version of the table at ``root``, by
    default in a new folder; running it again replaces what readers see.
    """
    records = first_landing(Tables(spark, base_dir).change_records.select(
        *RECORD_ID, "sequence_number", "fetched_at", "new_image", "old_image"))
    images = image_parts(records, RECORD_ID, [part for part in PARTS if part[0] != "keys"])
    table = VersionedTable(spark, root or scratch_path(spark, "documents"))
    table.commit(images.select(*RECORD_ID, "part", plain_document("image", converters).alias("converted"))
                 .select(*RECORD_ID, "part", "converted.*"))
    return table.current()
