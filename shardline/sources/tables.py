"""The landed tables, read from Parquet.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder.  Readers return plain DataFrames; callers select the columns they
need so that Spark prunes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

STREAM_CATALOG = "stream_catalog"
SHARD_LISTING = "shard_listing"
CHANGE_RECORDS = "change_records"
RECORD_PAGES = "record_pages"
READER_PROGRESS = "reader_progress"
READ_REQUESTS = "read_requests"
ITEM_SCHEMAS = "item_schemas"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table."""
    return spark.read.parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
