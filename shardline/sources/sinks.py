"""Written tables: versioned Parquet folders with commit-by-new-version semantics.

A table is a root folder holding ``v=00000001``, ``v=00000002``, ...  A write
never touches an existing version: it lands a new folder, and Spark's
``_SUCCESS`` marker commits it.  Readers take the highest committed version,
so a failed or replayed job leaves the current table as it was, and rerunning
a merge on the same input writes an identical version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "v="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


class VersionedTable:
    """A Parquet table whose writes are new, numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed_versions(self) -> list[int]:
        fs, hpath, jvm = _fs(self.spark, self.root)
        if not fs.exists(hpath):
            return []
        out = []
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(_PREFIX):
                marker = jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
                if fs.exists(marker):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return f"{self.root}/{_PREFIX}{version:08d}"

    def current(self) -> DataFrame | None:
        versions = self.committed_versions()
        if not versions:
            return None
        return self.spark.read.parquet(self.version_path(versions[-1]))

    def all_versions(self) -> DataFrame | None:
        """The rows of all versions together, for a table to which each version adds its own rows."""
        versions = self.committed_versions()
        return self.spark.read.parquet(*map(self.version_path, versions)) if versions else None

    def commit(self, df: DataFrame, partition_by: list[str] | None = None,
               sort_within: list | None = None) -> str:
        versions = self.committed_versions()
        path = self.version_path((versions[-1] + 1) if versions else 1)
        if sort_within:
            df = df.sortWithinPartitions(*sort_within)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path


def upsert_by_key(table: VersionedTable, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``rows`` into ``table`` by key: their rows replace the table's rows with the same key.

    Returns the new current table.  Running the merge again with the same
    rows commits a version with the same content.
    """
    current = table.current()
    merged = rows if current is None else current.join(rows.select(*keys), on=keys, how="left_anti").unionByName(
        rows.select(*current.columns) if set(current.columns) == set(rows.columns) else rows)
    path = table.commit(merged)
    return table.spark.read.parquet(path)
