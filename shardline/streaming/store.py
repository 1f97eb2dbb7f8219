"""State written per micro-batch id, readable as of any earlier batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_PREFIX = "batch="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


class BatchStore:
    """A folder of per-batch Parquet outputs: ``<root>/batch=<id>``.

    ``write`` overwrites the folder of its batch id, so a replayed batch
    replaces what it wrote before.  Readers only see committed folders.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, batch_id: int) -> str:
        return f"{self.root}/{_PREFIX}{batch_id:012d}"

    def batches(self, before: int | None = None) -> list[int]:
        fs, hpath, jvm = _fs(self.spark, self.root)
        if not fs.exists(hpath):
            return []
        out = []
        for st in fs.listStatus(hpath):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(_PREFIX):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    b = int(name[len(_PREFIX):])
                    if before is None or b < before:
                        out.append(b)
        return sorted(out)

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self.path(batch_id))

    def read_all(self, before: int | None = None) -> DataFrame | None:
        ids = self.batches(before)
        if not ids:
            return None
        return self.spark.read.parquet(*[self.path(b) for b in ids])

    def latest(self, before: int | None = None) -> DataFrame | None:
        ids = self.batches(before)
        if not ids:
            return None
        return self.spark.read.parquet(self.path(ids[-1]))

    def only(self, batch_id: int) -> DataFrame | None:
        """What one batch wrote, if it did."""
        return self.spark.read.parquet(self.path(batch_id)) if batch_id in self.batches() else None
