"""Error policies for reads: report defects and carry on, or stop at the first one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardline.sources.sinks import VersionedTable

REPORT = "report"
FAIL = "fail"


@dataclass
class Routed:
    """Clean records, the error table and the number of errors per kind."""
    clean: DataFrame
    errors: DataFrame
    counts: dict


def route(records: DataFrame, errors: DataFrame, policy: str = REPORT, error_table: VersionedTable | None = None,
          keys=("stream_arn", "shard_id", "event_id")) -> Routed:
    """Split ``records`` by the defects listed in ``errors`` (one row per record key and error).

    ``report`` writes the error table (when given), counts errors per kind and
    returns the records without defects.  ``fail`` stops the job at the first
    defect with Spark's ``raise_error``, naming the record and the error.
    """
    keys = list(keys)
    if policy == FAIL:
        first = errors.limit(1)
        message = F.concat(F.lit("record "), F.concat_ws("/", *keys), F.lit(": "), F.col("error"))
        first.select(F.raise_error(message)).collect()
        return Routed(records, errors.limit(0), {})
    if policy != REPORT:
        raise ValueError(f"unknown error policy: {policy!r}")
    if error_table is not None:
        error_table.commit(errors)
        errors = error_table.current()  # found once, then read back for the counts and the clean records
    counts = {r["error"]: r["n"] for r in errors.groupBy("error").agg(F.count(F.lit(1)).alias("n")).collect()}
    clean = records.join(errors.select(*keys).distinct(), on=keys, how="left_anti")
    return Routed(clean, errors, counts)
