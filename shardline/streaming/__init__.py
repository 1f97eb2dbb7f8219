"""Structured Streaming jobs: continuous reads, lineage discovery, replicas and page landing.

Each job is a ``foreachBatch`` step that reads only state written for earlier
batch ids plus the batch itself, and writes its output, held rows and
progress under the batch id.  Spark replays an unfinished batch after a
restart; the replay rewrites the same folders, so nothing is lost or
delivered twice.
"""
