"""shardline: Spark jobs for sharded change-data-capture logs.

The library works on change logs of a key-value store that are split into
shards with parent links.  It selects the shards to read from a checkpoint,
replays their records parents first, decodes type-tagged item images into
Spark values, tracks read progress, and keeps replicas of the store tables.
Every operator is a DataFrame transformation; nothing is collected to the
driver except small metadata such as declared item schemas.
"""

__version__ = "0.1.0"
