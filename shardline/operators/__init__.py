"""DataFrame operators over change logs, shard listings and progress tables."""
