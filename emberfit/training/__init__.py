"""Data-parallel training: tasks process shards and Spark aggregates their results."""
