"""Table-driven ingestion of partitioned message streams on Spark.

A registry table names the topics to ingest. At every poll the engine lists the
partitions of the registered topics, starts reading partitions it has not seen
before from a chosen offset, and counts the records of each topic-partition in
one-second event-time windows. Batch replays of an archived record log and
Structured Streaming jobs share the same DataFrame operators.

Layout:

- ``sources``: readers for the archive tables and option builders for a live broker.
- ``functions``: column expressions (decoding, group keys, window bounds).
- ``operators``: DataFrame -> DataFrame steps (registry, discovery, admission,
  windows, watermark progress, audits) and the join helpers they rely on.
- ``plans``: end-to-end jobs over a folder of archive tables.
- ``streaming``: the micro-batch ingestion job and a fixed-topic windowed stream.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
