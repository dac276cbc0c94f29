"""Options for reading a live broker with Spark's Kafka source.

The engine reads the same record schema from a broker as from an archive. This
module only builds reader options; Spark's Kafka connector must be on the classpath
to use them.

- ``reader_options`` for a streaming read of the registered topics: a subscription
  pattern matching exactly the given names, committed reads only, and the
  consumer settings of the ingestion job.
- ``range_options`` for a bounded batch read of offset ranges (one per partition),
  as the micro-batch job does when a partition is discovered or advances.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable

# Consumer settings of the ingestion job: committed reads only and a 512 KiB receive
# buffer. Spark keeps offsets itself and refuses consumer options about them.
CONSUMER_SETTINGS = {
    "kafka.isolation.level": "read_committed",
    "kafka.receive.buffer.bytes": str(512 * 1024),
}


def exact_pattern(topics: Iterable[str]) -> str:
    """A Java regular expression matching exactly the given topic names."""
    names = sorted(set(topics))
    if not names:
        raise ValueError("no topics to subscribe to")
    return "|".join(re.escape(n) for n in names)


def reader_options(bootstrap_servers: str, topics: Iterable[str], group_id: str = "fanin-reader") -> dict:
    """Options for ``spark.readStream.format("kafka")`` over the given topics."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribePattern": exact_pattern(topics),
        "kafka.group.id": group_id,
        "startingOffsets": "latest",
        "includeHeaders": "true",
    }
    opts.update(CONSUMER_SETTINGS)
    return opts


def range_options(bootstrap_servers: str, ranges: Iterable[tuple[str, int, int, int]]) -> dict:
    """Options for ``spark.read.format("kafka")`` reading ``[lo, hi)`` of each (topic, partition).

    ``ranges`` has one entry per partition, so it is bounded by the partition count.
    """
    starting: dict[str, dict[str, int]] = {}
    ending: dict[str, dict[str, int]] = {}
    for topic, partition, lo, hi in ranges:
        starting.setdefault(topic, {})[str(partition)] = int(lo)
        ending.setdefault(topic, {})[str(partition)] = int(hi)
    assign = {t: sorted(int(p) for p in parts) for t, parts in starting.items()}
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "assign": json.dumps(assign, sort_keys=True),
        "startingOffsets": json.dumps(starting, sort_keys=True),
        "endingOffsets": json.dumps(ending, sort_keys=True),
        "includeHeaders": "true",
    }
    opts.update(CONSUMER_SETTINGS)
    return opts
