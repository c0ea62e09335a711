"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions up to this many bytes of text are shipped to every executor. Directory
# tables (organizations, practitioner roles, routes, value sets) are far smaller; a
# larger side is joined by a shuffle, whose skewed partitions adaptive execution splits.
BROADCAST_BYTES = 64 << 20


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its rows measure at most ``max_bytes`` as text, else ``df``."""
    size = df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df
