"""Joins whose strategy depends on a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count a small side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast when it has at most ``max_rows`` rows.

    The count is one cheap job over the small side. Above the limit the frame is
    returned unmarked and the join shuffles both sides on the key; adaptive
    execution then splits any skewed key.
    """
    n = small.count()
    return F.broadcast(small) if n <= max_rows else small
