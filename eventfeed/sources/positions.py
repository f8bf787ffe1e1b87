"""Stored consumer positions: one ``until_offset`` (exclusive end) per partition.

A replay reads a record when its offset is at least the stored position of its
(topic, partition), and reads every record of a partition with no stored
position. The positions table is tiny (one row per partition), so the replay
filter broadcasts it, after checking its size, and never shuffles the archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.operators.joins import broadcast_if_small
from eventfeed.sources.archive import read_table

POSITION_COLUMNS = ("topic", "partition", "until_offset")


def read_start_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "start_positions").select(*POSITION_COLUMNS)


def records_from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records at or after the stored position of their partition (all when none).

    Works on any frame with ``topic``, ``partition`` and ``offset`` columns.
    Positions of partitions that have no records have no effect.
    """
    pos = broadcast_if_small(positions.select(*POSITION_COLUMNS))
    joined = records.join(pos, ["topic", "partition"], "left")
    keep = F.col("until_offset").isNull() | (F.col("offset") >= F.col("until_offset"))
    return joined.filter(keep).drop("until_offset")


def records_before_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """The records that :func:`records_from_positions` leaves out: those already read."""
    pos = broadcast_if_small(positions.select(*POSITION_COLUMNS))
    return records.join(pos, ["topic", "partition"]).filter("offset < until_offset").drop("until_offset")


def write_positions(positions: DataFrame, path: str) -> None:
    """Write a positions table (a new version; the previous one is left untouched)."""
    positions.select(*POSITION_COLUMNS).write.mode("errorifexists").parquet(path)
