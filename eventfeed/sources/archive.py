"""Readers for the archived queue records and the other input tables.

The archive holds one row per record read from the ``mobile_requests`` and
``db_changes`` topics, in the queue's own record schema (binary key and value,
topic, partition, offset, broker timestamp). The same (topic, partition, offset)
can be archived more than once; such rows are identical copies of one record.

Readers only declare scans: column pruning and filters reach the Parquet reader
through Catalyst, so a job that needs only offsets never reads payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventfeed.functions.messages import decode_utf8

#: Columns that identify one queue record.
RECORD_KEY = ("topic", "partition", "offset")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def with_min_partitions(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a batch scan over at least ``min_partitions`` tasks.

    A large archive is many files and splits into many tasks by itself, and then
    nothing is added. A small or single-row-group file reads as one task; a
    round-robin repartition then lets the parsing that follows use the whole
    cluster. The default floor is the cluster's default parallelism.
    """
    if df.isStreaming:
        return df
    floor = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= floor:
        return df
    return df.repartition(floor)


def read_topic_records(spark: SparkSession, tables_dir: str, min_partitions: int | None = None) -> DataFrame:
    """The archived queue records as stored (copies included), spread over at least ``min_partitions`` tasks."""
    return with_min_partitions(read_table(spark, tables_dir, "topic_records"), min_partitions)


def read_unique_records(spark: SparkSession, tables_dir: str, min_partitions: int | None = None) -> DataFrame:
    """The archived queue records, each (topic, partition, offset) once, without their keys.

    Copies of a record are identical rows, so one distinct drops them at any size.
    Filters on the payload move below it, so only records that a job wants are shuffled.
    """
    records = read_topic_records(spark, tables_dir, min_partitions)
    return records.select(*RECORD_KEY, "timestamp", "value").distinct()


def messages(records: DataFrame) -> DataFrame:
    """Record id, broker timestamp and the payload decoded as UTF-8 text (``message``).

    Works on batch and streaming record frames alike; repeated archive rows are
    not removed here (see :func:`read_unique_records` and :func:`distinct_records`).
    """
    return records.select(
        "topic", "partition", "offset", "timestamp", decode_utf8(F.col("value")).alias("message")
    )


def distinct_records(df: DataFrame, extra_key: tuple[str, ...] = ()) -> DataFrame:
    """Keep one row per record id (plus ``extra_key``), dropping archive copies.

    Copies of a record are identical rows, so everything a job derives from
    them is identical too, and a full-row distinct removes exactly the copies.
    Grouping on every column (rather than keeping the non-key columns through
    ``first``) lets Spark use hash aggregation instead of sorting. Call this as
    late as possible, on the narrowest rows: the shuffle spreads on the record
    id however skewed users or partitions are, and map-side partial aggregation
    drops copies that share a task. ``df`` must hold the record id columns and
    ``extra_key``.
    """
    missing = [c for c in (*RECORD_KEY, *extra_key) if c not in df.columns]
    if missing:
        raise ValueError(f"record id columns missing: {missing}")
    return df.distinct()
