"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import collections
import os
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))

DATA_ROOT = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = tmp_path_factory.mktemp("checkpoints")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("eventfeed-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", str(checkpoints))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(DATA_ROOT, "sf0.001")


@pytest.fixture(scope="session")
def odd_tables():
    return os.path.join(DATA_ROOT, "odd")


@pytest.fixture(params=["sf0.001", "odd"], scope="session")
def tables(request):
    return os.path.join(DATA_ROOT, request.param)


def read_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def distinct_records(tables_dir: str) -> list[dict]:
    """Archive rows with copies of a (topic, partition, offset) removed, payload decoded."""
    seen, out = set(), []
    for r in read_rows(tables_dir, "topic_records"):
        k = (r["topic"], r["partition"], r["offset"])
        if k in seen:
            continue
        seen.add(k)
        v = r["value"]
        out.append({**r, "message": None if v is None else v.decode("utf-8", "replace")})
    return out


def bag(rows) -> collections.Counter:
    return collections.Counter(tuple(r) for r in rows)
