"""Where streaming jobs keep checkpoints, staged inputs and sinks.

Checkpoints must live in storage every executor and a restarted driver can
reach, so the root is the cluster's ``spark.checkpoint.dir``. A session without
that setting keeps them in the warehouse folder, which all its executors share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, or one in its warehouse folder where none is set."""
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Cuts the lineage of iterative or reused intermediate results; a lost
    executor then recomputes nothing older than the checkpoint.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet below the checkpoint root and read back.

    Unlike a checkpoint, which keeps the estimated size of its plan, the result
    has the size of its files. Loops that join their last result need that: each
    join multiplies the estimates, whose digits would grow exponentially.
    """
    path = new_run_dir(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
