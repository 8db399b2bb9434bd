"""Session helpers: the shared work folder and intermediate tables kept there."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local session without that setting gets a
    fresh folder of its own, which is then recorded in the session so every job agrees on it.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="tillroll-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, for one run of one job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a small intermediate result with a reliable checkpoint."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(shared_dir(spark), "rdd"))
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str = "stored") -> DataFrame:
    """Write an intermediate table to the shared folder and read it back.

    Later steps read only the columns they use, and its true size lets the optimizer choose their joins.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def stored_model(spark: SparkSession, model):
    """A fitted model as read back from the shared folder, without its training summary.

    The summary holds the session, which can't be sent to tasks once a query of it has been observed.
    """
    path = fresh_dir(spark, "model")
    model.write().save(path)
    return type(model).load(path)
