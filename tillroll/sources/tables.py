"""Readers for the landed tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed Parquet table ``<data_dir>/<name>.parquet``; only the columns a job uses are read."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
