"""Parquet tables of a data folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir``; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
