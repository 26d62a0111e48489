"""Reading the input tables of a workload folder (one Parquet dataset per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))
