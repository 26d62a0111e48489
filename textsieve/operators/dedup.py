"""Exact deduplication that keeps the first row of each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_dedup(df: DataFrame, text: str = "text", order_by: Sequence[str] = ("seq",)) -> DataFrame:
    """Keep the row with the lowest order key for each distinct text (case-sensitive).

    Rows are grouped by the SHA-256 of the text. ``row_number() == 1`` over the
    group lets Spark trim every group to one row per map task before the
    shuffle, so a text copied into a third of the corpus moves as one row per
    task, not as a third of the data.
    """
    digest = F.sha2(F.col(text), 256)
    w = Window.partitionBy("_digest").orderBy(*order_by)
    return (
        df.withColumn("_digest", digest)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn", "_digest")
    )


def first_of_each(df: DataFrame, key: Sequence[str], order_by: Sequence[F.Column | str]) -> DataFrame:
    """One row per key: the first by ``order_by`` (trimmed before the shuffle)."""
    w = Window.partitionBy(*key).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
