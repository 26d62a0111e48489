"""Position-dependent operators without a single-partition window.

A global rank is computed the way a sort is: rows are range-partitioned on the
order key and sorted inside each range; each range's row count is summed into
an offset over the (few) ranges, and a row's rank is its range's offset plus its
position inside the range. Only one row per range ever reaches a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.session import materialize

SPLITS = ("train", "val", "test")


def global_rank(df: DataFrame, order_by: Sequence[str], rank_col: str = "rank",
                total_col: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add a 0-based, gap-free rank by the (unique) order key, plus the row total.

    The ranged and sorted rows are checkpointed so that the positions stay fixed
    across retries.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
    )
    ranged = materialize(ranged)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    whole = Window.orderBy("_part")
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(whole.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")).alias("_offset"),
        F.sum("_n").over(whole.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    # One row per range: a table whose size is fixed by the partition count.
    out = ranged.join(F.broadcast(offsets), "_part").withColumn(rank_col, F.col("_offset") + F.col("_pos"))
    if total_col:
        out = out.withColumnRenamed("_total", total_col)
    return out.drop("_part", "_pos", "_offset", "_total")


def split_bounds(total: F.Column) -> tuple[F.Column, F.Column]:
    """End of train and end of val for n rows: floor(0.8n) and floor(0.8n) + floor(0.1n)."""
    n = total.cast("long")
    train_end = F.floor(n * 8 / 10).cast("long")
    val_end = train_end + F.floor(n / 10).cast("long")
    return train_end, val_end


def split_assign(df: DataFrame, order_by: Sequence[str] = ("seq",), split_col: str = "split",
                 index_col: str | None = None, within: Sequence[str] = ()) -> DataFrame:
    """First floor(0.8n) rows train, next floor(0.1n) val, the rest test; no shuffling.

    With ``index_col`` a 0-based position inside the split is added too. With ``within``, the rows of
    each group of those columns (none null) are split on their own, however large or many the groups are.
    """
    ranked = global_rank(df, [*within, *order_by], rank_col="_rank", total_col="_n")
    if within:
        spans = ranked.groupBy(*within).agg(F.min("_rank").alias("_first"), F.count("*").alias("_n"))
        ranked = ranked.drop("_n").join(spans, list(within)).withColumn("_rank", F.col("_rank") - F.col("_first")).drop("_first")
    train_end, val_end = split_bounds(F.col("_n"))
    out = ranked.withColumn(
        split_col,
        F.when(F.col("_rank") < train_end, F.lit("train"))
        .when(F.col("_rank") < val_end, F.lit("val"))
        .otherwise(F.lit("test")),
    )
    if index_col:
        start = (
            F.when(F.col(split_col) == "train", F.lit(0))
            .when(F.col(split_col) == "val", train_end)
            .otherwise(val_end)
        )
        out = out.withColumn(index_col, (F.col("_rank") - start).cast("long"))
    return out.drop("_rank", "_n")


def row_index_in_split(df: DataFrame, split_col: str = "split", order_by: Sequence[str] = ("seq",),
                       index_col: str = "row_index") -> DataFrame:
    """0-based position of each row inside its split, in order, without gaps."""
    ranked = global_rank(df, [split_col, *order_by], rank_col="_r")
    # One row per split value: small by construction.
    starts = ranked.groupBy(split_col).agg(F.min("_r").alias("_start"))
    out = ranked.join(F.broadcast(starts), split_col)
    return out.withColumn(index_col, F.col("_r") - F.col("_start")).drop("_r", "_start")


def running_aggregate(df: DataFrame, order_by: Sequence[str], value: str, out: str, how: str = "sum",
                      group_by: Sequence[str] = (), inclusive: bool = True,
                      partitions: int | None = None) -> DataFrame:
    """Running sum or max of ``value`` in order, restarting per group, without a
    single-partition window.

    Rows are range-partitioned on (group, order); each range computes its own
    running value, and the totals of the earlier ranges of the same group (one
    row per range and group) are added as an offset. A group that holds a third
    of the table is therefore spread over many ranges.
    """
    if how not in ("sum", "max"):
        raise ValueError("how must be 'sum' or 'max'")
    agg = F.sum if how == "sum" else F.max
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_by, *order_by]
    ranged = materialize(df.repartitionByRange(n_parts, *keys).withColumn("_part", F.spark_partition_id()))
    blocks = ranged.groupBy("_part", *group_by).agg(agg(value).alias("_block"))
    earlier = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", agg("_block").over(earlier)).drop("_block")
    upto = Window.currentRow if inclusive else -1
    inside = Window.partitionBy("_part", *group_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, upto)
    local = ranged.withColumn("_local", agg(value).over(inside)).join(offsets, ["_part", *group_by])
    if how == "sum":
        total = F.coalesce(F.col("_offset"), F.lit(0)) + F.coalesce(F.col("_local"), F.lit(0))
    else:
        total = F.greatest(F.col("_offset"), F.col("_local"))
    return local.withColumn(out, total).drop("_part", "_offset", "_local")
