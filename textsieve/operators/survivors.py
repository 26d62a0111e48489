"""Choosing which near-duplicates survive.

Rows are visited in order and a row is kept unless it matches an earlier
*kept* row; with A~B and B~C but not A~C, both A and C stay. That is the
lexicographically first maximal independent set of the pair graph, computed in
rounds (Blelloch, Fineman and Shun 2012): every undecided row with no undecided
earlier neighbour is kept, its later neighbours are dropped, and both leave the
edge table. Each round is checkpointed; the number of rounds follows the
longest dependency chain, not the table size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.session import materialize


# Per-round drops are checkpointed; every this many rounds they are merged into
# one table, so long chains neither rewrite all drops each round nor build a
# union of thousands of inputs.
COMPACT_EVERY = 32


def dropped_by_earlier_kept(edges: DataFrame, earlier: str = "earlier_seq", later: str = "later_seq") -> DataFrame:
    """Nodes removed by the greedy rule, as one column ``seq``. Every round decides at least the first open row."""
    spark = edges.sparkSession
    live = materialize(edges.select(F.col(earlier).alias("a"), F.col(later).alias("b")).distinct())
    rounds: list[DataFrame] = []
    while not live.isEmpty():
        blocked = live.select(F.col("b").alias("a")).distinct()
        keep = live.select("a").distinct().join(blocked, "a", "left_anti")
        drop = live.join(keep, "a", "left_semi").select(F.col("b").alias("seq")).distinct()
        drop = materialize(drop)
        decided = keep.select(F.col("a").alias("seq")).unionByName(drop)
        live = (
            live.join(decided.withColumnRenamed("seq", "a"), "a", "left_anti")
            .join(decided.withColumnRenamed("seq", "b"), "b", "left_anti")
            .select("a", "b")
        )
        live = materialize(live)
        rounds.append(drop)
        if len(rounds) == COMPACT_EVERY:
            rounds = [materialize(_union(rounds))]
    if not rounds:
        return spark.createDataFrame([], "seq bigint")
    return _union(rounds)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def greedy_survivors(rows: DataFrame, edges: DataFrame, key: str = "seq") -> DataFrame:
    """Rows that no earlier kept row eliminates."""
    dropped = dropped_by_earlier_kept(edges).withColumnRenamed("seq", key)
    return rows.join(dropped, key, "left_anti")
