"""Find benchmark passages in documents.

A window of item words occurs in a document only if its rarest word does. So each distinct window
is filed under the word that fewest places of the corpus hold, document words are looked up there,
and the few finds are checked word by word at the only place where the window could lie. Windows
are looked up in blocks of bounded size, so the benchmark may grow without limit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.sizes import BROADCAST_ROWS
from textsieve.session import materialize

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> Column:
    """Runs of letters, digits and non-ASCII characters, in their own case."""
    return F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), _SEPARATORS), "")


def _lowered(words: Column) -> Column:
    return F.translate(F.array_join(words, " "), _UPPER, _LOWER)


def _windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of the items, each with its words, and which items hold it."""
    words = F.col("words")
    runs = F.when(F.size(words) <= size, F.array(words)).otherwise(
        F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - size + 1, F.lit(1))), lambda i: F.slice(words, i, size))
    )
    return (
        items.select("item_id", _words("text").alias("words"))
        .where(F.size("words") > 0)
        .select("item_id", F.explode(runs).alias("run"))
        .select(F.col("item_id").cast("string").alias("item_id"), _lowered(F.col("run")).alias("window"))
        .distinct()
    )


def benchmark_overlap(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """How far each document of docs (doc_id, text) consists of passages of items (item_id, text).

    ASCII letters count as lower case. A window is `size` consecutive words of an item, or a
    shorter item whole. Returns doc_id, n_words, n_hit (words inside any occurrence of a window),
    n_items and items_sha256 (the items concerned: their number, and a digest of their ids sorted as
    strings and joined by commas) and contaminated (n_hit > 0). Null and wordless texts hold nothing
    and match nothing. Rows that repeat a document each get its result.
    """
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", _words("text").alias("words"))
    held = materialize(_windows(items, size))

    # Words are looked up in lower case by Unicode's rules, which never parts words that are equal
    # in ASCII lower case; the check of the whole window is exact.
    counts = keyed.select(F.explode("words").alias("word")).groupBy(F.lower("word").alias("word")).count()
    filed = (
        held.select("window").distinct()
        .select("window", F.posexplode(F.split("window", " ")).alias("at", "word"))
        .withColumn("word", F.lower("word"))
        .join(counts, "word", "left")
        .groupBy("window")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word", "at")).alias("rarest"), F.count("*").alias("length"))
        .where("rarest.count > 0")
        .select("window", "rarest.word", "rarest.at", F.col("length").cast("int").alias("length"))
    )
    filed = materialize(filed)
    blocks = max(1, -(-filed.count() // BROADCAST_ROWS))
    spoken = keyed.select("key", "words", F.posexplode("words").alias("place", "spoken"))

    def found(block: int) -> DataFrame:
        part = filed.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)
        return (
            spoken.join(F.broadcast(part), F.lower("spoken") == F.col("word"))
            .withColumn("start", F.col("place") - F.col("at"))
            .where("start >= 0 and start + length <= size(words)")
            .where(_lowered(F.slice("words", F.col("start") + 1, F.col("length"))) == F.col("window"))
            .select("key", "start", "length", "window")
        )

    hits = materialize(reduce(DataFrame.union, [found(b) for b in range(blocks)]).distinct())
    return _summary(keyed, hits, held)


def _summary(keyed: DataFrame, hits: DataFrame, held: DataFrame) -> DataFrame:
    # Occurrences of one start are nested; the longest counts.
    ends = hits.groupBy("key", "start").agg((F.col("start") + F.max("length")).alias("end"))
    before = F.expr("max(end) over (partition by key order by start rows between unbounded preceding and 1 preceding)")
    n_hit = (
        ends.withColumn("before", F.coalesce(before, F.lit(0)))
        .groupBy("key")
        .agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("start", "before"))).alias("n_hit"))
    )
    concerned = (
        hits.select("key", "window").distinct().join(held, "window")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    )
    return (
        keyed.select("key", "doc_id", F.size("words").cast("long").alias("n_words"))
        .join(n_hit.join(concerned, "key"), "key", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.col("n_hit").cast("long"), F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce(F.size("items").cast("long"), F.lit(0).cast("long")).alias("n_items"),
            F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
        )
        .withColumn("contaminated", F.col("n_hit") > 0)
    )
