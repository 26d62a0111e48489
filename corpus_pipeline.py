"""From collected documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root) and returns what it keeps of docs, with the columns of the
documents table; the last one returns pieces of training sequences. Decisions about a document go by
doc_id. Empty tables pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm import decontamination, line_dedup, near_dedup, packing, quality_rules
from textsieve.llm.jobs import tokenizer_file
from textsieve.llm.sizes import broadcast_if_small
from textsieve.session import materialize, scratch_path
from textsieve.sources.tables import table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """docs without those whose doc_id is in `rejected`."""
    return docs.join(broadcast_if_small(materialize(rejected.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def drop_poor_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop short, repetitive and garbled documents."""
    verdicts = quality_rules.quality_verdicts(docs, tokenizer_file("piece_bpe_32k.model"))
    return _without(docs, verdicts.where("not kept"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Shorten documents by lines that stand in many; a document that consists of such lines alone goes."""
    shortened = line_dedup.remove_boilerplate_lines(docs).where("n_removed = 0 or trim(text) <> ''")
    return shortened.select([F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else c for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, and one of rows that repeat a document."""
    groups = near_dedup.near_duplicate_groups(docs)
    return _without(docs, groups.where("not kept")).dropDuplicates(["doc_id", "text"])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a shorter item whole."""
    overlap = decontamination.benchmark_overlap(docs, table(spark, root, "benchmark"))
    return _without(docs, overlap.where("contaminated"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lay the documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_poor_text),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is written and read again."""
    docs = table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = scratch_path(spark, f"stage-{number}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
