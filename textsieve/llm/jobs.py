"""Queries of the training-text operators over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.llm import (
    decontamination,
    language_id,
    line_dedup,
    main_text,
    near_dedup,
    packing,
    quality_rules,
    secret_scan,
    substring_dedup,
    token_alignment,
    toxicity,
    web_archive,
    whitening,
)
from textsieve.session import materialize
from textsieve.sources.tables import table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    return decontamination.benchmark_overlap(table(spark, root, "documents"), table(spark, root, "benchmark"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold passwords, keys and tokens."""
    return secret_scan.secret_spans(table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones."""
    return language_id.predicted_languages(table(spark, root, "documents"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts, tokenizer measures and a verdict for every document."""
    return quality_rules.quality_verdicts(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the passages of 35 words and more that occur elsewhere."""
    return substring_dedup.repeated_passages(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents as pieces of 1024-token training sequences."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word runs."""
    return near_dedup.near_duplicate_groups(table(spark, root, "documents"), shingle=4)


def line_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of the rest."""
    kept = line_dedup.remove_boilerplate_lines(table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """What WARC archives of all pages hold, read back and ordered by URL and time."""
    return web_archive.archived_pages(table(spark, root, "pages"))


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page."""
    return main_text.main_text(table(spark, root, "pages"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, learnt from the labelled ones."""
    return toxicity.toxicity_scores(table(spark, root, "documents"), table(spark, root, "labels"))


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary line up in each document."""
    files = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    documents, _ = token_alignment.align_tokens(table(spark, root, "documents"), *files, with_groups=False)
    return documents


def whitened_embeddings(spark: SparkSession, root: str, components: int = 8) -> DataFrame:
    """Every embedding on the leading components, one row each, with what the components explain."""
    vectors = table(spark, root, "embeddings")
    fit = whitening.fit_whitening(vectors)
    whitened = materialize(whitening.whiten(vectors, fit, components))
    explained = F.array(*[F.lit(float(v / fit.total_variance)) for v in fit.variances[:components]]).cast("array<double>")
    error = whitening.identity_error(whitened, min(components, len(fit.variances)))
    rows = whitened.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )
