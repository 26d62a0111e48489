"""Curation: raw records to a cleaned, filtered, deduplicated and split dataset.

The chain is cheap work first: clean and filter in one narrow stage, exact dedup (one shuffle of
digests), near dedup, then the positional split (a range shuffle on the order key). Cleaned texts
are written once; the later steps carry only keys, and the survivors' texts are joined back at the end.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators import neardup, ratio
from textsieve.operators.dedup import exact_dedup, first_of_each
from textsieve.operators.ordering import SPLITS, split_assign
from textsieve.operators.quality import MAX_SYMBOL_RATIO, MIN_CHARS, clean_content, length_ok, passes_filters
from textsieve.operators.survivors import dropped_by_earlier_kept, greedy_survivors
from textsieve.session import materialize, scratch_path
from textsieve.sinks.files import write_card, write_split_jsonl
from textsieve.sources.tables import table


@dataclass
class Curated:
    """Outputs of one curation run."""

    cleaned: DataFrame  # every input row with ``text``, in place of its content, and ``passed``
    survivors: DataFrame  # rows left after exact and near dedup, with ``text`` and ``split``
    dataset: DataFrame  # survivors with ``split``: the original columns, content cleaned
    card: DataFrame  # one row, or one per scope: counts read, after the filters, after dedup and per split
    signed: DataFrame | None  # of the filtered rows without exact copies, what finds near copies by the ratio


def cleaned_rows(df: DataFrame, content: str = "content", min_chars: int = MIN_CHARS,
                 max_ratio: float = MAX_SYMBOL_RATIO) -> DataFrame:
    """Every row with its cleaned ``text`` and whether it passes both filters."""
    return clean_content(df, content, "text").withColumn("passed", passes_filters(F.col("text"), min_chars, max_ratio))


def dedup_population(df: DataFrame, content: str = "content", order_by: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Filtered, exact-deduplicated rows: the population compared for near copies."""
    # ``passed`` depends on the text alone, so every copy of a text shares it and
    # deduplicating before filtering keeps the same rows. The filter then sits
    # above the window (it names no partition column) and is not pushed into the
    # projection, where it would re-run the cleaning inside the predicate.
    return exact_dedup(cleaned_rows(df, content), "text", order_by).filter("passed")


def dataset_cards(cleaned: DataFrame, split: DataFrame, name: str, source: str, scope: str | None = None) -> DataFrame:
    """Counts of a run: one card, or with ``scope`` one for each of its values, even if nothing of it survives."""
    within = [scope] if scope else []
    read = cleaned.select(*within, F.lit(1).alias("read"), F.col("passed").cast("int").alias("passed"), F.lit(None).cast("string").alias("split"))
    kept = split.select(*within, F.lit(0).alias("read"), F.lit(0).alias("passed"), "split")

    def total(c: F.Column) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("long")

    sizes = [F.count_if(F.col("split") == s).alias(s) for s in SPLITS]
    return read.unionByName(kept).groupBy(*within).agg(
        (F.col(scope) if scope else F.lit(name)).alias("name"), F.lit(source).alias("source"),
        total(F.col("read")).alias("num_total"), total(F.col("passed")).alias("num_after_filter"),
        F.count("split").alias("num_after_dedup"), F.struct(*sizes).alias("splits"),
    ).drop(*within)


def curate(df: DataFrame, metric: str = "ratio", threshold: float | None = None, key: str = "seq",
           content: str = "content", name: str = "dataset", source: str = "", scope: str | None = None) -> Curated:
    """Run the whole curation on a DataFrame whose unique ``key`` gives the order.

    With ``scope``, the rows of each value of that column (never null) are curated and split on their
    own, all in one run; only the ``ratio`` metric supports that.
    """
    within = [scope] if scope else []
    raw = [content] if content != "text" else []
    cleaned = materialize(cleaned_rows(df, content).drop(*raw))
    digests = cleaned.where("passed").select(key, *within, F.sha2("text", 256).alias("_digest"))
    unique = materialize(first_of_each(digests, [*within, "_digest"], [key]).select(F.col(key).alias("seq"), *within))
    texts = cleaned.select(F.col(key).alias("seq"), "text")
    signed = None
    if metric == "ratio":
        signed = materialize(ratio.sign(texts.join(unique, "seq"), scope=scope))
        removed = ratio.near_copies(signed, texts, 0.9 if threshold is None else threshold)
    elif metric == "jaccard" and not scope:
        removed = dropped_by_earlier_kept(neardup.jaccard_pairs(texts.join(unique, "seq"), 0.5 if threshold is None else threshold))
    else:
        raise ValueError(f"unknown similarity metric {metric!r}" if metric != "jaccard" else "jaccard has no scopes")
    split = materialize(split_assign(unique.join(removed, "seq", "left_anti"), ("seq",), within=within))
    survivors = materialize(cleaned.join(split.select(F.col("seq").alias(key), "split"), key))
    published = [F.col("text").alias(c) if c == content else F.col(c) for c in df.columns]
    card = materialize(dataset_cards(cleaned, split, name, source, scope))
    return Curated(cleaned, survivors, survivors.select(*published, "split"), card, signed)


def write_outputs(result: Curated, out_dir: str, key: str = "seq", hidden: tuple[str, ...] = ()) -> None:
    """Split JSONL folders, without the ``hidden`` columns, and the dataset card under ``out_dir``."""
    write_split_jsonl(result.dataset, os.path.join(out_dir, "splits"), (key,), hidden=hidden)
    write_card(result.card, os.path.join(out_dir, "dataset_card"))


def run_summary_of(card: DataFrame) -> DataFrame:
    """total, removed and final of a run, from its card."""
    return card.select(
        F.col("num_total").alias("total"),
        (F.col("num_total") - F.col("num_after_dedup")).alias("removed"),
        F.col("num_after_dedup").alias("final"),
    )


# --------------------------------------------------------------------------- jobs


def _records(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "raw_records")


def _curated(spark: SparkSession, root: str, metric: str, write: bool = True) -> Curated:
    source = os.path.join(root, "raw_records.parquet")
    result = curate(_records(spark, root), metric=metric, source=source)
    if write:
        write_outputs(result, scratch_path(spark, f"curate-{metric}"))
    return result


def curate_records(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: curated dataset with split (difflib ratio near-dup rule); writes splits and card."""
    return _curated(spark, root, "ratio").dataset


def curate_records_jaccard(spark: SparkSession, root: str) -> DataFrame:
    """Curated dataset under the word 3-gram Jaccard near-dup rule; writes splits and card."""
    return _curated(spark, root, "jaccard").dataset


def dataset_card(spark: SparkSession, root: str) -> DataFrame:
    """The dataset card of the flagship curation (also written as one JSON file)."""
    return _curated(spark, root, "ratio").card


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """total, removed and final counts of the flagship curation."""
    return run_summary_of(_curated(spark, root, "ratio", write=False).card)


def curation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, after filters, after exact dedup, and the split sizes of those.

    One pass: the cleaned text is computed once per row inside a projection and
    all three counts come from a single aggregation. Distinct texts are counted
    by digest with partial aggregation, so a text copied into a third of the
    corpus collapses to one row per task before the shuffle.
    """
    cleaned = cleaned_rows(_records(spark, root))
    counts = cleaned.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("passed")).alias("after_filter"),
        F.count_distinct(F.when(F.col("passed"), F.sha2(F.col("text"), 256))).alias("after_exact"),
    )
    train = F.floor(F.col("after_exact") * 8 / 10).cast("long")
    val = F.floor(F.col("after_exact") / 10).cast("long")
    return counts.select(
        "total", "after_filter", "after_exact",
        train.alias("train"), val.alias("val"), (F.col("after_exact") - train - val).alias("test"),
    )


def html_to_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of every record's content."""
    return clean_content(_records(spark, root)).select("seq", "text")


def normalize_whitespace_job(spark: SparkSession, root: str) -> DataFrame:
    """Whitespace-normalised content of every record."""
    from textsieve.functions.text import normalize_whitespace

    return _records(spark, root).select("seq", normalize_whitespace(F.col("content")).alias("text"))


def filter_min_length_job(spark: SparkSession, root: str) -> DataFrame:
    """Records whose cleaned content has at least 100 characters."""
    from textsieve.operators.quality import filter_min_length

    return filter_min_length(clean_content(_records(spark, root))).select("seq", "text")


def filter_symbol_ratio_job(spark: SparkSession, root: str) -> DataFrame:
    """Records with at most 30% symbol characters in their cleaned content."""
    from textsieve.operators.quality import filter_symbol_ratio

    return filter_symbol_ratio(clean_content(_records(spark, root))).select("seq", "text")


def exact_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """First record of each distinct cleaned content (all records, no filters)."""
    return exact_dedup(clean_content(_records(spark, root)), "text").select("seq", "text")


def split_assign_job(spark: SparkSession, root: str) -> DataFrame:
    """Positional 80/10/10 split of all records by seq."""
    return split_assign(_records(spark, root).select("seq")).select("seq", "split")


def row_index_job(spark: SparkSession, root: str) -> DataFrame:
    """Split of every record plus its 0-based position inside the split."""
    return split_assign(_records(spark, root).select("seq"), index_col="row_index").select("seq", "split", "row_index")


def _population(spark: SparkSession, root: str) -> DataFrame:
    return materialize(dedup_population(_records(spark, root).select("seq", "content")).select("seq", "text"))


def near_dup_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs whose difflib ratio (later against earlier) reaches 0.9."""
    return ratio.ratio_pairs(_population(spark, root), 0.9)


def near_dup_pairs_jaccard(spark: SparkSession, root: str) -> DataFrame:
    """All pairs at word 3-gram Jaccard >= 0.5, exactly."""
    return neardup.jaccard_pairs(_population(spark, root), 0.5)


def approx_near_dup_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Jaccard >= 0.5 pairs through MinHash LSH, each verified exactly."""
    return neardup.approx_jaccard_pairs(_population(spark, root), 0.5)


def fuzzy_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept by the greedy ratio rule (only kept rows eliminate later ones)."""
    pop = _population(spark, root)
    return pop.join(ratio.near_copies(materialize(ratio.sign(pop)), pop), "seq", "left_anti").select("seq", "text")


def fuzzy_dedup_jaccard(spark: SparkSession, root: str) -> DataFrame:
    """Rows kept by the greedy Jaccard rule."""
    pop = _population(spark, root)
    return greedy_survivors(pop, neardup.jaccard_pairs(pop, 0.5)).select("seq", "text")


def curation_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """For every record whether curation kept it and, if not, which rule removed it and which record it copies."""
    return outcomes(curate(_records(spark, root)))


def outcomes(result: Curated, threshold: float = 0.9) -> DataFrame:
    """seq, outcome and copy_of for every row of a run under the ratio rule, ordered by seq.

    An exact copy names the first row with its text, even one that was itself removed as a near copy; a near
    copy the first kept row that it matches. Only removed rows are compared, and only with kept ones.
    """
    rows = result.cleaned.select("seq", "passed", length_ok(F.col("text")).alias("_long"), F.sha2("text", 256).alias("_digest"))
    first = rows.where("passed").groupBy("_digest").agg(F.min("seq").alias("_first"))
    kept = result.survivors.select("seq")
    texts = result.cleaned.select("seq", "text")
    removed = result.signed.join(kept, "seq", "left_anti")
    matches = ratio.ratio_matches(removed, result.signed.join(kept, "seq", "left_semi"), texts, threshold)
    matches = matches.groupBy(F.col("later_seq").alias("seq")).agg(F.min("earlier_seq").alias("_kept"))
    told = rows.join(first, "_digest", "left").join(matches, "seq", "left")
    outcome = (
        F.when(~F.col("_long"), "too_short").when(~F.col("passed"), "symbols")
        .when(F.col("seq") != F.col("_first"), "exact_copy").when(F.col("_kept").isNotNull(), "near_copy").otherwise("kept")
    )
    copy_of = F.when(F.col("outcome") == "exact_copy", F.col("_first")).when(F.col("outcome") == "near_copy", F.col("_kept"))
    return told.withColumn("outcome", outcome).select("seq", "outcome", copy_of.alias("copy_of"))
