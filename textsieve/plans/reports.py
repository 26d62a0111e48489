"""Profiles and quality reports over records and curation outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.functions.text import html_to_text, normalize_whitespace
from textsieve.functions.urls import credibility, topic_slug, url_host
from textsieve.operators.neardup import word_shingles
from textsieve.plans.curation import curate
from textsieve.session import materialize
from textsieve.sources.tables import table

# Relative accuracy of approximate quantiles: rank error at most 1/QUANTILE_ACCURACY of the group.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
CLAIM_COVERAGE = 0.8
MIN_SOURCES = 2


def _records(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "raw_records")


def dataset_profile(spark: SparkSession, root: str) -> DataFrame:
    """Length statistics, a score histogram, share per host and counts per day, as
    (kind, label, n, value) rows."""
    r = _records(spark, root).select(
        F.length(html_to_text(F.col("content"))).alias("_len"),
        "score", url_host(F.col("url")).alias("_host"), F.substring("scraped_at", 1, 10).alias("_day"),
    )
    total = F.lit(float(max(r.count(), 1)))
    length = r.agg(
        F.count(F.lit(1)).alias("n"), F.min("_len").alias("min"), F.max("_len").alias("max"),
        F.avg("_len").alias("mean"),
    ).select(
        F.lit("length").alias("kind"),
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("label"), F.col(s).cast("double").alias("value")) for s in ("min", "max", "mean")
        ] + [F.struct(F.lit("count").alias("label"), F.col("n").cast("double").alias("value"))])).alias("_s"),
        "n",
    ).select("kind", F.col("_s.label").alias("label"), "n", F.col("_s.value").alias("value"))
    bucket = F.when(F.col("score").isNull(), F.lit(None).cast("string")).otherwise(
        F.least(F.floor(F.col("score") * 10), F.lit(9)).cast("int").cast("string")
    )
    scores = r.groupBy(bucket.alias("label")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("score").alias("kind"), "label", "n", F.lit(None).cast("double").alias("value")
    )
    hosts = r.groupBy(F.col("_host").alias("label")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("host").alias("kind"), "label", "n", (F.col("n") / total).alias("value")
    )
    days = r.groupBy(F.col("_day").alias("label")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("day").alias("kind"), "label", "n", F.lit(None).cast("double").alias("value")
    )
    return length.unionByName(scores).unionByName(hosts).unionByName(days)


def length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of cleaned length per topic slug."""
    r = _records(spark, root).select(
        topic_slug(F.col("topic")).alias("topic_slug"), F.length(html_to_text(F.col("content"))).alias("_len")
    )
    q = F.percentile_approx("_len", [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    return r.groupBy("topic_slug").agg(q.alias("_q")).select(
        "topic_slug", *[F.col("_q")[i].cast("long").alias(n) for i, n in enumerate(("q25", "q50", "q75", "q99"))]
    )


def approx_distinct_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct non-empty hosts per topic slug."""
    r = _records(spark, root).select(topic_slug(F.col("topic")).alias("topic_slug"), url_host(F.col("url")).alias("h"))
    return r.groupBy("topic_slug").agg(
        F.approx_count_distinct(F.when(F.col("h") != "", F.col("h")), DISTINCT_RSD).cast("long").alias("hosts")
    )


def cross_topic_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned texts collected under two or more topic slugs."""
    r = _records(spark, root).select(
        "seq", topic_slug(F.col("topic")).alias("slug"), html_to_text(F.col("content")).alias("text")
    ).filter(F.col("text") != "")
    grouped = r.groupBy(F.sha2("text", 256).alias("_d")).agg(
        F.min("seq").alias("first_seq"), F.count(F.lit(1)).alias("copies"),
        F.array_sort(F.collect_set("slug")).alias("topic_slugs"),
    )
    return grouped.filter(F.size("topic_slugs") >= 2).select("first_seq", "copies", "topic_slugs")


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    records = _records(spark, root)
    result = curate(records, metric="jaccard")
    kept = result.dataset.select("seq", F.lit(True).alias("_kept"))
    return result.cleaned.select("seq", "topic", "url", "scraped_at", "passed").join(kept, "seq", "left")


def host_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per host: records, filtered out, removed as duplicates, kept, and the credibility of its first record."""
    o = _outcomes(spark, root).withColumn("host", url_host(F.col("url")))
    kept = F.coalesce(F.col("_kept"), F.lit(False))
    return o.groupBy("host").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~F.col("passed")).alias("filtered_out"),
        F.count_if(F.col("passed") & ~kept).alias("duplicates"),
        F.count_if(kept).alias("kept"),
        F.min_by(credibility(F.col("url")), F.col("seq")).alias("credibility"),
    )


def topic_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per topic slug: records, distinct hosts, kept records and the days covered."""
    o = _outcomes(spark, root).withColumn("topic_slug", topic_slug(F.col("topic"))).withColumn(
        "_h", url_host(F.col("url"))
    )
    day = F.substring("scraped_at", 1, 10)
    return o.groupBy("topic_slug").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(F.col("_h") != "", F.col("_h"))).alias("hosts"),
        F.count_if(F.coalesce(F.col("_kept"), F.lit(False))).alias("kept"),
        F.min(day).alias("first_day"), F.max(day).alias("last_day"),
    )


def corroborate_claims(spark: SparkSession, root: str) -> DataFrame:
    """Claims held (80% of their word 3-grams) by records of at least two distinct hosts.

    A record that holds 80% of a claim's 3-grams holds one of its rarest fifth (and one more), so only records
    that share one of those are compared with the claim; common phrases bring nothing together.
    """
    def prepared(c):
        return F.lower(normalize_whitespace(c))

    claims = table(spark, root, "claims").select("claim_id", word_shingles(prepared(F.col("text"))).alias("_sh"))
    claims = claims.withColumn("_n", F.size("_sh"))
    claim_grams = claims.select("claim_id", "_n", F.explode("_sh").alias("_g"))
    wanted = claim_grams.select("_g").distinct()
    records = _records(spark, root).select(
        "seq", url_host(F.col("url")).alias("host"), word_shingles(prepared(F.col("content"))).alias("_sh")
    ).filter(F.col("host") != "")
    record_grams = materialize(records.select("seq", "host", F.explode("_sh").alias("_g")).join(wanted, "_g", "left_semi"))
    holders = record_grams.groupBy("_g").agg(F.count(F.lit(1)).alias("_f"))
    rarest = Window.partitionBy("claim_id").orderBy(F.coalesce("_f", F.lit(0)), "_g")
    needed = F.ceil(F.col("_n") * int(CLAIM_COVERAGE * 10) / 10)
    telling = claim_grams.join(holders, "_g", "left").withColumn("_place", F.row_number().over(rarest)).filter(
        F.col("_place") <= F.col("_n") - needed + 1
    )
    candidates = telling.join(record_grams, "_g").select("claim_id", "seq").distinct()
    overlap = candidates.join(claim_grams, "claim_id").join(record_grams, ["seq", "_g"]).groupBy("claim_id", "_n", "seq", "host").agg(
        F.count(F.lit(1)).alias("_common")
    )
    covering = overlap.filter(F.col("_common") * 10 >= F.col("_n") * int(CLAIM_COVERAGE * 10))
    sources = covering.groupBy("claim_id").agg(F.count_distinct("host").alias("supporting_sources"))
    return claims.select("claim_id").join(sources, "claim_id", "left").select(
        "claim_id",
        F.coalesce("supporting_sources", F.lit(0)).cast("long").alias("supporting_sources"),
        (F.coalesce("supporting_sources", F.lit(0)) >= MIN_SOURCES).alias("supported"),
    )
