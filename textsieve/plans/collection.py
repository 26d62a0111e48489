"""Collection: stored search replies to scored raw records landed per topic and day."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.functions.urls import blend_score, credibility, topic_slug
from textsieve.operators import search as S
from textsieve.operators.dedup import first_of_each
from textsieve.session import scratch_path
from textsieve.sources.tables import table

LANDED_SCHEMA = (
    "rank int, url string, title string, content string, score double, scraped_at string, "
    "topic_slug string, scrape_date date"
)


def collect(responses: DataFrame, rules: DataFrame, limit: int | None = S.DEFAULT_LIMIT) -> DataFrame:
    """Scored raw records: the latest usable reply per (slug, day), hits passing
    the domain rules, the first ``limit`` of them by rank, score blended with
    URL credibility."""
    k = S.effective_limit(limit)
    replies = S.usable_replies(responses).withColumn("topic_slug", topic_slug(F.col("topic"))).withColumn(
        "scrape_date", F.to_date("requested_at")
    )
    latest = first_of_each(replies, ["topic_slug", "scrape_date"], [F.desc("requested_at"), F.desc("response_id")])
    hits = S.search_hits(latest.drop("_hits"), keep=("topic_slug", "scrape_date", "requested_at"))
    passing = S.apply_domain_rules(hits, rules, url="url", keys=("response_id", "rank"))
    by_reply = Window.partitionBy("response_id").orderBy("rank")
    ranked = passing.withColumn("_pass_rank", F.row_number().over(by_reply)).filter(F.col("_pass_rank") <= F.lit(k))
    return ranked.select(
        "topic_slug", "scrape_date", "rank", "url", "title", "content",
        blend_score(F.col("source_score"), credibility(F.col("url"))).alias("score"),
        F.date_format("requested_at", S.SCRAPED_AT_FORMAT).alias("scraped_at"),
    )


def land(records: DataFrame, landing_dir: str) -> None:
    """Write JSONL partitioned by topic slug and day; only the partitions
    present in ``records`` are replaced."""
    spark = records.sparkSession
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        (
            records.repartition("topic_slug", "scrape_date")
            .sortWithinPartitions("topic_slug", "scrape_date", "rank")
            .write.mode("overwrite")
            .option("ignoreNullFields", "false")
            .partitionBy("topic_slug", "scrape_date")
            .json(landing_dir)
        )
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    return spark.read.schema(LANDED_SCHEMA).json(landing_dir)


# --------------------------------------------------------------------------- jobs


def _responses(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "search_responses")


def failed_replies(spark: SparkSession, root: str) -> DataFrame:
    """Stored search replies that yield no hits: a status other than 200, or a
    body that is not a JSON object holding a results array. Collection writes
    this list beside its landing so failed searches can be re-run."""
    return S.failed_replies(_responses(spark, root))


def search_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One document row per hit of every usable stored reply."""
    return S.search_hits(_responses(spark, root)).select(
        "response_id", "query", "rank", "url", "title", "content", "published_at", "source_score"
    )


def raw_record(spark: SparkSession, root: str) -> DataFrame:
    """Hits as raw records stamped with the reply's request time."""
    hits = S.search_hits(_responses(spark, root), keep=("requested_at",))
    return S.as_raw_records(hits).select("response_id", "rank", "url", "title", "content", "score", "scraped_at")


def topic_top_k(spark: SparkSession, root: str, limit: int | None = S.DEFAULT_LIMIT) -> DataFrame:
    """The first min(limit, 100) hits of each reply."""
    return S.top_k(S.search_hits(_responses(spark, root)), limit).select("response_id", "rank", "url")


def result_counts(spark: SparkSession, root: str) -> DataFrame:
    """Usable hits per requested topic (matched by slug), zero included."""
    topics = table(spark, root, "topics").select("topic_id", topic_slug(F.col("topic")).alias("slug"))
    replies = S.usable_replies(_responses(spark, root))
    per_slug = replies.groupBy(topic_slug(F.col("topic")).alias("slug")).agg(
        F.sum(F.size("_hits")).cast("long").alias("total_results")
    )
    return topics.join(per_slug, "slug", "left").select(
        "topic_id", F.coalesce("total_results", F.lit(0)).cast("long").alias("total_results")
    )


def title_digest(spark: SparkSession, root: str) -> DataFrame:
    """Hit titles of each usable reply joined by blank lines, in rank order."""
    return S.title_digest(_responses(spark, root))


def topic_slug_job(spark: SparkSession, root: str) -> DataFrame:
    """File-safe slug of every requested topic."""
    return table(spark, root, "topics").select("topic_id", "topic", topic_slug(F.col("topic")).alias("topic_slug"))


def topic_search(spark: SparkSession, root: str) -> DataFrame:
    """BM25 ranking of the record corpus for every requested topic; topics with a negative limit are written out as invalid."""
    S.invalid_limits(table(spark, root, "topics")).write.parquet(scratch_path(spark, "invalid-topics"))
    return S.bm25_search(table(spark, root, "topics"), table(spark, root, "raw_records"))


def domain_filter(spark: SparkSession, root: str) -> DataFrame:
    """Records whose URL host passes the allow and deny domain lists."""
    records = table(spark, root, "raw_records").select("seq", "url")
    return S.apply_domain_rules(records, table(spark, root, "domain_rules")).select("seq", "host")


def credibility_score(spark: SparkSession, root: str) -> DataFrame:
    """Tiered URL credibility of every record."""
    return table(spark, root, "raw_records").select("seq", credibility(F.col("url")).alias("credibility"))


def blend_score_job(spark: SparkSession, root: str) -> DataFrame:
    """Relevance blended with URL credibility for every record."""
    r = table(spark, root, "raw_records")
    return r.select("seq", blend_score(F.col("score"), credibility(F.col("url"))).alias("blended"))


def collect_topics(spark: SparkSession, root: str) -> DataFrame:
    """Scored raw records of the latest reply per topic slug and day; lands them
    as JSONL partitions and records the replies that failed."""
    responses = _responses(spark, root)
    out = collect(responses, table(spark, root, "domain_rules"))
    run_dir = scratch_path(spark, "collect")
    land(out, os.path.join(run_dir, "landing"))
    S.failed_replies(responses).write.mode("overwrite").parquet(os.path.join(run_dir, "failed_replies"))
    return out


def raw_landing(spark: SparkSession, root: str) -> DataFrame:
    """The landed records of one collection run, read back from the JSONL partitions."""
    out = collect(_responses(spark, root), table(spark, root, "domain_rules"))
    landing = os.path.join(scratch_path(spark, "landing"), "landing")
    land(out, landing)
    return read_landing(spark, landing).select(
        "topic_slug", "scrape_date", "url", "title", "content", "score", "scraped_at"
    )


def rerun_landing_replace(spark: SparkSession, root: str) -> DataFrame:
    """Two runs into one landing folder, the second replacing the partitions it writes."""
    responses = _responses(spark, root)
    rules = table(spark, root, "domain_rules")
    last_day = responses.agg(F.max(F.to_date("requested_at")).alias("d")).first()["d"]
    landing = os.path.join(scratch_path(spark, "rerun"), "landing")
    land(collect(responses.filter(F.to_date("requested_at") < F.lit(last_day)), rules), landing)
    land(collect(responses, rules), landing)
    return read_landing(spark, landing).select("topic_slug", "scrape_date", "rank", "url", "score")
