"""Billing, cache and analysis jobs over the ledger, cache log and stored replies."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.operators import analysis as A
from textsieve.operators import cache as C
from textsieve.operators import costs as K
from textsieve.operators.dedup import first_of_each
from textsieve.operators.ordering import global_rank
from textsieve.operators.quality import clean_content
from textsieve.session import materialize, scratch_path
from textsieve.sources.tables import table


def _priced_ledger(spark: SparkSession, root: str) -> DataFrame:
    ledger = K.dedup_ledger(table(spark, root, "api_ledger"))
    return K.with_cost(ledger, table(spark, root, "price_list"))


def _model_of_role(spark: SparkSession, root: str, role: str) -> str:
    row = table(spark, root, "price_list").filter(F.col("role") == role).select("model").first()
    if row is None:
        raise ValueError(f"the price list has no {role} model")
    return row["model"]


# --------------------------------------------------------------------- ledger


def ledger_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Each billed call once."""
    return K.dedup_ledger(table(spark, root, "api_ledger")).select(
        "entry_id", "ts", "service", "model", "request_key", "input_tokens", "output_tokens"
    )


def cost_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Price of every distinct billed call."""
    return _priced_ledger(spark, root).select("entry_id", "cost_usd")


def request_cap(spark: SparkSession, root: str, cap_usd: float = K.DEFAULT_CAP_USD) -> DataFrame:
    """Calls whose cost is strictly above the per-request cap are flagged."""
    return K.flag_over_cap(_priced_ledger(spark, root), cap_usd).select("entry_id", "cost_usd", "over_cap")


def budget_admission(spark: SparkSession, root: str) -> DataFrame:
    """Ordered per-day admission under the cap and the daily budget."""
    priced = K.billed_only(_priced_ledger(spark, root))
    return K.budget_admission(priced).select("entry_id", "day", "cost_usd", "status", "admitted_usd")


def reserve(queue: DataFrame, prices: DataFrame, snapshot: DataFrame, free: Column | None = None, spent: DataFrame | None = None) -> DataFrame:
    """Reserve the most that each waiting request can cost against the budget of its day, in order of submission.

    Requests that the cache can answer, and those marked by ``free``, reserve nothing. ``spent`` is what days
    had reserved before. Adds the cached ``value``, ``hit``, ``estimated_usd`` and what ``budget_admission`` adds.
    """
    priced = K.with_cost(queue, prices, service=None, input_tokens="prompt_tokens", output_tokens="max_tokens")
    looked = C.lookup(priced, snapshot, "analysis")
    unpaid = F.col("hit") if free is None else F.col("hit") | free
    looked = looked.withColumn("estimated_usd", F.col("cost_usd")).withColumn("cost_nano", F.when(unpaid, 0).otherwise(F.col("cost_nano")))
    placed = global_rank(looked, ["submitted_at", "request_key"], rank_col="place")
    admitted = K.budget_admission(placed, order="place", ts="submitted_at", spent=spent)
    return admitted.withColumn("status", F.when(F.col("hit"), "cached").otherwise(F.col("status")))


def budget_preadmission(spark: SparkSession, root: str) -> DataFrame:
    """Which waiting analysis requests may be sent: the most each can cost is reserved against the day's budget."""
    snapshot = C.cache_merge(table(spark, root, "cache_entries"))
    admitted = reserve(table(spark, root, "analysis_queue"), table(spark, root, "price_list"), snapshot)
    return admitted.select("request_key", "day", "estimated_usd", "status", F.col("admitted_usd").alias("reserved_usd"))


def budget_alerts(spark: SparkSession, root: str) -> DataFrame:
    """First admitted call per day at which admitted spend reaches 8 USD."""
    priced = K.billed_only(_priced_ledger(spark, root))
    return K.budget_alerts(materialize(K.budget_admission(priced)))


def cost_totals(spark: SparkSession, root: str) -> DataFrame:
    """Spend per known service and overall."""
    return K.cost_totals(_priced_ledger(spark, root))


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend, calls and tokens per UTC day and model."""
    return K.daily_spend(_priced_ledger(spark, root))


def late_ledger_entries(spark: SparkSession, root: str, allowed_seconds: float = 3600.0) -> DataFrame:
    """Rows a streaming job would see as late: stamped over an hour before an earlier row."""
    ledger = K.dedup_ledger(table(spark, root, "api_ledger")).select("entry_id", "ts")
    return K.late_entries(ledger, allowed_seconds).select("entry_id", "ts", "lag_seconds")


# ---------------------------------------------------------------------- cache


def cache_merge(spark: SparkSession, root: str, cleared=()) -> DataFrame:
    """Compacted cache snapshot, written as a new table version partitioned by namespace."""
    snapshot = C.cache_merge(table(spark, root, "cache_entries"), cleared)
    path = scratch_path(spark, "cache-snapshot")
    snapshot.write.mode("overwrite").partitionBy("namespace").parquet(path)
    return spark.read.schema(snapshot.schema).parquet(path).select(*C.SNAPSHOT_COLUMNS)


def cache_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Distinct analysis request keys with hit flag and cached value."""
    requests = table(spark, root, "analysis_replies").select("request_key").distinct()
    snapshot = C.cache_merge(table(spark, root, "cache_entries"))
    return C.lookup(requests, snapshot, "analysis").select("request_key", "hit", "value")


def cache_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of first-attempt analysis requests per day that the snapshot could serve."""
    firsts = table(spark, root, "analysis_replies").filter(F.col("attempt") == 1).select(
        "request_key", F.to_date("answered_at").alias("day")
    )
    snapshot = C.cache_merge(table(spark, root, "cache_entries"))
    found = C.lookup(firsts, snapshot, "analysis")
    return found.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("hit").alias("hits")
    ).withColumn("hit_rate", F.col("hits") / F.col("requests"))


# ------------------------------------------------------------------- analysis


def _records_text(spark: SparkSession, root: str) -> DataFrame:
    return clean_content(table(spark, root, "raw_records")).select("seq", "text")


def analysis_requests(spark: SparkSession, root: str) -> DataFrame:
    """One chat request per record with non-empty cleaned content."""
    return A.analysis_requests(_records_text(spark, root), _model_of_role(spark, root, "primary"))


def request_key(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of the analysis request of every record."""
    model = _model_of_role(spark, root, "primary")
    return _records_text(spark, root).select("seq", A.analysis_key(F.lit(model), F.col("text")).alias("key"))


def analysis_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parsed analysis fields and token usage of every status-200 reply."""
    return A.parse_replies(table(spark, root, "analysis_replies"))


def model_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every first attempt, with one fallback after 429, 500 or 503."""
    return A.resolve_fallback(table(spark, root, "analysis_replies")).drop("answer_reply_id")


def fallback_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per day: requests, answers from the fallback and failures."""
    out = A.resolve_fallback(table(spark, root, "analysis_replies"))
    return out.groupBy(F.to_date("first_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if((F.col("attempts") == 2) & (F.col("status") == "ok")).alias("fallback_answers"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )


def reply_usage_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Replies and token sums per model and status."""
    replies = table(spark, root, "analysis_replies")
    tokens = A.usage(F.col("body"))
    ok = F.col("status") == 200
    return replies.groupBy("model", "status").agg(
        F.count(F.lit(1)).alias("replies"),
        F.sum(F.when(ok, tokens[0]).otherwise(F.lit(0))).cast("long").alias("input_tokens"),
        F.sum(F.when(ok, tokens[1]).otherwise(F.lit(0))).cast("long").alias("output_tokens"),
    )


ENRICHED_COLUMNS = (
    "seq", "request_key", "status", "answered_by", "summary", "key_points", "topics", "scores",
    "input_tokens", "output_tokens", "cost_usd",
)


ANALYSIS_FIELDS = ("summary", "key_points", "topics", "scores", "input_tokens", "output_tokens")


def store_results(answers: DataFrame, snapshot: DataFrame, last_entry: int, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write a cache snapshot with new answers added, and a ledger of their calls; returns both as read back.

    ``answers`` has one row per request_key: answered_by, the analysis fields, cost_usd and ``at``, the time of the call.
    Ledger entries are numbered from ``last_entry`` on.
    """
    spark = answers.sparkSession
    ranked = materialize(global_rank(answers, ["request_key"], rank_col="_r"))
    top = snapshot.agg(F.max("version")).first()[0] or 0
    writes = ranked.select(
        F.lit("analysis").alias("namespace"), F.col("request_key").alias("key"), (F.lit(int(top) + 1) + F.col("_r")).alias("version"),
        F.to_json(F.struct(*ANALYSIS_FIELDS, F.col("answered_by").alias("model"), "cost_usd")).alias("value"),
        F.col("at").cast(snapshot.schema["written_at"].dataType).alias("written_at"),
    )
    cached, ledger = os.path.join(run_dir, "cache_snapshot"), os.path.join(run_dir, "ledger")
    C.upsert(snapshot, writes).write.partitionBy("namespace").parquet(cached)
    billed = ranked.select(
        (F.lit(last_entry + 1) + F.col("_r")).alias("entry_id"), F.col("at").alias("ts"), F.lit("analysis").alias("service"),
        F.col("answered_by").alias("model"), "request_key", "input_tokens", "output_tokens", "cost_usd",
    )
    billed.write.parquet(ledger)
    return spark.read.schema(snapshot.select(*C.SNAPSHOT_COLUMNS).schema).parquet(cached), spark.read.schema(billed.schema).parquet(ledger)


def _last_entry(spark: SparkSession, root: str) -> int:
    return table(spark, root, "api_ledger").agg(F.max("entry_id")).first()[0] or 0


def enrich(records: DataFrame, replies: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach to each record its analysis from stored replies: the latest
    successful reply answers; failures give null fields and 0 tokens."""
    valid = replies.join(records.select(F.col("seq").alias("doc_seq")), "doc_seq", "left_semi")
    ok = valid.filter(F.col("status") == 200)
    answer = first_of_each(ok, ["doc_seq"], [F.desc("answered_at"), F.desc("reply_id")])
    parsed = answer.select(
        F.col("doc_seq").alias("seq"), "request_key", "answered_at", F.col("model").alias("answered_by"),
        *A.parse_analysis(A._content(F.col("body"))), *A.usage(F.col("body")),
    )
    priced = K.with_cost(parsed, prices, model="answered_by", service=None)
    latest_any = first_of_each(valid, ["doc_seq"], [F.desc("answered_at"), F.desc("reply_id")]).select(
        F.col("doc_seq").alias("seq"), F.col("request_key").alias("_any_key")
    )
    out = latest_any.join(priced, "seq", "left")
    failed = F.col("answered_by").isNull()
    return out.select(
        "seq",
        F.coalesce("request_key", "_any_key").alias("request_key"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        "answered_by", "summary", "key_points", "topics",
        F.when(failed, F.struct(*[F.lit(None).cast("double").alias(c) for c in A.CRITERIA])).otherwise(
            F.col("scores")
        ).alias("scores"),
        F.coalesce("input_tokens", F.lit(0)).cast("long").alias("input_tokens"),
        F.coalesce("output_tokens", F.lit(0)).cast("long").alias("output_tokens"),
        F.coalesce("cost_usd", F.lit(0.0)).alias("cost_usd"),
        F.col("answered_at").alias("at"),
    )


def enrich_documents(spark: SparkSession, root: str) -> DataFrame:
    """Records with their parsed, priced analysis. Results that the cache lacks go to a new
    cache snapshot, and their calls to a ledger, both in the run folder."""
    records = table(spark, root, "raw_records").select("seq")
    replies = table(spark, root, "analysis_replies")
    prices = table(spark, root, "price_list")
    snapshot = C.cache_merge(table(spark, root, "cache_entries"))
    run_dir = scratch_path(spark, "enrich")
    # Replies are stored before use, so a retried task never asks twice.
    stored = os.path.join(run_dir, "replies")
    replies.write.mode("overwrite").parquet(stored)
    out = materialize(enrich(records, spark.read.parquet(stored), prices))
    hits = C.lookup(out.select("seq", "request_key"), snapshot, "analysis").filter("hit").select("request_key")
    fresh = out.filter(F.col("status") == "ok").join(hits, "request_key", "left_anti")
    store_results(first_of_each(fresh, ["request_key"], ["at", "seq"]), snapshot, _last_entry(spark, root), run_dir)
    return out.select(*ENRICHED_COLUMNS)


def quality_gate(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Analysed records whose mean non-null criterion score is at least the threshold."""
    records = table(spark, root, "raw_records").select("seq")
    out = enrich(records, table(spark, root, "analysis_replies"), table(spark, root, "price_list"))
    scored = out.filter(F.col("status") == "ok").withColumn("mean_score", A.mean_score(F.col("scores")))
    return scored.filter(F.col("mean_score") >= F.lit(threshold)).select("seq", "mean_score")


# ------------------------------------------------------- sending waiting requests

#: Sends requests (request_key, model, text) and returns a reply for each: request_key, model, status and body.
Ask = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class AnalysisState:
    """What a run of the analysis leaves to the next: cached results, all replies, what days have reserved, and the last ledger entry."""

    snapshot: DataFrame
    replies: DataFrame
    reserved: DataFrame
    last_entry: int


def first_state(snapshot: DataFrame, last_entry: int = 0) -> AnalysisState:
    """The state before the first run."""
    spark = snapshot.sparkSession
    return AnalysisState(snapshot, spark.createDataFrame([], A.REPLY_SCHEMA), spark.createDataFrame([], "day date, spent_nano long"), last_entry)


def analyze(requests: DataFrame, ask: Ask, prices: DataFrame, state: AnalysisState, fallback_model: str, run_dir: str) -> tuple[DataFrame, AnalysisState]:
    """Answer waiting requests from the cache, or by ``ask`` as far as the budget goes, and bill only what was asked.

    ``requests`` has a unique request_key, seq, model, text, prompt_tokens, max_tokens and submitted_at. Replies are
    stored before they are used, with a null status where none came, and no later run sends those requests again; one
    that failed with a status worth a retry is sent once more, to the fallback model. Status is ``cached``, ``ok``, ``failed``, ``over_cap`` or
    ``over_budget``. Writes replies, cache snapshot, ledger and results under ``run_dir``.
    """
    spark = requests.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = os.path.join(run_dir, name)
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    def sent(rows: DataFrame) -> DataFrame:
        replies = ask(rows).select("request_key", "model", "status", "body")
        return rows.select("request_key", "model").join(replies, ["request_key", "model"], "left")

    told = state.replies.select("request_key").distinct().withColumn("told", F.lit(True))
    waiting = requests.drop("text").join(told, "request_key", "left").withColumn("told", F.col("told").isNotNull())
    placed = stored(reserve(waiting, prices, state.snapshot, F.col("told"), state.reserved), "admission")
    due = requests.join(placed.filter("status = 'admitted' and not told").select("request_key"), "request_key", "left_semi")
    due = due.select("request_key", "model", "text")
    first = stored(sent(due), "replies_first")
    failed = first.filter(F.col("status").isin(*A.RETRY_STATUSES)).select("request_key")
    retried = due.join(failed, "request_key", "left_semi").withColumn("model", F.lit(fallback_model))
    second = stored(sent(retried), "replies_second")

    good = first.unionByName(second).filter("status = 200")
    parsed = good.select("request_key", F.col("model").alias("answered_by"), *A.parse_analysis(A._content(F.col("body"))), *A.usage(F.col("body")))
    answers = materialize(
        K.with_cost(parsed, prices, model="answered_by", service=None).join(placed.select("request_key", F.col("submitted_at").alias("at")), "request_key")
    )
    snapshot, ledger = store_results(answers, state.snapshot, state.last_entry, run_dir)

    value = F.try_parse_json("value")
    cached = placed.filter("hit").select(
        "request_key", F.try_variant_get(value, "$.model", "string").alias("answered_by"), *A.parse_analysis(F.col("value")),
        *[F.coalesce(F.try_variant_get(value, f"$.{c}", "bigint"), F.lit(0)).alias(c) for c in ("input_tokens", "output_tokens")],
        F.lit(0.0).alias("cost_usd"),
    )
    known = answers.select(cached.columns).unionByName(cached).withColumn("known", F.lit(True))
    status = F.when(F.col("status") != "admitted", F.col("status")).when(F.col("known"), "ok").otherwise("failed")
    results = placed.select("seq", "request_key", "status").join(known, "request_key", "left").withColumn("status", status)
    results = results.fillna(0, ["input_tokens", "output_tokens", "cost_usd"]).select(*ENRICHED_COLUMNS)

    reserved = state.reserved.unionByName(placed.select("day", F.col("admitted_nano").alias("spent_nano")))
    after = AnalysisState(
        snapshot, state.replies.unionByName(first).unionByName(second),
        materialize(reserved.groupBy("day").agg(F.max("spent_nano").alias("spent_nano"))), state.last_entry + ledger.count(),
    )
    return stored(results, "results"), after


def answers_from(replies: DataFrame) -> Ask:
    """An ``Ask`` that looks answers up in a table of replies."""
    return lambda requests: requests.select("request_key", "model").join(replies, ["request_key", "model"])


def waiting_requests(spark: SparkSession, root: str) -> DataFrame:
    """Queued requests with the cleaned text of their records; those without a record or text are left out."""
    queue = first_of_each(table(spark, root, "analysis_queue"), ["request_key"], ["submitted_at", "doc_seq"])
    texts = materialize(_records_text(spark, root)).filter("text <> ''").dropDuplicates(["seq"])
    return queue.withColumnRenamed("doc_seq", "seq").join(texts, "seq")


def analyze_documents(spark: SparkSession, root: str) -> DataFrame:
    """Analysis results of the records that wait for one, with cached results reused and new calls billed under the budget."""
    state = first_state(C.cache_merge(table(spark, root, "cache_entries")), _last_entry(spark, root))
    results, _ = analyze(
        waiting_requests(spark, root), answers_from(table(spark, root, "scorer_replies")), table(spark, root, "price_list"), state,
        _model_of_role(spark, root, "fallback"), scratch_path(spark, "analyze"),
    )
    return results
