"""Search hits: ingesting stored replies, ranking a corpus, domain rules and limits."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.functions.text import html_to_text
from textsieve.functions.urls import domain_matches, normalize_domain, url_host
from textsieve.session import materialize

MAX_HITS = 100
DEFAULT_LIMIT = 10
SCRAPED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
BM25_K1 = 1.2
BM25_B = 0.75
# Rule lists up to this many domains are inlined into the plan; longer ones are joined.
INLINE_RULES = 10_000


def _results(body: Column) -> Column:
    """The ``results`` array of a reply body, or null when the body is not an
    object holding an array under that name."""
    v = F.try_parse_json(body)
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    results = F.variant_get(v, "$.results", "variant")
    is_array = F.schema_of_variant(results).startswith("ARRAY")
    return F.when(is_object & is_array, F.try_variant_get(v, "$.results", "array<variant>"))


def usable_replies(responses: DataFrame) -> DataFrame:
    """Status-200 replies whose body parses as an object with a results array (``_hits``)."""
    return responses.filter(F.col("status") == 200).withColumn("_hits", _results(F.col("body"))).filter(
        F.col("_hits").isNotNull()
    )


def failed_replies(responses: DataFrame) -> DataFrame:
    """Replies that give no hits: a failed status or an unreadable body."""
    ok = F.col("status") == 200
    return responses.withColumn("_hits", _results(F.col("body"))).filter(~ok | F.col("_hits").isNull()).select(
        "response_id", "topic", "requested_at", "status",
        F.when(~ok, F.lit("status")).otherwise(F.lit("unreadable body")).alias("reason"),
    )


def _hit_fields(h: Column) -> list[Column]:
    return [
        F.coalesce(F.try_variant_get(h, "$.url", "string"), F.lit("")).alias("url"),
        F.try_variant_get(h, "$.title", "string").alias("title"),
        F.try_variant_get(h, "$.content", "string").alias("content"),
        F.try_variant_get(h, "$.published_date", "string").alias("published_at"),
        F.try_variant_get(h, "$.score", "double").alias("source_score"),
    ]


def search_hits(responses: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per hit of each usable reply, rank 1-based in array order, no cap."""
    exploded = usable_replies(responses).select(
        "response_id", F.col("topic").alias("query"), *keep, F.posexplode("_hits").alias("_i", "_h")
    )
    return exploded.select(
        "response_id", "query", *keep, (F.col("_i") + 1).cast("int").alias("rank"), *_hit_fields(F.col("_h"))
    )


def as_raw_records(hits: DataFrame, stamped: str = "requested_at") -> DataFrame:
    """Hits as raw records: score from the relevance, no publication date, collection time stamped."""
    return hits.withColumn("score", F.col("source_score")).withColumn(
        "scraped_at", F.date_format(F.col(stamped), SCRAPED_AT_FORMAT)
    ).drop("source_score", "published_at")


def effective_limit(limit: int | None) -> int:
    """min(limit, 100); None gives the default 10; a negative limit is an error."""
    if limit is None:
        return DEFAULT_LIMIT
    if limit < 0:
        raise ValueError(f"a result limit cannot be negative: {limit}")
    return min(limit, MAX_HITS)


def top_k(hits: DataFrame, limit: int | None = DEFAULT_LIMIT, rank: str = "rank") -> DataFrame:
    """The first min(limit, 100) hits of each reply in rank order."""
    return hits.filter(F.col(rank) <= F.lit(effective_limit(limit)))


def title_digest(responses: DataFrame) -> DataFrame:
    """Per usable reply: titles in rank order (the URL for a null or empty title) joined by a blank line.

    Works on each reply's own array, so no shuffle is needed.
    """
    replies = usable_replies(responses)

    def label(h: Column) -> Column:
        title = F.try_variant_get(h, "$.title", "string")
        url = F.coalesce(F.try_variant_get(h, "$.url", "string"), F.lit(""))
        return F.when(title.isNull() | (title == ""), url).otherwise(title)

    return replies.select("response_id", F.array_join(F.transform("_hits", label), "\n\n").alias("digest"))


# ------------------------------------------------------------------- domains


def rule_lists(rules: DataFrame) -> DataFrame:
    """Distinct (list, domain) with domains lower-cased and leading dots removed."""
    return rules.select(F.lower(F.trim("list")).alias("list"), normalize_domain(F.col("domain")).alias("domain")).filter(
        F.col("domain") != ""
    ).distinct()


def host_suffixes(host: Column) -> Column:
    """The host and every parent domain: a.b.c gives [a.b.c, b.c, c]."""
    parts = F.split(host, r"\.", -1)
    n = F.size(parts)
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(parts, i, n - i + 1), "."))
    )


def apply_domain_rules(df: DataFrame, rules: DataFrame, url: str = "url", keys: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Rows whose URL host matches no deny domain and, when there are allow
    domains, at least one of them. A domain matches itself and its subdomains."""
    lists = rule_lists(rules)
    n_rules = lists.count()
    with_host = df.withColumn("host", url_host(F.col(url)))
    if n_rules <= INLINE_RULES:
        rows = lists.collect()
        allow = [r["domain"] for r in rows if r["list"] == "allow"]
        deny = [r["domain"] for r in rows if r["list"] == "deny"]
        suffixes = host_suffixes(F.col("host"))
        denied = F.arrays_overlap(suffixes, F.array(*[F.lit(d) for d in deny])) if deny else F.lit(False)
        allowed = F.arrays_overlap(suffixes, F.array(*[F.lit(d) for d in allow])) if allow else F.lit(True)
        return with_host.filter(~F.coalesce(denied, F.lit(False)) & F.coalesce(allowed, F.lit(False)))
    any_allow = lists.filter(F.col("list") == "allow").limit(1).count() > 0
    matches = (
        with_host.select(*keys, F.explode(host_suffixes(F.col("host"))).alias("domain"))
        .join(lists, "domain")
        .groupBy(*keys)
        .agg(F.max(F.col("list") == "deny").alias("_deny"), F.max(F.col("list") == "allow").alias("_allow"))
    )
    flagged = with_host.join(matches, list(keys), "left")
    passed = ~F.coalesce(F.col("_deny"), F.lit(False))
    if any_allow:
        passed = passed & F.coalesce(F.col("_allow"), F.lit(False))
    return flagged.filter(passed).drop("_deny", "_allow")


def host_matches_domain(host: Column, domain: Column) -> Column:
    return domain_matches(host, domain)


# ---------------------------------------------------------------------- BM25


def terms(text: Column) -> Column:
    """Lower-cased maximal runs of letters or digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


# Documents and distinct queries that one task scores together; its scores need memory for one query at a time.
BLOCK_DOCS = 10_000
BLOCK_QUERIES = 20_000
HITS = "_query long, _doc long, _score double"
# Stands for a null document key, which pandas would turn into a float; it sorts first, as null does.
NO_KEY = -(1 << 63)


def best_hits(postings: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """Score a block of documents for each query of a block; keep its best MAX_HITS that reach the query's ``_floor``."""
    docs, place = np.unique(postings["_doc"].to_numpy(np.int64), return_inverse=True)
    weight = postings["_weight"].to_numpy()
    holders = {term: (place[rows], weight[rows]) for term, rows in postings.groupby("_term").indices.items()}
    queries, hits, scores = [], [], []
    for query, terms, idfs, floor in zip(asked["_query"], asked["_terms"], asked["_idfs"], asked["_floor"]):
        held = [(*holders[term], idf) for term, idf in zip(terms, idfs) if term in holders]
        if not held:
            continue
        score = np.bincount(np.concatenate([at for at, _, _ in held]), np.concatenate([w * idf for _, w, idf in held]), len(docs))
        best = np.flatnonzero((score > 0) & (score >= floor))
        if best.size > MAX_HITS:
            best = best[np.argsort(-score[best], kind="stable")[:MAX_HITS]]
        queries.append(np.full(best.size, query, np.int64))
        hits.append(docs[best])
        scores.append(score[best])
    if not queries:
        return pd.DataFrame({"_query": np.empty(0, np.int64), "_doc": np.empty(0, np.int64), "_score": np.empty(0)})
    return pd.DataFrame({"_query": np.concatenate(queries), "_doc": np.concatenate(hits), "_score": np.concatenate(scores)})


def bm25_search(topics: DataFrame, corpus: DataFrame, key: str = "seq", content: str = "content",
                k1: float = BM25_K1, b: float = BM25_B, block_docs: int = BLOCK_DOCS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """Rank the corpus against every topic by BM25; relevance is divided by the
    topic's best score. Returns (topic_id, rank, seq, relevance) for the first
    min(max_results, 100) hits (null gives 10, 0 none); topics with a negative
    limit give no rows (see ``invalid_limits``).

    The corpus is cleaned and tokenised once: each document contributes one
    marker row carrying its length plus one row per occurrence of a term some
    topic asks for, and only those rows are counted and checkpointed. Topics of
    the same terms are one query. Blocks of documents meet blocks of queries, and
    scores stay inside the task: only hits that can be among a query's best 100
    are moved, so a topic matching a third of the corpus costs no more space than
    a rare one.
    """
    docs = corpus.select(
        F.coalesce(F.col(key), F.lit(NO_KEY)).alias("_doc"), terms(html_to_text(F.col(content))).alias("_terms")
    )
    asked = topics.filter(F.col("topic_id").isNotNull() & (F.col("max_results").isNull() | (F.col("max_results") >= 0))).select(
        "topic_id", F.array_sort(F.array_distinct(terms(F.col("topic")))).alias("_terms"),
        F.least(F.coalesce(F.col("max_results"), F.lit(DEFAULT_LIMIT)), F.lit(MAX_HITS)).alias("_k"),
    )
    queries = materialize(asked.select("_terms").distinct().withColumn("_query", F.monotonically_increasing_id()))
    query_terms = queries.select("_query", F.explode("_terms").alias("_term"))
    wanted = query_terms.select("_term", F.lit(True).alias("_wanted")).distinct()
    # "" is never a term (terms are non-empty runs), so it marks the per-document row.
    occurrences = docs.select(
        "_doc", F.size("_terms").alias("_dl"), F.explode(F.concat(F.array(F.lit("")), "_terms")).alias("_term")
    )
    counted = materialize(
        occurrences.join(wanted, "_term", "left")
        .filter((F.col("_term") == "") | F.col("_wanted").isNotNull())
        .groupBy("_doc", "_dl", "_term")
        .agg(F.count(F.lit(1)).alias("_tf"))
    )
    stats = counted.filter(F.col("_term") == "").agg(
        F.count(F.lit(1)).alias("_N"), F.avg("_dl").alias("_avgdl")
    ).first()
    n_docs, avgdl = int(stats["_N"]), float(stats["_avgdl"] or 0.0)
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("_dl") / F.lit(avgdl if avgdl > 0 else 1.0))
    postings = counted.filter(F.col("_term") != "").select(
        "_doc", "_term", (F.col("_tf") * F.lit(k1 + 1.0) / (F.col("_tf") + norm)).alias("_weight")
    )
    idf = F.log(F.lit(1.0) + (F.lit(n_docs) - F.col("_df") + F.lit(0.5)) / (F.col("_df") + F.lit(0.5)))
    holders = postings.groupBy("_term").agg(F.count(F.lit(1)).alias("_df")).select("_term", idf.alias("_idf"))
    # A hundred documents reach the hundredth best score of one term, so no lower score is among a query's best hundred.
    place = F.row_number().over(Window.partitionBy("_term").orderBy(F.desc("_weight")))
    hundredth = postings.withColumn("_place", place).filter(F.col("_place") <= F.lit(MAX_HITS)).filter(
        F.col("_place") == MAX_HITS
    ).select("_term", F.col("_weight").alias("_least"))
    n_blocks, n_query_blocks = (max(1, -(-n // size)) for n, size in ((n_docs, block_docs), (queries.count(), block_queries)))
    weighted = query_terms.join(holders, "_term").join(hundredth, "_term", "left").groupBy("_query").agg(
        F.array_sort(F.collect_list(F.struct("_term", "_idf"))).alias("_t"),
        F.coalesce(F.max(F.col("_idf") * F.col("_least")) * (1 - 1e-9), F.lit(0.0)).alias("_floor"),
    ).select("_query", F.col("_t._term").alias("_terms"), F.col("_t._idf").alias("_idfs"), "_floor")

    def all_of(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    by_docs = postings.withColumn("_docs", F.pmod(F.xxhash64("_doc"), F.lit(n_blocks)).cast("int")).withColumn("_queries", all_of(n_query_blocks))
    by_queries = weighted.withColumn("_queries", F.pmod(F.xxhash64("_query"), F.lit(n_query_blocks)).cast("int")).withColumn("_docs", all_of(n_blocks))
    scored = by_docs.groupBy("_docs", "_queries").cogroup(by_queries.groupBy("_docs", "_queries")).applyInPandas(best_hits, HITS)
    by_query = Window.partitionBy("_query")
    # A literal bound right after row_number lets Spark keep the top rows per task.
    top = scored.withColumn(
        "rank", F.row_number().over(by_query.orderBy(F.desc("_score"), F.asc("_doc")))
    ).filter(F.col("rank") <= F.lit(MAX_HITS))
    ranked = (
        top.withColumn("_best", F.max("_score").over(by_query))
        .join(asked.join(queries, "_terms").select("topic_id", "_query", "_k"), "_query")
        .filter(F.col("rank") <= F.col("_k"))
    )
    return ranked.select(
        "topic_id", F.col("rank").cast("int").alias("rank"), F.nullif(F.col("_doc"), F.lit(NO_KEY)).alias(key),
        (F.col("_score") / F.col("_best")).alias("relevance"),
    )


def invalid_limits(topics: DataFrame) -> DataFrame:
    """Topics whose max_results is negative: requests that are errors."""
    return topics.filter(F.col("max_results") < 0)
