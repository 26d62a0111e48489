"""BM25 topic search compared with a direct Python computation."""

import math
import os
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from textsieve.functions.text import html_to_text
from textsieve.operators.search import MAX_HITS, best_hits, bm25_search

K1, B = 1.2, 0.75


def brute_force(topics, docs):
    """topics: [(topic_id, topic, max_results)], docs: [(seq, cleaned text)] -> {(topic_id, rank): (seq, rel)}."""
    tokens = {seq: re.findall(r"[^\W_]+", text.lower()) for seq, text in docs}
    n = len(tokens)
    avgdl = sum(len(t) for t in tokens.values()) / n if n else 0.0
    df = Counter(term for t in tokens.values() for term in set(t))
    out = {}
    for topic_id, topic, limit in topics:
        if limit is not None and limit < 0:
            continue
        k = min(10 if limit is None else limit, 100)
        q = set(re.findall(r"[^\W_]+", (topic or "").lower()))
        scores = []
        for seq, t in tokens.items():
            tf = Counter(t)
            s = 0.0
            for term in q:
                if tf[term]:
                    idf = math.log(1 + (n - df[term] + 0.5) / (df[term] + 0.5))
                    s += idf * tf[term] * (K1 + 1) / (tf[term] + K1 * (1 - B + B * len(t) / (avgdl or 1.0)))
            if s > 0:
                scores.append((round(s, 9), seq, s))
        scores.sort(key=lambda x: (-x[0], x[1]))
        best = scores[0][2] if scores else None
        for i, (_, seq, s) in enumerate(scores[:k]):
            out[(topic_id, i + 1)] = (seq, s / best)
    return out


def check(spark, topics_df, corpus_df):
    got = {(r.topic_id, r.rank): (r.seq, r.relevance) for r in bm25_search(topics_df, corpus_df).collect()}
    docs = [(r.seq, r.text) for r in corpus_df.select("seq", html_to_text(F.col("content")).alias("text")).collect()]
    want = brute_force([(r.topic_id, r.topic, r.max_results) for r in topics_df.collect()], docs)
    assert got.keys() == want.keys()
    for key, (seq, rel) in want.items():
        assert got[key][1] == pytest.approx(rel, rel=1e-9, abs=1e-12)
        assert got[key][0] == seq or got[key][1] == pytest.approx(rel, rel=1e-9)


def test_bm25_small_rows(spark):
    # Made-up pages for the test: HTML, repeated terms, an empty and a null content.
    corpus = spark.createDataFrame(
        [
            (1, "<p>Spark joins</p> and Spark shuffles"),
            (2, "Python data frames; data, data and more data"),
            (3, ""),
            (4, None),
            (5, "Spark &amp; Python: shuffle-free joins in café code"),
            (6, "unrelated text about gardening"),
            (7, "spark SPARK Spark"),
        ],
        "seq long, content string",
    )
    topics = spark.createDataFrame(
        [
            (10, "Spark joins", None),
            (11, "python DATA", 1),
            (12, "café", 5),
            (13, "spark", 0),
            (14, "nothing matches here", 3),
            (15, "spark", -1),
            (16, "Spark Python", 500),
        ],
        "topic_id long, topic string, max_results long",
    )
    check(spark, topics, corpus)


def test_bm25_on_records_table(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    corpus = spark.read.parquet(os.path.join(root, "raw_records.parquet")).select("seq", "content")
    topics = spark.read.parquet(os.path.join(root, "topics.parquet")).select("topic_id", "topic", "max_results")
    check(spark, topics, corpus)


def test_bm25_over_blocks_of_pages_and_topics(spark):
    # Made-up pages: each holds a word that all topics ask for, and one of two others; many score alike.
    corpus = spark.range(600).selectExpr("id as seq", "concat('common ', repeat('filler ', int(id % 37)), if(id % 2 = 0, 'even', 'odd')) as content")
    topics = spark.range(40).selectExpr("id as topic_id", "concat('common ', if(id % 2 = 0, 'even', 'odd'), ' own', id) as topic", "100L as max_results")
    found = {(r.topic_id, r.rank): r.seq for r in bm25_search(topics, corpus, block_docs=90, block_queries=7).collect()}
    want = brute_force([(r.topic_id, r.topic, r.max_results) for r in topics.collect()], [(r.seq, r.content) for r in corpus.collect()])
    assert found == {place: seq for place, (seq, _) in want.items()} and len(found) == 4000


def test_a_block_of_pages_gives_only_hits_that_can_be_among_the_best():
    postings = pd.DataFrame({"_doc": range(3000), "_term": "common", "_weight": [n % 1000 / 1000 for n in range(3000)]})
    asked = pd.DataFrame({"_query": [1, 2], "_terms": [["common"]] * 2, "_idfs": [[2.0]] * 2, "_floor": [0.0, 1.99]})
    found = best_hits(postings, asked)
    assert found.groupby("_query").size().to_dict() == {1: MAX_HITS, 2: 15}
    assert found["_score"].min() == 2 * 0.966 and found[found["_query"] == 2]["_score"].min() == 1.99
