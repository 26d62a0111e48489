"""Landed JSONL validation, projections, flattening and CSV round trips."""

import os

import pytest
from pyspark.sql import functions as F
from textsieve.operators import search as S
from textsieve.session import scratch_path
from textsieve.sinks import files
from textsieve.sources.jsonl import classify_lines


def test_line_classification(spark):
    lines = ['{"url": "a", "score": 1}', "", "{bad", "{}", "5", "   ", "{'url': 'x'}", '{"a":1} {"b":2}',
             '{"a":1},{"b":2}', '{"score": NaN}', '{"score": "0.5"}', '{"url": 5}', '\t{"title": "é"}\r',
             '[{"url": "x"}]', "null"]
    df = spark.createDataFrame([("f", i + 1, s) for i, s in enumerate(lines)], "file string, line_no long, line string")
    kinds = [r._kind for r in classify_lines(df).orderBy("line_no").collect()]
    assert kinds == ["record", "blank", "reject", "record", "reject", "blank", "reject", "reject", "reject",
                     "reject", "reject", "reject", "record", "reject", "reject"]


def test_empty_csv_writes_nothing(spark):
    path = scratch_path(spark, "csv-empty")
    df = spark.createDataFrame([], "url string")
    assert not files.write_csv(df, path)
    assert not os.path.exists(path.removeprefix("file:"))


def test_top_k_limits(spark):
    hits = spark.range(1, 126).select(F.lit(1).alias("response_id"), F.col("id").cast("int").alias("rank"))
    assert [S.top_k(hits, k).count() for k in (0, 10, 500)] == [0, 10, 100]
    with pytest.raises(ValueError):
        S.top_k(hits, -1)


def test_domain_rules(spark):
    rules = spark.createDataFrame(
        [(1, "allow", "Example.Org"), (2, "allow", ".edu"), (3, "deny", "www.example.org"), (4, "allow", "edu")],
        "rule_id long, list string, domain string",
    )
    urls = ["https://example.org/a", "https://www.example.org/b", "http://x.mit.edu", "https://other.com",
            "https://sub.www.example.org", None]
    df = spark.createDataFrame(list(enumerate(urls)), "seq long, url string")
    kept = sorted(r.seq for r in S.apply_domain_rules(df, rules).collect())
    assert kept == [0, 2]
