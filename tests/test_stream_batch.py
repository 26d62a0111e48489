"""Streaming jobs against their batch counterparts, and sketches against exact answers."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from textsieve.functions.text import html_to_text
from textsieve.functions.urls import topic_slug, url_host
from textsieve.plans import accounting, exports, reports
from textsieve.sources.tables import table
from textsieve.streaming import jobs as streaming


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def _made_up_ledger():
    # Made-up calls over eight busy days: stamps up to ten days late, copies far from their first row.
    import datetime as dt
    import random

    rng = random.Random(5)
    rows = []
    for entry in range(1, 801):
        at = dt.datetime(2026, 3, 1) + dt.timedelta(minutes=14 * entry)
        if entry % 23 == 0:
            at -= dt.timedelta(days=rng.choice([1, 2, 10]))
        service = rng.choice(["analysis"] * 8 + ["search", "translate"])
        rows.append((entry, at, service, "m", rng.choice([1, 900, 9_000, 20_000, 49_999, 50_001]), 0))
    return rows


def _admit_one_by_one(rows):
    import datetime as dt

    spent, latest, out = defaultdict(int), None, {}
    for entry, at, service, _, tokens, _ in sorted(set(rows)):
        if service not in ("analysis", "search"):
            continue
        cost = 0 if service == "search" else tokens * 10_000
        end = dt.datetime.combine(at.date(), dt.time()) + dt.timedelta(days=1)
        if latest is not None and latest - dt.timedelta(days=1) >= end:
            out[entry] = ("late", None)
        elif cost > 500_000_000:
            out[entry] = ("over_cap", spent[at.date()])
        elif spent[at.date()] + cost <= 10_000_000_000:
            spent[at.date()] += cost
            out[entry] = ("admitted", spent[at.date()])
        else:
            out[entry] = ("over_budget", spent[at.date()])
        latest = at if latest is None else max(at, latest)
    return {e: (s, spent[rows[e - 1][1].date()] if n is None else n) for e, (s, n) in out.items()}


def _write_arrivals(spark, rows, folder, first, files):
    schema = "entry_id long, ts timestamp_ntz, service string, model string, input_tokens long, output_tokens long"
    size = -(-len(rows) // files)
    for i in range(files):
        part = rows[i * size:(i + 1) * size] + (rows[i * size - 3:i * size] if i else [])
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(os.path.join(folder, f"arrival={first + i:05d}"))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def test_stream_cache_merge_equals_batch_merge(spark, root):
    cols = ["namespace", "key", "version", "value"]
    assert _rows(streaming.stream_cache_merge(spark, root), cols) == _rows(accounting.cache_merge(spark, root), cols)


def test_stream_ingest_equals_batch_scan(spark, root):
    streamed = streaming.stream_landed_ingest(spark, root)
    scanned = exports.jsonl_scan(spark, root)
    cols = [c for c in scanned.columns if c in streamed.columns and c not in ("metadata",)]
    assert "url" in cols
    assert _rows(streamed, cols) == _rows(scanned, cols)


def test_length_quantiles_are_valid_quantiles(spark, root):
    records = table(spark, root, "raw_records").select(
        topic_slug(F.col("topic")).alias("slug"), F.length(html_to_text(F.col("content"))).alias("n")
    )
    lengths = defaultdict(list)
    for r in records.collect():
        lengths[r.slug].append(r.n)
    got = {r.topic_slug: r for r in reports.length_quantiles(spark, root).collect()}
    assert set(got) == set(lengths)
    for slug, values in lengths.items():
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.99, "q99")):
            v = got[slug][col]
            below = sum(1 for x in values if x < v)
            upto = sum(1 for x in values if x <= v)
            assert below <= math.ceil(p * len(values)) <= upto, (slug, col)


def test_approx_distinct_hosts_near_exact(spark, root):
    records = table(spark, root, "raw_records").select(
        topic_slug(F.col("topic")).alias("slug"), url_host(F.col("url")).alias("h")
    )
    hosts = defaultdict(set)
    for r in records.collect():
        hosts[r.slug]
        if r.h:
            hosts[r.slug].add(r.h)
    got = {r.topic_slug: r.hosts for r in reports.approx_distinct_hosts(spark, root).collect()}
    assert set(got) == set(hosts)
    for slug, s in hosts.items():
        assert abs(got[slug] - len(s)) <= max(1, 0.05 * len(s)), slug


RETRY = {429, 500, 503}


def _fallback_brute_force(replies):
    by_key = defaultdict(list)
    for r in replies:
        by_key[r.request_key].append(r)
    out = {}
    for key, rows in by_key.items():
        firsts = sorted((r for r in rows if r.attempt == 1), key=lambda r: (r.answered_at, r.reply_id))
        seconds = sorted((r for r in rows if r.attempt == 2), key=lambda r: (r.answered_at, r.reply_id))
        for i, f in enumerate(firsts):
            nxt = firsts[i + 1].answered_at if i + 1 < len(firsts) else None
            if f.status == 200:
                out[(key, f.answered_at)] = ("ok", f.model, 1)
            elif f.status in RETRY:
                follow = [s for s in seconds if s.answered_at >= f.answered_at and (nxt is None or s.answered_at < nxt)]
                if follow:
                    s = follow[0]
                    out[(key, f.answered_at)] = ("ok", s.model, 2) if s.status == 200 else ("failed", None, 2)
                else:
                    out[(key, f.answered_at)] = ("failed", None, 1)
            else:
                out[(key, f.answered_at)] = ("failed", None, 1)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_fallback_and_rate(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = _fallback_brute_force(table(spark, root, "analysis_replies").collect())
    got = {(r.request_key, r.first_at): (r.status, r.answered_by, r.attempts)
           for r in accounting.model_fallback(spark, root).collect()}
    assert got == want
    per_day = defaultdict(lambda: [0, 0, 0])
    for (_, first_at), (status, _, attempts) in want.items():
        day = per_day[first_at.date()]
        day[0] += 1
        day[1] += attempts == 2 and status == "ok"
        day[2] += status == "failed"
    rate = {r.day: [r.requests, r.fallback_answers, r.failed] for r in accounting.fallback_rate(spark, root).collect()}
    assert rate == {d: list(v) for d, v in per_day.items()}


def test_large_arrivals_are_read_by_many_tasks_and_still_in_order(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id as entry_id", "id % 7 as n")
    files = streaming.lay_out_as_arrivals(rows, ["entry_id"], str(tmp_path), arrivals=4, file_rows=200)
    sets = [spark.read.parquet(str(tmp_path / f"arrival={i:05d}")) for i in range(4)]
    assert files == 5 and [len(s.inputFiles()) for s in sets] == [5] * 4
    found = [sorted(r.entry_id for r in s.collect()) for s in sets]
    assert sum(found, []) == list(range(4000))
    few = rows.selectExpr("0 as entry_id", "n")
    assert streaming.lay_out_as_arrivals(few, ["entry_id"], str(tmp_path / "few"), arrivals=4, file_rows=200) == 1
