"""Landed-line validation and search-reply jobs against direct Python readings of the tables."""

import json
import os

import pytest

from textsieve.plans import collection, exports
from textsieve.sources.tables import table


def _strict_object(text):
    """The parsed object if ``text`` is exactly one strict JSON object, else None."""
    def no_constants(name):
        raise ValueError(name)

    def unique_keys(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)

    try:
        value = json.loads(text, parse_constant=no_constants, object_pairs_hook=unique_keys)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def classify(line):
    if line is None or line.strip() == "":
        return "blank", None
    trimmed = line.strip(" \t\r")
    if not (trimmed.startswith("{") and trimmed.endswith("}")):
        return "reject", None
    obj = _strict_object(trimmed)
    if obj is None:
        return "reject", None
    if any(not (obj.get(k) is None or isinstance(obj.get(k), str)) for k in ("url", "title", "content", "scraped_at")):
        return "reject", None
    if not (obj.get("score") is None or _is_number(obj.get("score"))):
        return "reject", None
    return "record", obj


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_jsonl_scan_and_rejects(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want_records, want_rejects = set(), set()
    for r in table(spark, root, "landed_lines").collect():
        kind, obj = classify(r.line)
        if kind == "record":
            score = obj.get("score")
            want_records.add((r.file, r.line_no, obj.get("url"), obj.get("title"), obj.get("content"),
                              None if score is None else float(score), obj.get("scraped_at")))
        elif kind == "reject":
            want_rejects.add((r.file, r.line_no, r.line))
    records = exports.jsonl_scan(spark, root).collect()
    rejects = exports.jsonl_rejects(spark, root).collect()
    assert len(records) == len({(r.file, r.line_no) for r in records})
    assert {(r.file, r.line_no, r.url, r.title, r.content, r.score, r.scraped_at) for r in records} == want_records
    assert {(r.file, r.line_no, r.line) for r in rejects} == want_rejects
    assert want_rejects and want_records


def _usable_hits(body):
    try:
        value = json.loads(body)
    except (TypeError, ValueError):
        return None
    if not isinstance(value, dict) or not isinstance(value.get("results"), list):
        return None
    return value["results"]


def _field(hit, name):
    return hit.get(name) if isinstance(hit, dict) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_ingest_and_title_digest(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want_hits, want_digest = set(), {}
    for r in table(spark, root, "search_responses").collect():
        hits = _usable_hits(r.body) if r.status == 200 else None
        if hits is None:
            continue
        labels = []
        for i, h in enumerate(hits):
            url = _field(h, "url")
            score = _field(h, "score")
            want_hits.add((r.response_id, r.topic, i + 1, "" if url is None else url, _field(h, "title"),
                           _field(h, "content"), _field(h, "published_date"),
                           None if score is None else float(score)))
            title = _field(h, "title")
            labels.append(title if title else ("" if url is None else url))
        want_digest[r.response_id] = "\n\n".join(labels)
    got = {(r.response_id, r.query, r.rank, r.url, r.title, r.content, r.published_at, r.source_score)
           for r in collection.search_ingest(spark, root).collect()}
    assert got == want_hits
    digest = {r.response_id: r.digest for r in collection.title_digest(spark, root).collect()}
    assert digest == want_digest


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_failed_replies(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    want = set()
    for r in table(spark, root, "search_responses").collect():
        if r.status != 200:
            want.add((r.response_id, "status"))
        elif _usable_hits(r.body) is None:
            want.add((r.response_id, "unreadable body"))
    got = {(r.response_id, r.reason) for r in collection.failed_replies(spark, root).collect()}
    assert got == want
