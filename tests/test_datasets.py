"""Datasets built on curation, against plain Python and against separate runs, on the small tables."""

import difflib
import json
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from textsieve.plans import accounting, curation, exports
from textsieve.sources import jsonl
from textsieve.sources.tables import table


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def curated(spark, root):
    return curation.curate(table(spark, root, "raw_records"))


def similar(later, earlier):
    return difflib.SequenceMatcher(None, later, earlier).ratio() >= 0.9


def split_of(rows):
    n = len(rows)
    return {seq: "train" if i < n * 8 // 10 else "val" if i < n * 8 // 10 + n // 10 else "test" for i, seq in enumerate(sorted(rows))}


def test_outcomes_equal_a_walk_in_order(curated):
    first, kept, expected = {}, [], {}
    for r in sorted(curated.cleaned.select("seq", "text", "passed").collect()):
        if len(r.text) < 100:
            expected[r.seq] = ("too_short", None)
        elif not r.passed:
            expected[r.seq] = ("symbols", None)
        elif r.text in first:
            expected[r.seq] = ("exact_copy", first[r.text])
        else:
            first[r.text] = r.seq
            match = next((s for s, t in kept if similar(r.text, t)), None)
            expected[r.seq] = ("kept", None) if match is None else ("near_copy", match)
            if match is None:
                kept.append((r.seq, r.text))
    assert {r.seq: (r.outcome, r.copy_of) for r in curation.outcomes(curated).collect()} == expected
    counts, card = Counter(x for x, _ in expected.values()), curated.card.first()
    assert card.num_after_dedup == counts["kept"] and card.num_total == len(expected)


def test_line_numbers_do_not_depend_on_how_files_are_cut(spark, tmp_path):
    # Lines made up for the test.
    lines = {"a/x +é.jsonl": [json.dumps({"url": f"u{i}", "pad": "p" * (i % 97)}) if i % 5 else "" for i in range(900)], "b.jsonl": ["{}", "\r", "bad\r"]}
    for name, told in lines.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(told) + "\n", encoding="utf-8", newline="")
    expected = {(name, i, x) for name, told in lines.items() for i, x in enumerate(told, 1)}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("700b", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert {tuple(r) for r in jsonl.read_jsonl_files(spark, str(tmp_path)).collect()} == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_full_export_holds_every_field(spark, data_dir):
    root, expected = os.path.join(data_dir, "sf0.01"), {}
    for r in jsonl.scan_records(table(spark, root, "landed_lines"), keys=("file", "line_no", "line")).collect():
        told, other = json.loads(r.line), []
        for name, value in (told.get("extra") or {}).items():
            other.append((f"extra_{name}", json.dumps(value, separators=(",", ":")) if isinstance(value, list) else str(value)))
        url = told.get("url") or ""
        expected[r.file, r.line_no] = (url, told.get("title") or "", told.get("content") or "", told.get("score"), told.get("scraped_at") or "", (url.split("/") + ["", "", ""])[2], sorted(other))
    got = {(r.file, r.line_no): (*tuple(r)[2:8], [tuple(x) for x in r.other]) for r in exports.export_jsonl_full(spark, root).collect()}
    assert any(x[6] for x in expected.values()) and got == expected


def test_preadmission_equals_a_walk_in_order(spark, root):
    prices = {r.model: r for r in table(spark, root, "price_list").collect()}
    fallback = next(r for r in prices.values() if r.role == "fallback")
    got = {r.request_key: r for r in accounting.budget_preadmission(spark, root).collect()}
    reserved = defaultdict(Decimal)
    for r in sorted(table(spark, root, "analysis_queue").collect(), key=lambda r: (r.submitted_at, r.request_key)):
        price, day, own = prices.get(r.model, fallback), r.submitted_at.date(), got[r.request_key]
        cost = (r.prompt_tokens * Decimal(str(price.in_usd_per_1k)) + r.max_tokens * Decimal(str(price.out_usd_per_1k))) / 1000
        status = "cached" if own.status == "cached" else "over_cap" if cost > Decimal("0.5") else "admitted" if reserved[day] + cost <= 10 else "over_budget"
        reserved[day] += cost if status == "admitted" else 0
        assert (own.day, own.status) == (day, status) and abs(own.reserved_usd - float(reserved[day])) < 1e-9 and abs(own.estimated_usd - float(cost)) < 1e-12
