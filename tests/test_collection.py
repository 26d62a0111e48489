"""Collection runs over stored replies: which reply counts, what is landed, and what a second run replaces."""

import datetime as dt
import json
import os

import pytest

from textsieve.plans import collection


def _body(*urls):
    return json.dumps({"results": [{"url": u, "title": f"Über {u}", "content": "text", "score": 0.5} for u in urls]})


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    # Made-up replies for the test: a topic asked twice on one day, once more on the next, and a failed reply.
    folder = str(tmp_path_factory.mktemp("collection"))
    day = dt.datetime(2026, 3, 1, 9)
    spark.createDataFrame(
        [
            (1, "Sea Ice", day, 200, _body("https://old.org/1")),
            (2, " sea ice", day + dt.timedelta(hours=2), 200, _body("https://a.org/1", "https://bad.net/2", "https://a.org/3")),
            (3, "sea ice", day + dt.timedelta(hours=2), 429, None),
            (4, "sea ice", day + dt.timedelta(days=1), 200, _body("https://b.gov/1")),
        ],
        "response_id long, topic string, requested_at timestamp_ntz, status int, body string",
    ).write.parquet(os.path.join(folder, "search_responses.parquet"))
    spark.createDataFrame([(1, "deny", ".Bad.net")], "rule_id long, list string, domain string").write.parquet(
        os.path.join(folder, "domain_rules.parquet")
    )
    return folder


def test_latest_reply_of_each_topic_and_day_is_collected(spark, root):
    rows = collection.collect_topics(spark, root).orderBy("scrape_date", "rank").collect()
    assert [(r.topic_slug, str(r.scrape_date), r["rank"], r.url) for r in rows] == [
        ("sea_ice", "2026-03-01", 1, "https://a.org/1"),
        ("sea_ice", "2026-03-01", 3, "https://a.org/3"),
        ("sea_ice", "2026-03-02", 1, "https://b.gov/1"),
    ]
    assert [round(r.score, 6) for r in rows] == [0.625, 0.625, 0.7]


def test_landed_records_are_read_back_unchanged(spark, root):
    columns = ["topic_slug", "scrape_date", "url", "title", "content", "score", "scraped_at"]
    landed = collection.raw_landing(spark, root).select(columns).collect()
    assert len(landed) == 3 and landed[0].title.startswith("Über ")
    assert sorted(landed) == sorted(collection.collect_topics(spark, root).select(columns).collect())


def test_second_run_replaces_only_what_it_writes(spark, root):
    columns = ["topic_slug", "scrape_date", "rank", "url", "score"]
    twice = collection.rerun_landing_replace(spark, root).select(columns).collect()
    assert sorted(twice) == sorted(collection.collect_topics(spark, root).select(columns).collect())
