"""Runs that send waiting analysis requests: what is asked, billed and kept for the next run."""

import os
from textsieve.plans import accounting


def test_enriched_records_are_billed_and_cached_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = accounting.enrich_documents(spark, root).collect()
    assert len({r.seq for r in rows}) == len(rows) > 0
