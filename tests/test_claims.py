"""Claims and the records that hold them."""

import os

from textsieve.plans import reports


def test_claim_needs_four_fifths_of_its_phrases_in_two_sources(spark, tmp_path):
    # Made-up texts: every record holds the common phrase, few hold enough of a claim. Five words more make five 3-grams more.
    common, claim = "it is well known that", "it is well known that sea ice melts faster each year"
    records = [(i, f"https://h{i}.org/", f"{common} record {i} says so") for i in range(30)]
    records += [
        (100, "https://a.org/1", claim), (101, "https://a.org/2", claim), (102, "https://b.org/", claim.upper()),
        (103, "https://c.org/", "it is well known that sea ice melts faster"), (104, "", claim),
    ]
    spark.createDataFrame(records, "seq long, url string, content string").write.parquet(os.path.join(tmp_path, "raw_records.parquet"))
    claims = [(1, claim), (2, "it is well known that cats sleep"), (3, common), (4, "too short")]
    spark.createDataFrame(claims, "claim_id long, text string").write.parquet(os.path.join(tmp_path, "claims.parquet"))
    got = {r.claim_id: (r.supporting_sources, r.supported) for r in reports.corroborate_claims(spark, str(tmp_path)).collect()}
    assert got == {1: (2, True), 2: (0, False), 3: (33, True), 4: (0, False)}
