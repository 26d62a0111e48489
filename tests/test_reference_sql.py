"""Jobs against their reference SQL in DuckDB, over the sf0.01 and odd tables."""

import os

import pytest

from oracle import diff, duckdb_rows
from textsieve.plans import accounting, collection, curation, exports, reports
from textsieve.plans import reference_sql as R

CASES = {
    "html_to_text": (curation.html_to_text_job, R.HTML_TO_TEXT_SQL),
    "normalize_whitespace": (curation.normalize_whitespace_job, R.NORMALIZE_WHITESPACE_SQL),
    "filter_min_length": (curation.filter_min_length_job, R.FILTER_MIN_LENGTH_SQL),
    "filter_symbol_ratio": (curation.filter_symbol_ratio_job, R.FILTER_SYMBOL_RATIO_SQL),
    "exact_dedup": (curation.exact_dedup_job, R.EXACT_DEDUP_SQL),
    "curation_counts": (curation.curation_counts, R.CURATION_COUNTS_SQL),
    "split_assign": (curation.split_assign_job, R.SPLIT_ASSIGN_SQL),
    "row_index": (curation.row_index_job, R.ROW_INDEX_SQL),
    "near_dup_pairs_jaccard": (curation.near_dup_pairs_jaccard, R.NEAR_DUP_PAIRS_JACCARD_SQL),
    "credibility_score": (collection.credibility_score, R.CREDIBILITY_SCORE_SQL),
    "blend_score": (collection.blend_score_job, R.BLEND_SCORE_SQL),
    "url_source": (exports.url_source_job, R.URL_SOURCE_SQL),
    "project_basic": (exports.project_basic, R.PROJECT_BASIC_SQL),
    "project_detailed": (exports.project_detailed, R.PROJECT_DETAILED_SQL),
    "topic_slug": (collection.topic_slug_job, R.TOPIC_SLUG_SQL),
    "domain_filter": (collection.domain_filter, R.DOMAIN_FILTER_SQL),
    "ledger_dedup": (accounting.ledger_dedup, R.LEDGER_DEDUP_SQL),
    "cost_estimate": (accounting.cost_estimate, R.COST_ESTIMATE_SQL),
    "request_cap": (accounting.request_cap, R.REQUEST_CAP_SQL),
    "cost_totals": (accounting.cost_totals, R.COST_TOTALS_SQL),
    "daily_spend": (accounting.daily_spend, R.DAILY_SPEND_SQL),
    "late_ledger_entries": (accounting.late_ledger_entries, R.LATE_LEDGER_ENTRIES_SQL),
    "cache_merge": (accounting.cache_merge, R.CACHE_MERGE_SQL),
    "cache_lookup": (accounting.cache_lookup, R.CACHE_LOOKUP_SQL),
    "cache_hit_rate": (accounting.cache_hit_rate, R.CACHE_HIT_RATE_SQL),
    "cross_topic_duplicates": (reports.cross_topic_duplicates, R.CROSS_TOPIC_DUPLICATES_SQL),
    "topic_top_k": (collection.topic_top_k, R.TOPIC_TOP_K_SQL),
    "result_counts": (collection.result_counts, R.RESULT_COUNTS_SQL),
    "reply_usage_by_model": (accounting.reply_usage_by_model, R.REPLY_USAGE_BY_MODEL_SQL),
    "corroborate_claims": (reports.corroborate_claims, R.CORROBORATE_CLAIMS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_equals_reference_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    root = os.path.join(data_dir, folder)
    cols, expected = duckdb_rows(sql, root)
    got = job(spark, root).select(*cols).collect()
    assert diff(got, expected) == ""
