"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is one SELECT over the input tables registered as views under
their own names. The text-cleaning fragment uses the same regular expressions
as the Spark jobs (no back-references or look-around), so both engines clean
text identically. Tests compare the jobs with these statements.
"""

from __future__ import annotations

import html.entities

from textsieve.functions.text import (
    ENTITY, ENTITY_NAMES, MARKUP, SPACE, SYMBOL,
)
from textsieve.functions.urls import CREDIBILITY_TIERS, DEFAULT_CREDIBILITY


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _entity_map() -> str:
    pairs = ", ".join(f"{_q('&' + n + ';')}: {_q(html.entities.html5[n + ';'])}" for n in ENTITY_NAMES)
    return "MAP {" + pairs + "}"


def _decode_one(m: str) -> str:
    named = f"{_entity_map()}[{m}]"
    hex_cp = f"TRY_CAST(('0x' || substr({m}, 4, length({m}) - 4)) AS BIGINT)"
    dec_cp = f"TRY_CAST(substr({m}, 3, length({m}) - 3) AS BIGINT)"
    cp = f"(CASE WHEN {m} LIKE '&#x%' OR {m} LIKE '&#X%' THEN {hex_cp} WHEN {m} LIKE '&#%' THEN {dec_cp} END)"
    valid = f"({cp} BETWEEN 1 AND 1114111 AND NOT ({cp} BETWEEN 55296 AND 57343))"
    return f"coalesce({named}, CASE WHEN {valid} THEN chr(CAST({cp} AS INTEGER)) END, {m})"


def _strip(t: str) -> str:
    return f"regexp_replace({t}, {_q(MARKUP)}, ' ', 'g')"


def _normalize(t: str) -> str:
    return f"trim(regexp_replace(coalesce({t}, ''), {_q(SPACE + '+')}, ' ', 'g'), ' ')"


def cleaned_sql(source: str = "raw_records", content: str = "content", keep: str = "*") -> str:
    """SELECT of ``keep`` plus ``text``: the cleaned content of every row."""
    stripped = f"CASE WHEN coalesce({content}, '') LIKE '%<%' THEN {_strip(f'coalesce({content}, {_q('')})')} ELSE coalesce({content}, '') END"
    decode = (
        "CASE WHEN _s LIKE '%&%' THEN array_to_string(list_transform("
        f"list_zip(regexp_split_to_array(_s, {_q(ENTITY)}), regexp_extract_all(_s, {_q(ENTITY)})), "
        f"lambda p: p[1] || coalesce({_decode_one('p[2]')}, '')), '') ELSE _s END"
    )
    return (
        f"SELECT {keep}, {_normalize('_d')} AS text FROM ("
        f"SELECT *, {decode} AS _d FROM (SELECT *, {stripped} AS _s FROM {source}))"
    )


def _passes(t: str = "text") -> str:
    symbols = f"length(regexp_replace({t}, {_q(SYMBOL.replace('[^', '[', 1))}, '', 'g'))"
    return f"(length({t}) >= 100 AND {symbols} * 1000 <= length({t}) * 300)"


def _slug(t: str) -> str:
    trimmed = f"regexp_replace(coalesce({t}, ''), {_q('^' + SPACE + '+|' + SPACE + '+$')}, '', 'g')"
    replaced = f"regexp_replace(lower({trimmed}), {_q(r'[^\p{L}\p{N}_\-]')}, '_', 'g')"
    stripped = f"regexp_replace({replaced}, '^_+|_+$', '', 'g')"
    return f"(CASE WHEN {stripped} = '' THEN 'topic' ELSE {stripped} END)"


def _host(url: str) -> str:
    pattern = r"^(?:[a-z][a-z0-9+.\-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"
    return f"regexp_extract(lower(trim(coalesce({url}, ''))), {_q(pattern)}, 1)"


def _credibility(url: str) -> str:
    u = f"lower(coalesce({url}, ''))"
    cases = " ".join(
        "WHEN " + " OR ".join(f"contains({u}, {_q(n)})" for n in needles) + f" THEN {score}"
        for needles, score in CREDIBILITY_TIERS
    )
    return f"CAST((CASE {cases} ELSE {DEFAULT_CREDIBILITY} END) AS DOUBLE)"


def _url_source(url: str) -> str:
    return f"coalesce(split_part(coalesce({url}, ''), '/', 3), '')"


_CLEANED = cleaned_sql(keep="seq")
_FILTERED = f"SELECT seq, text FROM ({_CLEANED}) WHERE {_passes()}"
_UNIQUE = f"SELECT min(seq) AS seq, text FROM ({_FILTERED}) GROUP BY text"

HTML_TO_TEXT_SQL = _CLEANED

NORMALIZE_WHITESPACE_SQL = f"SELECT seq, {_normalize('content')} AS text FROM raw_records"

FILTER_MIN_LENGTH_SQL = f"SELECT seq, text FROM ({_CLEANED}) WHERE length(text) >= 100"

FILTER_SYMBOL_RATIO_SQL = (
    f"SELECT seq, text FROM ({_CLEANED}) WHERE "
    f"length(regexp_replace(text, {_q(SYMBOL.replace('[^', '[', 1))}, '', 'g')) * 1000 <= length(text) * 300"
)

EXACT_DEDUP_SQL = f"SELECT min(seq) AS seq, text FROM ({_CLEANED}) GROUP BY text"

CURATION_COUNTS_SQL = f"""
WITH c AS ({_CLEANED}),
f AS (SELECT * FROM c WHERE {_passes()}),
u AS (SELECT text FROM f GROUP BY text),
n AS (SELECT (SELECT count(*) FROM c) AS total, (SELECT count(*) FROM f) AS after_filter,
             (SELECT count(*) FROM u) AS after_exact)
SELECT total, after_filter, after_exact, after_exact * 8 // 10 AS train, after_exact // 10 AS val,
       after_exact - after_exact * 8 // 10 - after_exact // 10 AS test FROM n
"""

SPLIT_ASSIGN_SQL = """
WITH r AS (SELECT seq, row_number() OVER (ORDER BY seq) - 1 AS rk, count(*) OVER () AS n FROM raw_records)
SELECT seq, CASE WHEN rk < n * 8 // 10 THEN 'train' WHEN rk < n * 8 // 10 + n // 10 THEN 'val'
                 ELSE 'test' END AS split FROM r
"""

ROW_INDEX_SQL = f"""
WITH s AS ({SPLIT_ASSIGN_SQL})
SELECT seq, split, row_number() OVER (PARTITION BY split ORDER BY seq) - 1 AS row_index FROM s
"""

NEAR_DUP_PAIRS_JACCARD_SQL = f"""
WITH u AS ({_UNIQUE}),
w AS (SELECT seq, string_split(text, ' ') AS w FROM u WHERE text <> ''),
s AS (SELECT seq, list_distinct(list_transform(range(1, len(w) - 1),
        lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS sh FROM w WHERE len(w) >= 3),
g AS (SELECT seq, unnest(sh) AS g, len(sh) AS n FROM s),
p AS (SELECT a.seq AS earlier_seq, b.seq AS later_seq, count(*) AS inter, any_value(a.n) AS na, any_value(b.n) AS nb
      FROM g a JOIN g b ON a.g = b.g AND a.seq < b.seq GROUP BY a.seq, b.seq)
SELECT earlier_seq, later_seq, inter / (na + nb - inter) AS jaccard FROM p WHERE inter / (na + nb - inter) >= 0.5
"""

CREDIBILITY_SCORE_SQL = f"SELECT seq, {_credibility('url')} AS credibility FROM raw_records"

BLEND_SCORE_SQL = (
    f"SELECT seq, coalesce((score + {_credibility('url')}) / 2.0, {_credibility('url')}) AS blended FROM raw_records"
)

URL_SOURCE_SQL = f"SELECT seq, {_url_source('url')} AS source FROM raw_records"

PROJECT_BASIC_SQL = (
    "SELECT seq, coalesce(url, '') AS url, coalesce(title, '') AS title, coalesce(content, '') AS content "
    "FROM raw_records"
)

PROJECT_DETAILED_SQL = (
    "SELECT seq, coalesce(url, '') AS url, coalesce(title, '') AS title, coalesce(content, '') AS content, "
    f"score, {_url_source('url')} AS source FROM raw_records"
)

TOPIC_SLUG_SQL = f"SELECT topic_id, topic, {_slug('topic')} AS topic_slug FROM topics"

DOMAIN_FILTER_SQL = f"""
WITH rules AS (SELECT DISTINCT lower(trim(list)) AS list, regexp_replace(lower(trim(domain)), '^\\.+', '') AS domain
               FROM domain_rules),
r AS (SELECT seq, {_host('url')} AS host FROM raw_records),
m AS (SELECT r.seq, bool_or(rules.list = 'deny') AS deny, bool_or(rules.list = 'allow') AS allow
      FROM r JOIN rules ON r.host <> '' AND (r.host = rules.domain OR r.host LIKE '%.' || rules.domain)
      GROUP BY r.seq)
SELECT r.seq, r.host FROM r LEFT JOIN m ON r.seq = m.seq
WHERE NOT coalesce(m.deny, false)
  AND (NOT EXISTS (SELECT 1 FROM rules WHERE list = 'allow') OR coalesce(m.allow, false))
"""

LEDGER_DEDUP_SQL = (
    "SELECT DISTINCT entry_id, ts, service, model, request_key, input_tokens, output_tokens FROM api_ledger"
)

_PRICED = f"""
SELECT l.*, CASE WHEN l.service = 'search' THEN 0.0 ELSE
       coalesce(l.input_tokens, 0) / 1000.0 * coalesce(p.in_usd_per_1k, fb.in_usd_per_1k)
     + coalesce(l.output_tokens, 0) / 1000.0 * coalesce(p.out_usd_per_1k, fb.out_usd_per_1k) END AS cost_usd
FROM ({LEDGER_DEDUP_SQL}) l LEFT JOIN price_list p ON l.model = p.model
CROSS JOIN (SELECT in_usd_per_1k, out_usd_per_1k FROM price_list WHERE role = 'fallback' LIMIT 1) fb
"""

COST_ESTIMATE_SQL = f"SELECT entry_id, cost_usd FROM ({_PRICED})"

REQUEST_CAP_SQL = f"SELECT entry_id, cost_usd, cost_usd > 0.5 + 1e-12 AS over_cap FROM ({_PRICED})"

COST_TOTALS_SQL = f"""
SELECT service, sum(cost_usd) AS total_usd, count(*) AS calls FROM ({_PRICED})
WHERE service IN ('analysis', 'search') GROUP BY ROLLUP (service)
"""

DAILY_SPEND_SQL = f"""
SELECT CAST(ts AS DATE) AS day, model, count(*) AS calls, sum(coalesce(input_tokens, 0)) AS input_tokens,
       sum(coalesce(output_tokens, 0)) AS output_tokens, sum(cost_usd) AS total_usd
FROM ({_PRICED}) WHERE service IN ('analysis', 'search') GROUP BY ALL
"""

LATE_LEDGER_ENTRIES_SQL = f"""
WITH l AS ({LEDGER_DEDUP_SQL}),
m AS (SELECT entry_id, ts, max(ts) OVER (ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM l)
SELECT entry_id, ts, (epoch_us(prev) - epoch_us(ts)) / 1e6 AS lag_seconds FROM m
WHERE epoch_us(prev) - epoch_us(ts) > 3600000000
"""

CACHE_MERGE_SQL = """
SELECT namespace, key, version, value, written_at FROM (
  SELECT *, row_number() OVER (PARTITION BY namespace, key ORDER BY version DESC, written_at DESC) AS rn
  FROM cache_entries) WHERE rn = 1
"""

_IS_OBJECT = "coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END, false)"

CACHE_LOOKUP_SQL = f"""
WITH s AS ({CACHE_MERGE_SQL}), a AS (SELECT key, value FROM s WHERE namespace = 'analysis'),
q AS (SELECT DISTINCT request_key FROM analysis_replies)
SELECT q.request_key, {_IS_OBJECT} AS hit, CASE WHEN {_IS_OBJECT} THEN value END AS value
FROM q LEFT JOIN a ON q.request_key = a.key
"""

CACHE_HIT_RATE_SQL = f"""
WITH s AS ({CACHE_MERGE_SQL}), a AS (SELECT key, value FROM s WHERE namespace = 'analysis'),
q AS (SELECT request_key, CAST(answered_at AS DATE) AS day FROM analysis_replies WHERE attempt = 1),
h AS (SELECT q.day, {_IS_OBJECT} AS hit FROM q LEFT JOIN a ON q.request_key = a.key)
SELECT day, count(*) AS requests, count(*) FILTER (WHERE hit) AS hits,
       count(*) FILTER (WHERE hit) / count(*) AS hit_rate FROM h GROUP BY day
"""

CROSS_TOPIC_DUPLICATES_SQL = f"""
WITH c AS ({cleaned_sql(keep='seq, topic')})
SELECT min(seq) AS first_seq, count(*) AS copies, list_sort(list_distinct(list({_slug('topic')}))) AS topic_slugs
FROM c WHERE text <> '' GROUP BY text HAVING count(DISTINCT {_slug('topic')}) >= 2
"""

TOPIC_TOP_K_SQL = """
WITH r AS (SELECT response_id, CAST(json_extract(body, '$.results') AS JSON[]) AS hits FROM search_responses
           WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(json_extract(body, '$.results')) = 'ARRAY'),
h AS (SELECT response_id, unnest(range(1, len(hits) + 1)) AS rank, unnest(hits) AS hit FROM r)
SELECT response_id, CAST(rank AS INTEGER) AS rank, coalesce(json_extract_string(hit, '$.url'), '') AS url
FROM h WHERE rank <= 10
"""

RESULT_COUNTS_SQL = f"""
WITH r AS (SELECT {_slug('topic')} AS slug, json_array_length(json_extract(body, '$.results')) AS n
           FROM search_responses
           WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
             AND json_type(json_extract(body, '$.results')) = 'ARRAY'),
s AS (SELECT slug, sum(n) AS total FROM r GROUP BY slug)
SELECT t.topic_id, CAST(coalesce(s.total, 0) AS BIGINT) AS total_results
FROM topics t LEFT JOIN s ON {_slug('t.topic')} = s.slug
"""

REPLY_USAGE_BY_MODEL_SQL = """
SELECT model, status, count(*) AS replies,
  sum(CASE WHEN status = 200 THEN coalesce(TRY_CAST(json_extract(body, '$.usage.prompt_tokens') AS BIGINT), 0) ELSE 0 END)
    AS input_tokens,
  sum(CASE WHEN status = 200 THEN coalesce(TRY_CAST(json_extract(body, '$.usage.completion_tokens') AS BIGINT), 0)
      ELSE 0 END) AS output_tokens
FROM analysis_replies GROUP BY model, status
"""

CORROBORATE_CLAIMS_SQL = f"""
WITH cl AS (SELECT claim_id, string_split(lower({_normalize('text')}), ' ') AS w FROM claims),
cs AS (SELECT claim_id, CASE WHEN len(w) >= 3 AND w[1] <> '' THEN list_distinct(list_transform(range(1, len(w) - 1),
         lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) ELSE [] END AS sh FROM cl),
cg AS (SELECT claim_id, len(sh) AS n, unnest(sh) AS g FROM cs),
rr AS (SELECT seq, {_host('url')} AS host, string_split(lower({_normalize('content')}), ' ') AS w FROM raw_records),
rs AS (SELECT seq, host, CASE WHEN len(w) >= 3 AND w[1] <> '' THEN list_distinct(list_transform(range(1, len(w) - 1),
         lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) ELSE [] END AS sh FROM rr WHERE host <> ''),
rg AS (SELECT DISTINCT seq, host, unnest(sh) AS g FROM rs),
o AS (SELECT cg.claim_id, any_value(cg.n) AS n, rg.seq, rg.host, count(*) AS common
      FROM cg JOIN rg ON cg.g = rg.g GROUP BY cg.claim_id, rg.seq, rg.host),
s AS (SELECT claim_id, count(DISTINCT host) AS k FROM o WHERE common * 10 >= n * 8 GROUP BY claim_id)
SELECT c.claim_id, CAST(coalesce(s.k, 0) AS BIGINT) AS supporting_sources, coalesce(s.k, 0) >= 2 AS supported
FROM claims c LEFT JOIN s ON c.claim_id = s.claim_id
"""
