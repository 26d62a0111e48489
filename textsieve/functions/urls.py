"""Column expressions over URLs, topics and request fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from textsieve.functions.text import SPACE

# Credibility tiers: the first tier whose substring occurs anywhere in the
# lower-cased URL gives the score; no match gives DEFAULT_CREDIBILITY.
CREDIBILITY_TIERS: tuple[tuple[tuple[str, ...], float], ...] = (
    ((".gov", ".edu"), 0.9),
    ((".org", "medium.com", "nature.com", "arxiv.org", "acm.org"), 0.75),
    (("twitter.com", "x.com", "reddit.com", "youtube.com"), 0.4),
)
DEFAULT_CREDIBILITY = 0.6

# scheme://, then optional credentials, then the host up to a port, path, query or fragment.
_HOST = r"^(?:[a-z][a-z0-9+.\-]*://)?(?:[^/?#@]*@)?([^/?#:]*)"


def url_source(url: Column) -> Column:
    """Third '/'-separated piece of the URL, unchanged; '' without one."""
    return F.split_part(F.coalesce(url, F.lit("")), F.lit("/"), F.lit(3))


def url_host(url: Column) -> Column:
    """Host of a URL, lower-cased, without scheme, credentials or port ('' when none)."""
    u = F.lower(F.trim(F.coalesce(url, F.lit(""))))
    return F.regexp_extract(u, _HOST, 1)


def credibility(url: Column, tiers: Sequence[tuple[Sequence[str], float]] = CREDIBILITY_TIERS,
                default: float = DEFAULT_CREDIBILITY) -> Column:
    """Tiered credibility by substring of the whole lower-cased URL, first tier wins."""
    u = F.lower(F.coalesce(url, F.lit("")))
    out = F.lit(default)
    for needles, score in reversed(list(tiers)):
        hit = F.lit(False)
        for needle in needles:
            hit = hit | u.contains(needle)
        out = F.when(hit, F.lit(score)).otherwise(out)
    return out


def blend_score(score: Column, cred: Column) -> Column:
    """Mean of relevance and credibility; credibility alone when relevance is null."""
    return F.coalesce((score + cred) / F.lit(2.0), cred)


def topic_slug(topic: Column) -> Column:
    """File-safe slug: trimmed, lower-cased, every character other than a letter,
    digit, '-' or '_' replaced by '_', outer '_' stripped, 'topic' when empty."""
    t = F.regexp_replace(F.coalesce(topic, F.lit("")), rf"^{SPACE}+|{SPACE}+$", "")
    t = F.regexp_replace(F.lower(t), r"[^\p{L}\p{N}_\-]", "_")
    t = F.regexp_replace(t, r"^_+|_+$", "")
    return F.when(t == "", F.lit("topic")).otherwise(t)


def domain_matches(host: Column, domain: Column) -> Column:
    """True when the host equals the domain or is one of its subdomains."""
    return (host == domain) | host.endswith(F.concat(F.lit("."), domain))


def normalize_domain(domain: Column) -> Column:
    """Rule domain lower-cased with leading dots and outer spaces removed."""
    return F.regexp_replace(F.lower(F.trim(domain)), r"^\.+", "")


def request_key(*params: Column) -> Column:
    """Lower-case hex SHA-256 of a canonical JSON text of the request parameters.

    Pass named columns (``col.alias(name)``); the field order is the order given,
    so equal parameters always give the same key.
    """
    return F.sha2(F.to_json(F.struct(*params)), 256)
