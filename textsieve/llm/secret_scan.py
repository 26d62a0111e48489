"""Find credentials in documents with regular expressions behind a trigram index.

From each rule's expression follow strings of which a match must hold one, and so trigrams that a
matching text must hold. An inverted index over those trigrams lists the documents that hold each;
intersecting the lists leaves the candidates, and only they are searched. A rule from which no
trigram follows searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.session import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret; a match counts if its group has at least `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
_MOST_STRINGS = 64


def _strings(part) -> set[str] | None:
    """All strings that a piece of a parsed expression can match, or None if there are too many."""
    out = {""}
    for op, value in part:
        name = str(op)
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            own = _strings(value[-1])
        elif name == "BRANCH":
            options = [_strings(x) for x in value[1]]
            own = None if None in options else set().union(*options)
        elif name == "MAX_REPEAT" and value[1] == 1:
            own = _strings(value[2])
            own = own | {""} if own is not None and value[0] == 0 else own
        else:
            own = None
        if own is None or len(out) * len(own) > _MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, own)}
    return out


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, of which every text that matches holds at least one whole; empty if none follows."""
    parts = list(re._parser.parse(pattern))
    best: list[frozenset[str]] = []
    for i in range(len(parts)):
        for j in range(i + 1, len(parts) + 1):
            strings = _strings(parts[i:j])
            if strings is None:
                break
            if min(map(len, strings)) >= 3:
                option = [frozenset(s[k : k + 3] for k in range(len(s) - 2)) for s in sorted(strings)]
                best = max(best, option, key=lambda x: min(map(len, x), default=0))
    return best


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, key) of the given trigrams over docs (key, text), in lower case."""
    lowered = docs.select("key", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("key", F.explode(held).alias("trigram"))


def _candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """For each document that may match, the kinds of rules to try."""
    spark = docs.sparkSession
    clauses = [(r.kind, n, t, len(c)) for r in rules for n, c in enumerate(trigram_query(r.pattern)) for t in sorted(c)]
    wanted = spark.createDataFrame(clauses, "kind string, clause int, trigram string, needed int")
    index = trigram_index(docs, sorted({c[2] for c in clauses}))
    return (
        index.distinct().join(F.broadcast(wanted), "trigram")
        .groupBy("key", "kind", "clause")
        .agg(F.count("*").alias("n"), F.first("needed").alias("needed"))
        .where("n = needed")
        .groupBy("key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(rule: Rule, order: int) -> Column:
    """Where the rule matches, in code points. The text between matches gives their places."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
    )
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int,long_enough:boolean>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def add(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.coalesce(F.length(piece["whole"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(order).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end"), (F.length(piece["part"]) >= rule.least).alias("long_enough"))
        return F.struct(end.alias("at"), F.when(piece["whole"].isNull(), state["found"]).otherwise(F.concat(state["found"], F.array(span))).alias("found"))

    return F.filter(F.aggregate(pieces, start, add)["found"], lambda x: x["long_enough"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """All matches of the rules in every text of docs (doc_id, text), as doc_id and found.

    found holds (start, place, kind, end), in code points with the end excluded, by start and then by
    the order of the rules. Matches of one rule don't overlap, those of different rules may. A
    null or empty text has none. Rows that repeat a document each get its matches.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("key"))
    indexed = tuple(r for r in rules if trigram_query(r.pattern))
    none = F.array().cast("array<struct<start:int,place:int,kind:string,end:int,long_enough:boolean>>")
    found = []
    for order, rule in enumerate(rules):
        tried = F.array_contains("kinds", rule.kind) if rule in indexed else F.col("text").rlike(rule.pattern)
        found.append(F.when(F.coalesce(tried, F.lit(False)), _spans(rule, order)).otherwise(none))
    joined = keyed.join(materialize(_candidates(keyed, indexed)), "key", "left") if indexed else keyed
    return joined.select("doc_id", F.array_sort(F.concat(*found)).alias("found"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secret_spans(docs: DataFrame) -> DataFrame:
    """One row per document: matches of the three base rules, a digest of their places, and all places as text."""
    base = F.filter("found", lambda x: x["place"] < len(BASE_RULES))
    return find_secrets(docs).select(
        "doc_id",
        *[_count(r.kind) for r in BASE_RULES],
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"),
    )
