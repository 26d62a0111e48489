"""Quality rules from repetition counts and from how a public tokenizer splits a text.

A tokenizer trained on clean text needs more tokens per character for shouting, symbol noise and
tables, and few different tokens for repetitive text. What is usual differs between languages and
shrinks to a narrow range as texts grow, so the accepted bands are measured per language (per
script where the language is unknown) and per class of length. Every source weighs the same there, so
that a large one full of junk can't make junk usual.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm import hashing
from textsieve.llm.sizes import broadcast_if_small
from textsieve.session import materialize

MEASURES = ("chars_per_token", "byte_share", "token_entropy")
_SYMBOLS = np.zeros(256, np.int64)
_SYMBOLS[list(b"#*$%&|<>")] = 1
_REPEAT_WINDOW = 8
#: A band needs so many documents, and so many sources if the table has them: then one source weighs less than a quarter.
LEAST_DOCUMENTS, LEAST_SOURCES = 20, 5


def main_script(text: str) -> str:
    """The script of most letters, by the first word of their Unicode names; empty without letters."""
    found: Counter[str] = Counter()
    for letter, n in Counter(text).items():
        if letter.isalpha():
            found[unicodedata.name(letter, "OTHER").split()[0]] += n
    return found.most_common(1)[0][0] if found else ""


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[first[1:]] - total[first[:-1]]


def repetition(texts: list[bytes]) -> pd.DataFrame:
    """Word, symbol and repetition counts of each text."""
    words = hashing.words_of(texts)
    n_words = np.diff(words.first)
    letters = np.frombuffer(words.data, np.uint8)
    bounds = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
    start, hashes = hashing.windows_of(words, _REPEAT_WINDOW)
    own = hashing.mixed(hashes + words.owners()[start].astype(np.uint64)) if len(start) else hashes
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    again = np.zeros(len(own), bool)
    again[order] = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(own) else False
    lines = [[x for x in t.split(b"\n") if x.strip()] for t in texts]
    characters = np.concatenate(([0], np.cumsum((letters & 0xC0) != 0x80)))
    blanks = _per_text(np.isin(letters, (9, 10, 11, 12, 13, 32)), bounds)
    return pd.DataFrame(
        {
            "n_words": n_words,
            "word_chars": characters[bounds[1:]] - characters[bounds[:-1]] - blanks,
            "n_symbols": _per_text(_SYMBOLS[letters], bounds),
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            "n_repeat_words": _per_text(hashing.covered(start[again], _REPEAT_WINDOW, int(words.first[-1])), words.first),
        }
    )


def _measured(model_file: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        is_byte = np.array([model.is_byte(i) for i in range(model.vocab_size())])
        for batch in batches:
            for at, texts in hashing.slices(batch["text"]):
                part = batch.iloc[at : at + len(texts)]
                plain = [b" ".join(t.split()).decode("utf-8", "replace") for t in texts]
                rows = []
                for text, lang in zip(plain, part["lang"], strict=True):
                    ids = np.array(model.encode(text, num_threads=1), np.int64)
                    share = np.unique(ids, return_counts=True)[1] / max(1, len(ids))
                    rows.append((lang or main_script(text), len(ids), len(text) / max(1, len(ids)), is_byte[ids].mean() if len(ids) else 0.0, float(-(share * np.log2(share)).sum())))
                told = pd.DataFrame(rows, columns=["language", "n_tokens", *MEASURES])
                yield pd.concat([part[["doc_id", "source"]].reset_index(drop=True), repetition(texts), told], axis=1)

    return run


def _bands(judged: DataFrame, spread: float, least: float) -> DataFrame:
    """Lowest and highest accepted measures for each language and length class of `judged`.

    The narrowest choice of documents that is large enough shapes a band: those of the class, those
    of the next shorter and longer classes too, or all of the language. Other languages, and texts
    without letters, get the range from the lowest to the highest band of all languages.
    """
    scope = ["language", "reach", "at"]
    c = F.col("length_class")
    scopes = F.array(*[F.struct(F.lit(reach).alias("reach"), at.cast("long").alias("at")) for reach, at in ((0, c), (1, c - 1), (1, c), (1, c + 1), (2, F.lit(-1)))])
    shaping = judged.where("not base_failed and language <> ''").select("language", "source", *MEASURES, F.inline(scopes))
    sizes = materialize(shaping.groupBy(*scope, "source").agg(F.count("*").alias("n")))
    needed = sizes.select("source").distinct().limit(LEAST_SOURCES).count()
    large = sizes.groupBy(scope).agg(F.sum("n").alias("documents"), F.count("*").alias("sources"))
    large = large.where((F.col("documents") >= LEAST_DOCUMENTS) & ((F.col("sources") >= needed) | (F.col("reach") == 2))).select(scope)
    weights = materialize(sizes.join(large, scope).withColumn("weight", F.greatest(F.lit(1), F.floor(1e9 / F.col("n"))).cast("long")))
    # Rounded values are few, which bounds the memory of exact percentiles.
    quartiles = [F.percentile(F.round(m, 3), [0.25, 0.5, 0.75], F.col("weight")).alias(m) for m in MEASURES]
    measured = shaping.join(broadcast_if_small(weights), [*scope, "source"]).groupBy(scope).agg(*quartiles)
    limits = []
    for m in MEASURES:
        low, middle, high = (F.col(m)[i] for i in range(3))
        width = F.greatest(spread * (high - low), F.lit(0.05) if m == "byte_share" else least * middle)
        limits += [(middle - width).alias(f"{m}_low"), (middle + width).alias(f"{m}_high")]
    measured = materialize(measured.select(*scope, *limits))

    names = [f"{m}_{side}" for m in MEASURES for side in ("low", "high")]
    widest = measured.where("reach = 2").agg(*[(F.min if x.endswith("low") else F.max)(x).alias(x) for x in names])
    classes = judged.select("language", "length_class").distinct()
    own = classes.join(measured, "language").where("reach = 2 or at = length_class").groupBy("language", "length_class").agg(F.min(F.struct("reach", *names)).alias("own"))
    found = classes.join(own, ["language", "length_class"], "left").crossJoin(F.broadcast(widest))
    return materialize(found.select("language", "length_class", *[F.coalesce(F.col("own")[x], F.col(x)).alias(x) for x in names]))


def quality_verdicts(docs: DataFrame, model_file: str, spread: float = 4.0, least: float = 0.08) -> DataFrame:
    """Judge every document; returns doc_id, the counts and measures, base_failed and kept.

    docs has doc_id, text and lang, and may have source. base_failed: under 20 words, or over 30 per cent
    of the words in 8-word runs that the text holds twice. Other documents are kept unless characters per
    token, the share of byte tokens or token entropy leave their band: the median of the documents of
    that language and length class, plus or minus `spread` times the quartile distance and at least
    `least` of the median (for the byte share, five hundredths). Each source weighs the same in both, and
    classes with few documents or sources use wider bands. Only documents that pass the base rules
    shape the bands. Null and empty texts fail; a null lang is replaced by the script.
    model_file names a SentencePiece model with byte fallback, readable on every executor.
    """
    schema = docs.select("doc_id").schema.add("source", "string")
    source = F.coalesce(F.col("source").cast("string"), F.lit("")) if "source" in docs.columns else F.lit("")
    for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
        schema = schema.add(name, "long")
    schema = schema.add("language", "string").add("n_tokens", "long")
    for name in MEASURES:
        schema = schema.add(name, "double")
    measured = docs.select("doc_id", source.alias("source"), hashing.utf8("text"), F.col("lang").cast("string").alias("lang")).mapInPandas(_measured(model_file), schema)
    measured = materialize(
        measured.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
        .withColumn("length_class", F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))))
    )
    inside = F.lit(True)
    for m in MEASURES:
        inside &= F.col(m).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    return (
        measured.join(broadcast_if_small(_bands(measured, spread, least)), ["language", "length_class"], "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True)))
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "language", "n_tokens", *MEASURES)
    )
