"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A three-letter run is the product of its letters'
vectors, each rotated by its place; a text is the sum of its runs, and a language the sum of its
labelled texts. A text gets the language whose profile makes the smallest angle with its own,
after what all languages share has been taken away.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm import hashing

SIZE = 512
UNKNOWN = "und"
_TEXTS_AT_ONCE = 400
#: Distinct letter runs whose vectors are held at once; scripts with thousands of letters have millions of runs.
_RUNS_AT_ONCE = 4096
_LETTERS: dict[int, np.ndarray] = {}


def _letter(code: int) -> np.ndarray:
    if code not in _LETTERS:
        _LETTERS[code] = np.random.default_rng(code).choice(np.array([-1, 1], np.int8), SIZE)
    return _LETTERS[code]


def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def text_vectors(texts: list[str], is_letter: np.ndarray) -> np.ndarray:
    """A unit vector for each text; zero for a text without letters. Anything but letters counts as one space."""
    codes = np.frombuffer(" ".join(["", *(t.lower() for t in texts), ""]).encode("utf-32-le", "replace"), np.uint32)
    owner = np.repeat(np.arange(len(texts) + 1), [1, *(len(t.lower()) + 1 for t in texts)]) - 1
    codes = np.where(is_letter[codes], codes, 32)
    keep = np.concatenate(([True], (codes[1:] != 32) | (codes[:-1] != 32)))
    codes, owner = codes[keep], owner[keep]
    seen = np.zeros(0x110000, bool)
    seen[codes] = True
    alphabet = np.flatnonzero(seen)
    number = np.zeros(0x110000, np.int64)
    number[alphabet] = np.arange(len(alphabet))
    codes = number[codes]
    if len(codes) < 3:
        return np.zeros((len(texts), SIZE), np.float32)
    triples = (codes[:-2] * len(alphabet) + codes[1:-1]) * len(alphabet) + codes[2:]
    within = owner[2:] == owner[1:-1]  # a run over the space between two texts belongs to neither
    triples, of_text = triples[within], np.maximum(owner[1:-1][within], 0)
    order = np.argsort(triples)
    triples, of_text = triples[order], of_text[order]
    begins = np.flatnonzero(np.diff(triples, prepend=-1))
    runs, ends = triples[begins], np.append(begins, len(triples))
    letters = np.stack([_letter(int(c)) for c in alphabet])
    second, first = np.roll(letters, 1, 1), np.roll(letters, 2, 1)
    out = np.zeros((len(texts), SIZE), np.float32)
    for i in range(0, len(runs), _RUNS_AT_ONCE):
        part = runs[i : i + _RUNS_AT_ONCE]
        a, b, c = part // len(alphabet) ** 2, part // len(alphabet) % len(alphabet), part % len(alphabet)
        places = np.diff(ends[i : i + len(part) + 1])
        at = of_text[ends[i] : ends[i + len(part)]] * len(part) + np.repeat(np.arange(len(part)), places)
        counts = np.bincount(at, minlength=len(texts) * len(part)).reshape(len(texts), -1)
        out += counts.astype(np.float32) @ (first[a] * second[b] * letters[c]).astype(np.float32)
    some = np.bincount(np.maximum(owner, 0), weights=codes != number[32], minlength=len(texts)) > 0
    return np.where(some[:, None], out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9), 0)


def _vectors_of(texts: pd.Series) -> Iterator[tuple[int, np.ndarray]]:
    is_letter = _is_letter()
    for at, run in hashing.slices(texts):
        for i in range(0, len(run), _TEXTS_AT_ONCE):
            part = [t.decode("utf-8", "replace") for t in run[i : i + _TEXTS_AT_ONCE]]
            yield at + i, text_vectors(part, is_letter)


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        for at, vectors in _vectors_of(batch["text"]):
            langs = batch["lang"].iloc[at : at + len(vectors)].to_numpy()
            for lang in set(langs):
                total[lang] = total.get(lang, 0) + vectors[langs == lang].sum(0, dtype=np.float64)
    if total:
        yield pd.DataFrame({"lang": list(total), "total": [v.tolist() for v in total.values()]})


def learn_profiles(labelled: DataFrame, most: int = 5_000) -> dict[str, np.ndarray]:
    """A profile per language from documents (doc_id, text, lang) with a known lang.

    About `most` documents of each language are drawn by a hash of doc_id where it has more, which
    settles its profile; a rare language keeps all of its documents. The result has one vector per
    language.
    """
    known = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    share = F.lit(1.0)
    for lang, size in sizes.items():
        if size > most:
            share = F.when(F.col("lang") == lang, most / size).otherwise(share)
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    sums = drawn.select(hashing.utf8("text"), "lang").mapInPandas(_summed, "lang string, total array<double>")
    rows = sums.select("lang", F.posexplode("total")).groupBy("lang", "pos").agg(F.sum("col").alias("value")).collect()
    out: dict[str, np.ndarray] = {lang: np.zeros(SIZE) for lang in sorted({r["lang"] for r in rows})}
    for r in rows:
        out[r["lang"]][r["pos"]] = r["value"]
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in out.items()}


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """The language of every text of docs (doc_id, text): doc_id, lang_pred and score.

    score is the cosine with the chosen profile, moved to 0-1. A text that is null or has no letter
    gets `und` and 0, as does every text if there are no profiles.
    """
    langs = np.array([*profiles, UNKNOWN], object)
    shared = np.mean(list(profiles.values()), axis=0) if len(profiles) > 1 else np.zeros(SIZE)
    known = np.stack([*profiles.values()]) - shared if profiles else np.zeros((0, SIZE))
    known = (known / np.maximum(np.linalg.norm(known, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, vectors in _vectors_of(batch["text"]):
                own = vectors - shared.astype(np.float32)
                cosines = own @ known.T / np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-9)
                cosines = np.concatenate((cosines, np.full((len(own), 1), -1.0)), 1)
                cosines[~vectors.any(1), :-1] = -2
                best = cosines.argmax(1)
                yield pd.DataFrame(
                    {
                        "doc_id": batch["doc_id"].iloc[at : at + len(own)].to_numpy(),
                        "lang_pred": langs[best],
                        "score": np.clip((1 + cosines[np.arange(len(own)), best]) / 2, 0, 1).astype(float),
                    }
                )

    schema = docs.select("doc_id").schema.add("lang_pred", "string").add("score", "double")
    return docs.select("doc_id", hashing.utf8("text")).mapInPandas(run, schema)


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Learn from four fifths of the labelled documents and predict all; held_out marks the last fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    marked = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    profiles = learn_profiles(marked.where("not held_out"))
    return identify_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
