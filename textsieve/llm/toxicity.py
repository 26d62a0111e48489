"""Toxicity scores from a sparse linear model over words, word pairs and pairs that skip a word.

The model is a logistic regression learnt online by FTRL-proximal (McMahan et al. 2013): every weight has
its own learning rate, which falls as its feature is seen, and stays exactly 0 until the evidence for it
exceeds a threshold. So few of the hashed features get a weight, and those few go to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm import hashing

#: Features are hashed into 2**BITS places.
BITS = 20
#: Learning rate: scale and smoothing. Evidence that a weight needs to leave 0.
ALPHA, BETA, L1 = 3.0, 1.0, 6.0
_PAIR, _SKIP = np.uint64(0xA0761D6478BD642F), np.uint64(0xE7037ED1A0B428DB)
# Everything in ASCII but digits and small letters parts words, and so do Latin-1 signs and general punctuation.
_PARTED = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else 32 for b in range(256))
_SIGNS = re.compile(rb"\xc2[\x80-\xbf]|\xe2\x80[\x80-\xbf]")


@dataclass(frozen=True)
class Weights:
    """The features that count, with their weights, and what a text without any of them has."""

    places: np.ndarray
    values: np.ndarray
    bias: float


def features_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text and the hashed place of every feature of some lower-case texts, repeats included."""
    words = hashing.words_of([_SIGNS.sub(b" ", t.translate(_PARTED)) for t in texts])
    owner, h = words.owners(), words.hashes
    found = [(owner, h)]
    for gap, factor in ((1, _PAIR), (2, _SKIP)):
        near = owner[:-gap] == owner[gap:]
        found.append((owner[:-gap][near], (hashing.mixed(h[:-gap] * factor + h[gap:]))[near]))
    return np.concatenate([x for x, _ in found]), (np.concatenate([x for _, x in found]) >> np.uint64(64 - BITS)).astype(np.int64)


def _lower(column: str) -> Column:
    return F.lower(F.coalesce(F.col(column).cast("string"), F.lit(""))).cast("binary").alias(column)


def _featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at, texts in hashing.slices(batch["text"]):
            owner, place = features_of(texts)
            own = np.unique((owner << BITS) + place)
            edge = np.searchsorted(own >> BITS, np.arange(1, len(texts)))
            part = batch.iloc[at : at + len(texts)]
            yield pd.DataFrame(
                {"label": part["label"].to_numpy(), "drawn": part["drawn"].to_numpy(), "places": np.split((own % (1 << BITS)).astype(np.int32), edge)}
            )


def _learnt(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """FTRL-proximal over the examples in the order they come; the last place is that of the bias, which L1 spares."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        need = np.where(at == 1 << BITS, 0.0, L1)
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - need, 0) * ALPHA / (BETA + np.sqrt(n[at]))

    for batch in batches:
        for places, label in zip(batch["places"], batch["label"], strict=True):
            at = np.append(places, 1 << BITS)
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += slope**2
    at = np.append(np.flatnonzero(np.abs(z[:-1]) > L1), 1 << BITS)
    yield pd.DataFrame({"place": at, "weight": weights(at)})


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 5_000, passes: int = 3) -> Weights:
    """Learn from docs (doc_id, text) and labels (doc_id, toxic: 0 or 1, null for unknown).

    Of each label at most about `most` documents are drawn, by a hash of doc_id; that bounds what the one
    learning task sees in each of its passes. The bias makes up for labels drawn at different rates.
    Without labelled documents the weights are empty, and every text scores one half.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("label"))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    rates = {label: min(1.0, most / max(1, counts.get(label, 0))) for label in (0, 1)}
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    limit = F.when(F.col("label") == 1, int(rates[1] * (1 << 30))).otherwise(int(rates[0] * (1 << 30)))
    # At most about twice `most` narrow rows, so they can go to every task.
    drawn = F.broadcast(known.withColumn("drawn", draw).where(F.col("drawn") < limit))
    examples = docs.select("doc_id", _lower("text")).join(drawn, "doc_id").select("text", "label", "drawn")
    featured = examples.mapInPandas(_featured, "label int, drawn long, places array<int>")
    ordered = featured.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(passes)))).repartition(1)
    # Drawn numbers order the examples at random; equal ones are rows of one document.
    ordered = ordered.sortWithinPartitions("turn", F.xxhash64("turn", "drawn"), "label", "places").select("label", "places")
    found = ordered.mapInPandas(_learnt, "place int, weight double").toPandas()
    inner = found["place"] < 1 << BITS
    bias = float(found["weight"][~inner].sum()) - np.log(rates[1] / rates[0]) if all(counts.get(x) for x in (0, 1)) else 0.0
    return Weights(found["place"][inner].to_numpy(), found["weight"][inner].to_numpy(), bias)


def score_toxicity(docs: DataFrame, weights: Weights) -> DataFrame:
    """doc_id and score for every row of docs (doc_id, text): how likely the text is toxic, from 0 to 1.

    A feature counts once however often a text holds it. Null and empty texts get the score of the bias alone.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(1 << BITS)
        table[weights.places] = weights.values
        for batch in batches:
            for at, texts in hashing.slices(batch["text"]):
                owner, place = features_of(texts)
                some = table[place] != 0
                own = np.unique((owner[some] << BITS) + place[some])
                total = weights.bias + np.bincount(own >> BITS, table[own % (1 << BITS)], len(texts))
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[at : at + len(texts)].to_numpy(), "score": 1 / (1 + np.exp(-np.clip(total, -500, 500)))})

    kind = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", _lower("text")).mapInPandas(run, f"doc_id {kind}, score double")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from four fifths of the labels and score every document; held_out marks the last fifth.

    Returns doc_id, held_out, score and predicted (1 from a score of one half).
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
