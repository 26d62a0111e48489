"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. All tokens of both are sorted by where they begin, and the
furthest end so far is kept: where a token begins at that end, both tokenizers have a cut, and a new
group starts. Tokens of one group are linked, each of the first tokenizer with each of the second.
Counting in how many documents two token ids are linked gives a translation table between vocabularies.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsieve.llm import hashing
from textsieve.llm.packing import load_vocabulary
from textsieve.session import scratch_path

#: Pairs of token ids are one number: the first id times this, plus the second.
PAIR = 1 << 31
#: Text aligned at a time; some fifty bytes of working memory for each.
_SLICE_BYTES = 1_000_000
_PER_DOCUMENT = ("n_a", "n_b", "n_groups", "n_links")


class Tokenizers:
    """A byte-level BPE file (A) and a SentencePiece model with byte fallback (B)."""

    def __init__(self, a_file: str, b_file: str):
        from sentencepiece import SentencePieceProcessor

        self._a, ends, _ = load_vocabulary(a_file)
        self._b = SentencePieceProcessor(model_file=b_file)
        special = self._a.special_tokens_set
        self.a_bytes = [b"" if self._a.decode([i]) in special else self._a.decode_single_token_bytes(i) for i in range(len(ends))]
        pieces = [(i, self._b.id_to_piece(i)) for i in range(self._b.vocab_size())]
        self.b_bytes = [bytes([int(p[1:-1], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]

    def ids(self, text: bytes) -> tuple[list[int], list[int]]:
        """The ids of both for a space and the text; none if one of them doesn't give back those bytes."""
        plain, whole = text.decode("utf-8", "replace"), b" " + text
        a, b = self._a.encode_ordinary(" " + plain), self._b.encode(plain, num_threads=1)
        same = text and b"".join(map(self.a_bytes.__getitem__, a)) == whole == b"".join(map(self.b_bytes.__getitem__, b))
        return (a, b) if same else ([], [])


def groups_of(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group number of every A and every B token, from the tokens' lengths in bytes.

    Both sides cover the same bytes in order. Groups end where a token of each side ends.
    """
    ends = np.concatenate((np.cumsum(a_lengths), np.cumsum(b_lengths)))
    starts = ends - np.concatenate((a_lengths, b_lengths))
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.concatenate(([0], starts[order][1:] >= reached[:-1])) if len(order) else order
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(breaks)
    return group[: len(a_lengths)], group[len(a_lengths) :]


def linked_ids(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each group, its different pairs of an A and a B id: group, pair, and how often it is linked.

    Equal ids of a group are counted before they are paired, so a long group of few different tokens stays small.
    """
    a_keys, a_times = np.unique(a_group * PAIR + a, return_counts=True)
    b_keys, b_times = np.unique(b_group * PAIR + b, return_counts=True)
    count = int(a_group[-1]) + 1 if len(a_group) else 0
    per_group = np.bincount(b_keys // PAIR, minlength=count)
    first = np.cumsum(per_group) - per_group
    of = a_keys // PAIR
    left = np.repeat(np.arange(len(a_keys)), per_group[of])
    begins = np.cumsum(per_group[of]) - per_group[of]
    right = np.arange(len(left)) - begins[left] + first[of[left]]
    return of[left], a_keys[left] % PAIR * PAIR + b_keys[right] % PAIR, a_times[left] * b_times[right]


def _written_groups(a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, words: list[bytes]) -> list[bytes]:
    """Every id of both sides by group, A first, each with the sign that follows it: `,` `|` or `;`."""
    place = np.concatenate((a_group * 2, b_group * 2 + 1))
    order = np.argsort(place, kind="stable")
    place = place[order]
    sign = np.concatenate((np.where(place[1:] == place[:-1], 0, np.where(place[1:] // 2 == place[:-1] // 2, 1, 2)), [2]))
    return list(map(words.__getitem__, (np.concatenate((a, b))[order] * 3 + sign).tolist()))


class _Aligner:
    """Aligns a slice of texts at a time; what a slice needs is freed before the next one."""

    def __init__(self, a_file: str, b_file: str, with_groups: bool):
        self._tokenizers, self._with_groups = Tokenizers(a_file, b_file), with_groups
        self._sizes = [np.array([len(x) for x in side], np.int64) for side in (self._tokenizers.a_bytes, self._tokenizers.b_bytes)]
        self._words = [f"{i}{sign}".encode() for i in range(max(map(len, self._sizes))) for sign in ",|;"]

    def _ids(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Numbers of A and B tokens of each text, then all ids of A and all of B."""
        told = [[np.array(side, np.int64) for side in self._tokenizers.ids(t)] for t in texts]
        counts = [np.array([len(x[side]) for x in told], np.int64) for side in (0, 1)]
        return *counts, *(np.concatenate([x[side] for x in told]) for side in (0, 1))

    def _groups(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, counts: np.ndarray) -> list[bytes]:
        written, ends = _written_groups(a, b, a_group, b_group, self._words) if len(a) else [], np.cumsum(counts)
        return [b"".join(written[end - n : end])[:-1] for n, end in zip(counts.tolist(), ends.tolist(), strict=True)]

    def __call__(self, texts: list[bytes]) -> dict[str, object]:
        n_a, n_b, a, b = self._ids(texts)
        a_group, b_group = groups_of(self._sizes[0][a], self._sizes[1][b])
        groups = self._groups(a, b, a_group, b_group, n_a + n_b)
        owner = np.zeros(int(a_group[-1]) + 1 if len(a) else 0, np.int64)
        owner[a_group] = np.repeat(np.arange(len(texts)), n_a)
        group, pair, times = linked_ids(a, b, a_group, b_group)
        # A document links a pair once or more; the slice lists each of its pairs once.
        pairs, pair_number = np.unique(pair, return_inverse=True)
        links, link_number = np.unique(owner[group] * len(pairs) + pair_number, return_inverse=True)
        total = np.bincount(link_number, times, len(links)).astype(np.int64)
        text_of, position = np.divmod(links, max(1, len(pairs)))
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": np.bincount(owner, minlength=len(texts)),
            "n_links": np.bincount(text_of, total, len(texts)).astype(np.int64),
            "groups_sha256": [hashlib.sha256(g).hexdigest() if g else "" for g in groups],
            **({"groups": [g.decode() for g in groups]} if self._with_groups else {}),
            "n_pairs": np.bincount(text_of, minlength=len(texts)),
            "position": position.astype(np.int32),
            "times": total,
            "pairs": pairs,
            "documents": np.bincount(position, minlength=len(pairs)),
        }


def _aligned(a_file: str, b_file: str, with_groups: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        align, numbers = _Aligner(a_file, b_file, with_groups), itertools.count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for at, texts in hashing.slices(batch["text"], _SLICE_BYTES):
                told = {"part": next(numbers), "doc_id": batch["doc_id"].iloc[at : at + len(texts)].tolist(), **align(texts)}
                yield pd.DataFrame({name: [value] for name, value in told.items()})

    return run


def align_tokens(docs: DataFrame, a_file: str, b_file: str, with_groups: bool = True) -> tuple[DataFrame, DataFrame]:
    """Align the tokens of every text of docs (doc_id, text); returns one row per document, and the translation table.

    Documents: doc_id, n_a, n_b (tokens), n_groups, n_links (pairs of an A and a B token of one group), n_best
    (links whose id pair no other pair with that A id exceeds in documents), count_sum (over the links, the
    documents that hold the pair), groups_sha256 and, unless with_groups is false, groups: `a1,a2|b1;a3|b2,b3`.
    Table: a_id, b_id, documents, best. A text that is null, empty, or not given back byte for byte by both
    tokenizers has no tokens: zeros and ''. Repeated rows count as documents of their own.

    a_file (byte-level BPE, JSON) and b_file (SentencePiece) must be readable on every executor. About a
    megabyte of text at a time lists its pairs once, which is what is shuffled to be counted.
    """
    texts = ["groups_sha256", *(["groups"] if with_groups else [])]
    key = docs.select("doc_id").schema["doc_id"].dataType.simpleString()
    lists = [("doc_id", key), *((n, "long") for n in _PER_DOCUMENT), *((n, "string") for n in texts)]
    lists += [("n_pairs", "long"), ("position", "int"), ("times", "long"), ("pairs", "long"), ("documents", "long")]
    schema = ", ".join(["part long", *(f"{name} array<{kind}>" for name, kind in lists)])
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "aligned-tokens")
    aligned = docs.select("doc_id", hashing.utf8("text")).mapInPandas(_aligned(a_file, b_file, with_groups), schema)
    # Small row groups: a reader holds one at a time, and a row here is some megabytes.
    aligned.write.option("parquet.block.size", 32 << 20).parquet(path)
    aligned = spark.read.schema(schema).parquet(path)

    counted = aligned.select(F.inline(F.arrays_zip("pairs", "documents"))).groupBy("pairs").agg(F.sum("documents").alias("documents"))
    table = counted.select(
        F.shiftright("pairs", 31).alias("a_id"), (F.col("pairs") % PAIR).alias("b_id"), "documents", F.col("pairs").alias("pair")
    )
    # One A id has at most as many rows as B has ids.
    table = table.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")))

    worth = (2 * F.col("documents") + F.col("best").cast("long")).alias("worth")
    places = aligned.select("part", F.posexplode("pairs").alias("at", "pair")).join(table.select("pair", worth), "pair")
    worths = places.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("at", "worth"))).getField("worth").alias("worth"))
    numbers = [*_PER_DOCUMENT, "n_best", "count_sum"]
    out = ", ".join([f"doc_id {key}", *(f"{n} long" for n in numbers), *(f"{n} string" for n in texts)])

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                worth = np.asarray(row.worth if row.worth is not None else [], np.int64)[row.position]
                # Sums of whole numbers: a running total stays exact where floating-point weights might not.
                best, total = (np.concatenate(([0], np.cumsum(x))) for x in (worth % 2 * row.times, worth // 2 * row.times))
                edge = np.concatenate(([0], np.cumsum(row.n_pairs)))
                yield pd.DataFrame(
                    {"doc_id": row.doc_id, **{n: getattr(row, n) for n in _PER_DOCUMENT}, "n_best": np.diff(best[edge]), "count_sum": np.diff(total[edge]), **{n: getattr(row, n) for n in texts}}
                )

    scoring = aligned.drop("pairs", "documents").join(worths, "part", "left").mapInPandas(scored, out)
    return scoring, table.drop("pair")
