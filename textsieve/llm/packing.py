"""Pack tokenised documents, in order, into training sequences of one length.

The documents of a task form one stream of tokens. Cuts may fall between documents, between
sentences and, where a sentence is long, inside it, at rising prices. Dynamic programming finds the
cuts with the least padding plus prices; since a sequence has a largest length, the best start of
the one that ends at a given place is the least value of a sliding window, kept in a monotone queue.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from textsieve.llm import hashing

#: Price in tokens of a cut between sentences, and of one inside a sentence.
SENTENCE_CUT, INNER_CUT = 2, 8
#: A stretch without a sentence end offers a cut after so many tokens.
STRETCH = 16
END_OF_TEXT = 0
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_vocabulary(path: str):
    """The encoder of a byte-level BPE tokenizer file, and two tables over its ids: whether a token
    ends a sentence, and whether it begins with white space.

    Added tokens that a text spells out get their own ids. The ids equal those of the tokenizers
    library; the encoder of tiktoken makes them three times as fast.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    added = {x["content"]: x["id"] for x in told["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    to_byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in told["model"]["vocab"].items() if i not in added.values()}
    size = max(*ranks.values(), *added.values()) + 1
    ends, begins = np.zeros(size, bool), np.zeros(size, bool)
    for token, i in ranks.items():
        ends[i], begins[i] = token[-1:] in b".!?\n", token[:1] in b" \n"
    return tiktoken.Encoding("byte-level", pat_str=_PIECES, mergeable_ranks=ranks, special_tokens=added), ends, begins


def cut_places(ids: np.ndarray, ends: np.ndarray, text_ends: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places where the stream may be cut, from 0 to its length, with the price of each."""
    sentence = np.flatnonzero(ends[ids[:-1]] & begins[ids[1:]]) + 1
    firm = np.union1d(np.concatenate(([0], text_ends)), sentence)
    gaps = np.diff(firm)
    extra = (gaps - 1) // STRETCH
    inner = np.repeat(firm[:-1], extra) + STRETCH * (np.arange(int(extra.sum())) - np.repeat(np.cumsum(extra) - extra, extra) + 1)
    places = np.sort(np.concatenate((firm, inner)))
    prices = np.full(len(places), INNER_CUT)
    prices[np.searchsorted(places, sentence)] = SENTENCE_CUT
    prices[np.searchsorted(places, np.concatenate(([0], text_ends)))] = 0
    return places, prices


def best_cuts(places: list[int], prices: list[int], length: int) -> list[int]:
    """The chosen places, first and last included, no two neighbours more than `length` apart.

    cost[k] is the least padding plus prices up to place k, plus the place itself. With that, a
    sequence from i to k adds `length` and the price of k whatever i is, so the best i is simply
    the cheapest one within reach.
    """
    cost, before, queue, head = [0] * len(places), [0] * len(places), [0], 0
    for k in range(1, len(places)):
        reach = places[k] - length
        while places[queue[head]] < reach:
            head += 1
        before[k] = queue[head]
        cost[k] = now = cost[queue[head]] + length + prices[k]
        while len(queue) > head and cost[queue[-1]] >= now:
            queue.pop()
        queue.append(k)
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return [places[k] for k in reversed(cuts)]


def _packed(path: str, length: int, with_ids: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, ends, begins = load_vocabulary(path)
        sequence = TaskContext.get().partitionId() << 40
        # The texts that aren't wholly packed yet: key, tokens, and how many of them are packed.
        open_texts: list[tuple[object, np.ndarray, int]] = []

        def pack(last: bool) -> pd.DataFrame:
            nonlocal sequence, open_texts
            left = [ids[done:] for _, ids, done in open_texts]
            stream, text_ends = np.concatenate(left), np.cumsum([len(x) for x in left])
            places, prices = cut_places(stream, ends, text_ends, begins)
            cuts = best_cuts(places.tolist(), prices.tolist(), length)
            if not last:
                cuts.pop()  # what follows may still fill the last sequence
            edges = np.union1d(cuts, text_ends[text_ends <= cuts[-1]]).astype(np.int64)
            owner = np.searchsorted(text_ends, edges[:-1], "right")
            number = np.searchsorted(cuts, edges[:-1], "right") - 1
            rows = []
            for a, b, i, n in zip(edges[:-1].tolist(), edges[1:].tolist(), owner.tolist(), number.tolist(), strict=True):
                key, ids, done = open_texts[i]
                start = a - int(text_ends[i]) + len(ids)
                rows.append((key, start, b - a, zlib.crc32(ids[start : start + b - a].tobytes()), len(ids), sequence + n, a - cuts[n], *([ids[start : start + b - a].view(np.int32)] if with_ids else [])))
            sequence += len(cuts) - 1
            through = int(np.searchsorted(text_ends, cuts[-1], "right"))
            rest = open_texts[through:]
            if rest:
                key, ids, _ = rest[0]
                rest[0] = (key, ids, cuts[-1] - int(text_ends[through]) + len(ids))
            open_texts = rest
            return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"][: None if with_ids else -1])

        for batch in batches:
            for at, texts in hashing.slices(batch["text"]):
                for key, text in zip(batch["doc_id"].iloc[at : at + len(texts)], texts, strict=True):
                    ids = encoder.encode(text.decode("utf-8", "replace"), allowed_special="all")
                    open_texts.append((key, np.array([*ids, END_OF_TEXT], np.uint32), 0))
                yield pack(last=False)
        if open_texts:
            yield pack(last=True)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 1024, with_ids: bool = True) -> DataFrame:
    """Lay the tokens of docs (doc_id, text) into sequences of at most `length` tokens.

    Returns a row per piece of a document: doc_id, start (its document's tokens before it), length,
    ids_crc32 (of the ids as little-endian 32-bit integers), doc_tokens, sequence_id, offset (its
    place in the sequence) and, unless with_ids is false, ids. A document is its ids followed by id 0; a null or empty text is
    that id alone. Each task packs its own documents in their order and pads only its last sequence
    by chance, the others by the choice of cuts. tokenizer_file must be readable on every executor.
    """
    schema = docs.select("doc_id").schema
    for name in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"):
        schema = schema.add(name, "long")
    if with_ids:
        schema = schema.add("ids", ArrayType(IntegerType()))
    return docs.select("doc_id", hashing.utf8("text")).mapInPandas(_packed(tokenizer_file, length, with_ids), schema)
