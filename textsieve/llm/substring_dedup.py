"""Remove passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. The hashes are dealt to
buckets by value and counted there; windows that occur again, in the same document or
another, are merged into maximal intervals and their words removed.

What travels through the shuffle is the hash of each window and a small gap. A window that a
task sees again among the texts it handles together is sent once, so a passage that fills a
third of the corpus does not fill a bucket.

Equal hashes count as equal windows. A hash has 64 bits, so a window that is unique among n is
taken for a repeated one with a chance of n / 2**64: once in four billion at 30 GB of text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm import hashing

#: Windows that one counting group is meant to hold. Few large groups keep the rows that carry the hashes long.
BUCKET_WINDOWS = 1_000_000
_BYTES_PER_WORD = 6.5


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def _packed_gaps(starts: np.ndarray) -> bytes:
    """The distances between rising numbers, in two bytes each if they all fit."""
    gaps = np.diff(starts, prepend=0)
    return gaps.astype(np.uint16 if not len(gaps) or gaps.max() < 1 << 16 else np.uint32).tobytes()


def _unpacked_gaps(data: bytes, count: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint16 if len(data) == 2 * count else np.uint32), dtype=np.int64)


def _dealt(window: int, buckets: int):
    """Per run of texts: a row for each bucket with hashes, and one row that says which words belong to which text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Numbered by partition and order, so that a task that is run again gives the same numbers.
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            keys = batch["key"].to_numpy(np.int64)
            for at, texts in hashing.slices(batch["text"]):
                words = hashing.words_of(texts)
                start, hashes = hashing.windows_of(words, window)
                if not len(start):
                    continue
                own = keys[at : at + len(texts)]
                chunk += 1
                order = np.argsort(hashes, kind="stable")
                ranked = hashes[order]
                same = ranked[1:] == ranked[:-1]
                again = np.zeros(len(start), bool)
                again[order] = np.concatenate((same, [False])) | np.concatenate(([False], same))
                known = np.unique(hashes[again])
                seen = start[again]
                start, alone = start[~again], hashes[~again]
                bucket = _bucket_of(alone, buckets)
                order = np.argsort(bucket, kind="stable")
                cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
                known_cut = np.searchsorted(_bucket_of(known, buckets), np.arange(buckets + 1))
                rows = []
                for b in np.flatnonzero(np.diff(cut) + np.diff(known_cut)):
                    part = order[cut[b] : cut[b + 1]]
                    repeated = known[known_cut[b] : known_cut[b + 1]]
                    rows.append((b, chunk, alone[part].tobytes(), _packed_gaps(start[part]), repeated.tobytes(), None, None))
                rows.append((chunk % buckets, chunk, None, seen.astype(np.uint32).tobytes(), None, own.tobytes(), words.first.astype(np.int64).tobytes()))
                yield pd.DataFrame(rows, columns=["bucket", "chunk", "hashes", "gaps", "repeated", "keys", "first"])

    return run


def _counted(group: pd.DataFrame) -> pd.DataFrame:
    """For each run of texts, the windows of a bucket that occur more than once; rows about texts pass unchanged."""
    about = group[group["keys"].notna()]
    rows = [(r.chunk, r.gaps, r.keys, r.first) for r in about.itertuples()]
    dealt = group[group["keys"].isna()]
    parts = [np.frombuffer(x, np.uint64) for x in dealt["hashes"]]
    if parts:
        repeated = [np.frombuffer(x, np.uint64) for x in dealt["repeated"]]
        values, counts = np.unique(np.concatenate([*parts, *repeated, *repeated]), return_counts=True)
        found = values[counts > 1]
        if len(found):
            for chunk, part, gaps in zip(dealt["chunk"], parts, dealt["gaps"], strict=True):
                at = np.minimum(np.searchsorted(found, part), len(found) - 1)
                hit = _unpacked_gaps(gaps, len(part))[found[at] == part]
                if len(hit):
                    rows.append((chunk, hit.astype(np.uint32).tobytes(), None, None))
    return pd.DataFrame(rows, columns=["chunk", "starts", "keys", "first"])


def _intervals(window: int):
    """For each text with repeated windows, the words to remove as (start, end) pairs."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        about = group[group["keys"].notna()].iloc[0]
        keys, first = np.frombuffer(about["keys"], np.int64), np.frombuffer(about["first"], np.int64)
        starts = np.concatenate([np.frombuffer(x, np.uint32) for x in group["starts"]]).astype(np.int64)
        rows = []
        if len(starts):
            gone = np.concatenate(([False], hashing.covered(starts, window, int(first[-1])), [False])).view(np.int8)
            for i in np.unique(np.searchsorted(first, starts, "right") - 1):
                own = np.concatenate(([0], gone[first[i] + 1 : first[i + 1] + 1], [0]))
                rows.append((int(keys[i]), np.flatnonzero(np.diff(own)).astype(np.uint32).tobytes()))
        return pd.DataFrame(rows, columns=["key", "spans"])

    return run


def _removed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        n_words, n_removed, kept_text = [], [], []
        for text, spans in zip(batch["text"], batch["spans"], strict=True):
            words = text.split()
            n_words.append(len(words))
            if spans is not None:
                edges = np.frombuffer(spans, np.uint32).tolist()
                outer = [0, *edges, len(words)]
                words = [w for a, b in zip(outer[::2], outer[1::2], strict=True) for w in words[a:b]]
            n_removed.append(n_words[-1] - len(words))
            kept_text.append(b" ".join(words).decode("utf-8"))
        yield batch[["doc_id"]].assign(n_words=n_words, n_removed=n_removed, kept_text=kept_text)


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Drop every word that lies in a window of `window` words found more than once in `docs`.

    docs has doc_id and text; other columns are ignored. Returns doc_id, n_words, n_removed and
    kept_text, the remaining words joined by single spaces. Windows are judged on the texts as
    they come, not on what is left of them. A null text has no words; a text shorter than the
    window stays whole; rows that repeat a document, its id included, are copies of each other.
    """
    keyed = docs.select("doc_id", hashing.utf8("text"), F.xxhash64("doc_id", "text").alias("key"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, round(size / _BYTES_PER_WORD / BUCKET_WINDOWS))
    dealt = keyed.select("key", "text").mapInPandas(
        _dealt(window, buckets),
        "bucket int, chunk long, hashes binary, gaps binary, repeated binary, keys binary, first binary",
    )
    found = dealt.groupBy("bucket").applyInPandas(_counted, "chunk long, starts binary, keys binary, first binary")
    spans = found.groupBy("chunk").applyInPandas(_intervals(window), "key long, spans binary")
    spans = spans.groupBy("key").agg(F.max("spans").alias("spans"))
    return (
        keyed.join(spans, "key", "left")
        .select("doc_id", "text", "spans")
        .mapInPandas(_removed, docs.select("doc_id").schema.add("n_words", "long").add("n_removed", "long").add("kept_text", "string"))
    )


def repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row per document: how many words it has, how many were removed, and a digest of the rest."""
    return remove_repeated_passages(docs, window).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
