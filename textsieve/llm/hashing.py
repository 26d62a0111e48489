"""Word and window hashes of many texts at once, as numpy arrays.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than the six ASCII
white-space characters, so no-break spaces and other Unicode blanks belong to words.
Hashes are polynomials modulo 2**64 (Rabin-Karp), the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text hashed in one go; bounds the working memory of a task.
SLICE_BYTES = 2_000_000

_LETTER = np.uint64(0x9E3779B97F4A7C15)
_WORD = np.uint64(0xD1342543DE82EF95)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


@dataclass(frozen=True)
class Words:
    """The words of some texts, in order: hashes, byte ranges, and where each text's words begin."""

    data: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one entry per text and a last one with the number of words

    def owners(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(texts: Iterable[bytes], least: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a list of texts into runs of about `least` bytes, with the position of each run's first text."""
    at, run, size = 0, [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= least:
            yield at, run
            at, run, size = at + len(run), [], 0
    if run:
        yield at, run


def utf8(column: str) -> Column:
    """A text column as UTF-8 bytes, empty for null: what tasks get, without decoding and encoding again."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary").alias(column)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of each 64-bit value over all of its bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def words_of(texts: list[bytes]) -> Words:
    """Find and hash the words of the texts."""
    data = b"\n".join([*texts, b""])
    letters = np.frombuffer(data, np.uint8)
    inside = ~_SPACE[letters]
    edge = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    text_starts = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
    first = np.searchsorted(starts, text_starts)
    if not len(starts):
        return Words(data, np.empty(0, np.uint64), starts, ends, first)
    lengths = ends - starts
    at = np.cumsum(lengths) - lengths
    within = np.arange(int(lengths.sum())) - np.repeat(at, lengths)
    values = (letters[inside].astype(np.uint64) + np.uint64(1)) * _powers(_LETTER, int(lengths.max()))[within]
    return Words(data, mixed(np.add.reduceat(values, at) + lengths.astype(np.uint64)), starts, ends, first)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The rolling hash of every run of `size` words; runs are joined from runs of 1, 2, 4, ... words."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out, done, run, length = np.zeros(count, np.uint64), 0, hashes, 1
    factor = _powers(_WORD, size + 1)
    while length <= size:
        if size & length:
            out += run[done : done + count] * factor[done]
            done += length
        if 2 * length <= size:
            run = run[:-length] + run[length:] * factor[length]
        length *= 2
    return mixed(out)


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of `size` words that lies within one text."""
    hashes = window_hashes(words.hashes, size)
    owner = words.owners()
    start = np.flatnonzero(owner[: len(hashes)] == owner[size - 1 :][: len(hashes)])
    return start, hashes[start]


def covered(starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
    """Which of `n_words` words lie in a window of `size` words that begins at one of `starts`."""
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + size, n_words), -1)
    return np.cumsum(change[:-1]) > 0
