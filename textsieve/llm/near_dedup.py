"""Group documents whose word shingles are nearly the same.

1. Each document's set of shingles gives MinHash samples, bands of these, and an odd sketch:
   a bitmap in which every sample flips one bit (Mitzenmacher, Pagh and Pham 2014). The number
   of bits that differ between two bitmaps estimates high similarities closely.
2. Documents with equal sets become one class. Classes that share a band are gathered into
   candidate groups; nothing is filtered there, so two similar classes part only if they share
   no band at all.
3. Within a candidate group, sketches discard dissimilar classes and the full sets confirm the
   rest. A class is compared only with classes that it isn't linked to yet, so a group of
   thousands of near copies gives a link per class and not one per pair. Groups too large for
   one task are cut into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.llm import hashing
from textsieve.llm.components import connected_components
from textsieve.llm.sizes import broadcast_if_small
from textsieve.session import materialize

#: 40 bands of 6 samples: two sets with similarity 0.8 share no band once in 200,000 cases.
BANDS, ROWS = 40, 6
SKETCH_BITS = 1024
#: Classes that one comparison task holds at most, from each of two blocks.
BLOCK = 1500
#: Standard errors by which a sketch may fall short of the wanted similarity before a pair is discarded.
MARGIN = 6

_RNG = np.random.default_rng(7)
_FACTORS = _RNG.integers(1, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted, one text after the other, and where each begins.

    ASCII letters count as lower case. A text of fewer words than `size` is one shingle.
    """
    words = hashing.words_of([t.lower() for t in texts])
    start, hashes = hashing.windows_of(words, size)
    owner = words.owners()[start] if len(start) else np.empty(0, np.int64)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [hashing.window_hashes(words.hashes[words.first[i] : words.first[i + 1]], int(counts[i]))[0] for i in short]
    hashes, owner = np.concatenate((hashes, np.array(whole, np.uint64))), np.concatenate((owner, short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _samples(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """MinHash samples of non-empty sets, one row per set."""
    out = np.empty((len(at), BANDS * ROWS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        x = hashes * factor
        x ^= x >> np.uint64(32)
        out[:, k] = np.minimum.reduceat(x, at)
    return out


def _sketched(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for at, texts in hashing.slices(batch["text"]):
                hashes, first = shingle_sets(texts, size)
                counts = np.diff(first)
                full = np.flatnonzero(counts)
                n = len(full)
                out = pd.DataFrame({"doc_id": ids[at : at + len(texts)], "n_shingles": counts})
                out["set_key"] = out["bands"] = out["sketch"] = None
                if n:
                    begin = first[:-1][full]
                    keys = np.stack((np.add.reduceat(hashing.mixed(hashes), begin), np.bitwise_xor.reduceat(hashes * _FACTORS[0], begin)), 1)
                    samples = _samples(hashes, begin)
                    bands = np.zeros((n, BANDS), np.uint64)
                    for r in range(ROWS):
                        bands = hashing.mixed(bands * _FACTORS[1] + samples[:, r::ROWS])
                    bits = np.zeros((n, SKETCH_BITS), np.uint8)
                    place = hashing.mixed(samples + np.arange(BANDS * ROWS, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
                    np.bitwise_xor.at(bits, (np.arange(n)[:, None], place.astype(np.int64)), 1)
                    sketches = np.packbits(bits, axis=1)
                    for name, value in (("set_key", keys), ("bands", bands), ("sketch", sketches)):
                        column = np.empty(len(texts), object)
                        column[full] = [x.tobytes() for x in value]
                        out[name] = column
                yield out

    return run


def _banded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    numbers = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        if len(batch):
            bands = np.frombuffer(b"".join(batch["bands"]), np.uint64).reshape(-1, BANDS)
            yield pd.DataFrame({"class_id": np.repeat(batch["class_id"].to_numpy(), BANDS), "band": (bands + numbers * _FACTORS[2]).view(np.int64).ravel()})


def _hashed(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, texts in hashing.slices(batch["text"]):
                hashes, first = shingle_sets(texts, size)
                part = batch.iloc[at : at + len(texts)].drop(columns="text")
                yield part.assign(shingles=[hashes[a:b].tobytes() for a, b in zip(first, first[1:], strict=False)])

    return run


def _most_flips(percent: int) -> float:
    """Differing sketch bits beyond which a similarity of `percent` is out of the question."""
    n = BANDS * ROWS
    differ = 1 - percent / 100
    samples = n * differ + MARGIN * np.sqrt(n * differ * (1 - differ))
    bits = SKETCH_BITS * (1 - np.exp(-4 * samples / SKETCH_BITS)) / 2
    return bits + MARGIN * np.sqrt(bits) / 2


def _linked(percent: int):
    """Links that join all similar classes of a block, found by comparing each class with those it isn't joined to yet."""
    most = _most_flips(percent)

    def run(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["class_id"].to_numpy()
        sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
        sizes = np.array([len(x) for x in sets])
        sketches = np.frombuffer(b"".join(group["sketch"]), np.uint64).reshape(len(ids), -1)
        label, waiting = np.arange(len(ids)), np.ones(len(ids), bool)
        members = np.ones(len(ids), np.int64)
        links = []
        while waiting.any():
            left = np.flatnonzero(waiting)
            if (label[left] == label[left[0]]).all():
                break  # any two that are left are joined, all others have been compared
            pivot = left[np.argmin(members[label[left]])]
            waiting[pivot] = False
            other = np.flatnonzero((label != label[pivot]) & (100 * np.minimum(sizes, sizes[pivot]) >= percent * np.maximum(sizes, sizes[pivot])))
            other = other[np.bitwise_count(sketches[other] ^ sketches[pivot]).sum(1) <= most]
            for i in other:
                if label[i] == label[pivot]:
                    continue
                common = len(np.intersect1d(sets[i], sets[pivot], assume_unique=True))
                if 100 * common >= percent * (sizes[i] + sizes[pivot] - common):
                    links.append((ids[i], ids[pivot]))
                    old, new = sorted((label[i], label[pivot]), key=lambda x: members[x])
                    members[new] += members[old]
                    label[label == old] = new
        return pd.DataFrame(links, columns=["a", "b"])

    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    docs has doc_id and text. Two documents are linked if their sets of `shingle`-word runs share
    at least `percent` per cent of their union; a document with fewer words is one run. Returns
    doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept, true for the one
    document of each group whose id that is. Null and wordless texts stay alone. Candidates come
    from shared MinHash bands, so a pair just at the limit is missed once in about 200,000 cases;
    every link is confirmed on the full sets. Of rows that repeat an id, all or none are kept.
    """
    texts = docs.select("doc_id", hashing.utf8("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketched = materialize(
        texts.mapInPandas(_sketched(shingle), f"doc_id {id_type}, n_shingles long, set_key binary, bands binary, sketch binary")
    )
    classes = (
        sketched.where("set_key is not null and doc_id is not null")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("class_id"), F.min("bands").alias("bands"), F.min("sketch").alias("sketch"))
    )
    classes = materialize(classes)
    banded = classes.select("class_id", "bands").mapInPandas(_banded, f"class_id {id_type}, band long")
    leaders = banded.groupBy("band").agg(F.min("class_id").alias("b"), F.max("class_id").alias("last")).where("b < last")
    candidates = connected_components(banded.join(leaders, "band").select(F.col("class_id").alias("a"), "b"))

    blocks = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    dealt = (
        candidates.join(blocks, "component")
        .withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(F.col("node").alias("class_id"), "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    )
    members = broadcast_if_small(candidates.select(F.col("node").alias("class_id")))
    sets = (
        texts.withColumnRenamed("doc_id", "class_id").join(members, "class_id").dropDuplicates(["class_id"])
        .mapInPandas(_hashed(shingle), f"class_id {id_type}, shingles binary")
        .join(classes.select("class_id", "sketch"), "class_id")
    )
    links = sets.join(dealt, "class_id").groupBy("component", "i", "j").applyInPandas(_linked(percent), f"a {id_type}, b {id_type}")
    groups = connected_components(links)

    named = classes.join(groups, classes["class_id"] == groups["node"], "left").select(
        "set_key", F.coalesce("component", "class_id").alias("component_id")
    )
    return (
        sketched.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
