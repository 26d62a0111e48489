"""Near-duplicate detection by word 3-grams: shingles, MinHash signatures, candidates and verification.

Similarity is the Jaccard similarity of the sets of distinct word 3-grams (words split on single
spaces, case-sensitive). Exact pairs come from a prefix-filter join (Bayardo, Ma and Srikant 2007):
with the shingles of every text sorted by global rarity, two texts at similarity >= t must share one
of the first ``n - ceil(t*n) + 1`` shingles of each, and length filtering discards pairs whose sizes
already rule t out. Every candidate is then verified exactly with ``array_intersect``. No pair is
lost, and rare shingles keep the join groups small.

Approximate pairs come from MinHash bands, followed by the same exact verification, so no false pair
is ever returned. ``ratio`` holds the other similarity, by matched characters.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsieve.session import materialize

# MinHash layout: BANDS bands of ROWS values. A pair at Jaccard j shares a band
# with probability 1 - (1 - j**ROWS)**BANDS: 0.984 at 0.5, 0.9998 at 0.65.
BANDS = 64
ROWS = 4


# ---------------------------------------------------------------- shingles


# A word 3-gram starts at every word start (string start or just after a
# space) and runs over the next three space-separated words; the look-ahead
# lets consecutive 3-grams overlap. Words may be empty, exactly as with
# ``str.split(" ")``.
WORD_TRIGRAM = r"(?<![^ ])(?=([^ ]* [^ ]* [^ ]*))"


def word_trigrams(text: Column) -> Column:
    """The word 3-grams of a text in order, repeats included (split on single spaces)."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD_TRIGRAM), 1), F.array().cast("array<string>"))


def word_shingles(text: Column) -> Column:
    """Distinct 64-bit hashes of the word 3-grams of a text (split on single spaces).

    The 3-grams come from one regular-expression scan of the text, so no
    per-word arrays are built. A text with fewer than three words has no
    shingles.
    """
    return F.array_distinct(F.transform(word_trigrams(text), lambda g: F.xxhash64(g)))


# ----------------------------------------------------------------- minhash


def mixed(x: np.ndarray) -> np.ndarray:
    # splitmix64 finaliser: spreads every input bit over the whole word.
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_EMPTY = np.iinfo(np.int64).max
_UNSET = np.iinfo(np.uint64).max
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
# Probes per empty bin when borrowing from a filled bin; a text with m filled
# bins out of k misses all of them with probability (1 - m/k) ** PROBES.
PROBES = 128


def probe_table(k: int, seed: int) -> np.ndarray:
    """For each bin, a fixed pseudo-random sequence of bins to borrow from."""
    j = np.arange(k, dtype=np.uint64)[:, None]
    t = np.arange(1, PROBES + 1, dtype=np.uint64)[None, :]
    with np.errstate(over="ignore"):
        h = mixed(j * _GOLDEN + t * np.uint64(0xD1B54A32D192ED03) + np.uint64(seed))
    return (h % np.uint64(k)).astype(np.intp)


def minhash_signature(hashes: np.ndarray, k: int, seed: int, probes: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of a set of 64-bit shingle hashes, ``k`` values.

    Every shingle is hashed once and falls into one of ``k`` bins; a bin keeps
    its smallest hash, so two sets agree on a bin with probability close to
    their Jaccard similarity. An empty bin takes the value of the first filled
    bin along its own fixed probe sequence (optimal densification, Shrivastava
    2017), so short texts still get a full signature whose values stay nearly
    independent across bins. The cost is linear in the number of shingles, not
    in shingles times ``k``.
    """
    if hashes.size == 0:
        return np.full(k, _EMPTY, dtype=np.int64)
    with np.errstate(over="ignore"):
        x = mixed(hashes.astype(np.uint64) ^ np.uint64(seed) * _GOLDEN)
        bins = ((x >> np.uint64(32)) * np.uint64(k)) >> np.uint64(32)
        best = np.full(k, _UNSET, dtype=np.uint64)
        np.minimum.at(best, bins.astype(np.intp), x)
        empty = np.flatnonzero(best == _UNSET)
        if empty.size:
            filled = best != _UNSET
            source, open_bins = np.empty(empty.size, dtype=np.intp), np.arange(empty.size)
            # Nearly all bins find a filled one among their first probes.
            for part in (probes[:, :8], probes[:, 8:]):
                tries = part[empty[open_bins]]
                hit = filled[tries]
                first = hit.argmax(axis=1)
                rows = np.arange(open_bins.size)
                source[open_bins] = tries[rows, first]
                open_bins = open_bins[~hit[rows, first]]
            # Bins whose probes all miss take the next filled bin to the right.
            if open_bins.size:
                nz = np.flatnonzero(filled)
                source[open_bins] = nz[np.searchsorted(nz, empty[open_bins]) % nz.size]
            best[empty] = best[source]
    return (best >> np.uint64(1)).astype(np.int64)


def char_gram_hashes(text: str, q: int) -> np.ndarray:
    cps = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    if cps.size < q:
        return np.empty(0, dtype=np.uint64)
    width = cps.size - q + 1
    h = np.zeros(width, dtype=np.uint64)
    with np.errstate(over="ignore"):
        for j in range(q):
            h = h * np.uint64(1_000_003) + cps[j:j + width]
    return h


def minhash_of_hashes(shingles: Column, bands: int = BANDS, rows: int = ROWS, seed: int = 1) -> Column:
    """MinHash signature of an ``array<bigint>`` shingle set (empty set: all max)."""
    k = bands * rows
    probes = probe_table(k, seed)

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def _sig(col: pd.Series) -> pd.Series:
        return pd.Series([minhash_signature(np.asarray(v, dtype=np.int64).view(np.uint64), k, seed, probes) for v in col])

    return _sig(shingles)


def lsh_candidates(df: DataFrame, signature: str, key: str = "seq", bands: int = BANDS,
                   rows: int = ROWS, salt: int = 0) -> DataFrame:
    """Pairs (earlier, later) that share at least one band of their signatures.

    Rows of an empty shingle set (signature of all max values) never pair.
    Buckets are joined on (band, bucket hash); adaptive execution splits hot
    buckets across tasks.
    """
    sig = F.col(signature)
    band_hashes = F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.xxhash64(F.slice(sig, j * rows + 1, rows), F.lit(salt)),
    )
    empty_sig = F.array_min(sig) == F.lit(int(np.iinfo(np.int64).max))
    buckets = (
        df.filter(~empty_sig)
        .select(F.col(key).alias("_k"), F.posexplode(band_hashes).alias("_band", "_bucket"))
    )
    left = buckets.select(F.col("_k").alias("earlier_seq"), "_band", "_bucket")
    right = buckets.select(F.col("_k").alias("later_seq"), "_band", "_bucket")
    return (
        left.join(right, ["_band", "_bucket"])
        .filter(F.col("earlier_seq") < F.col("later_seq"))
        .select("earlier_seq", "later_seq")
        .distinct()
    )


# ------------------------------------------------------------------ jaccard


def _attach(pairs: DataFrame, docs: DataFrame, key: str, cols: list[str]) -> DataFrame:
    left = docs.select(F.col(key).alias("earlier_seq"), *[F.col(c).alias("e_" + c) for c in cols])
    right = docs.select(F.col(key).alias("later_seq"), *[F.col(c).alias("l_" + c) for c in cols])
    return pairs.join(left.hint("merge"), "earlier_seq").join(right.hint("merge"), "later_seq")


def verify_jaccard(pairs: DataFrame, docs: DataFrame, threshold: float, key: str = "seq",
                   shingles: str = "shingles") -> DataFrame:
    """Exact Jaccard of candidate pairs from their shingle arrays; keeps those >= threshold."""
    both = _attach(pairs, docs, key, [shingles])
    inter = F.size(F.array_intersect(F.col("e_" + shingles), F.col("l_" + shingles)))
    union = F.size(F.col("e_" + shingles)) + F.size(F.col("l_" + shingles)) - inter
    return (
        both.withColumn("jaccard", inter.cast("double") / union.cast("double"))
        .filter(F.col("jaccard") >= F.lit(threshold))
        .select("earlier_seq", "later_seq", "jaccard")
    )


def jaccard_pairs(docs: DataFrame, threshold: float = 0.5, key: str = "seq", text: str = "text") -> DataFrame:
    """All pairs (earlier, later) with word 3-gram Jaccard >= threshold, exactly.

    A 3-gram that only one text holds forms no pair, so such 3-grams are dropped as soon as they are counted and
    only keep their places at the front of the order. Two texts of n and m 3-grams need t / (1 + t) * (n + m) common
    ones; where the first common one stands bounds how many can follow, and most chance meetings fail that test.
    """
    # Texts without 3-grams stay in, as they form no pairs: a filter here would compute all 3-grams twice.
    shingled = materialize(docs.select(F.col(key), word_shingles(F.col(text)).alias("shingles")))
    tokens = shingled.select(key, F.size("shingles").alias("_n"), F.explode("shingles").alias("_h"))
    shared = tokens.withColumn("_f", F.count(F.lit(1)).over(Window.partitionBy("_h"))).filter(F.col("_f") > 1)
    of_text = Window.partitionBy(key)
    left_of_text = F.count(F.lit(1)).over(of_text) - F.row_number().over(of_text.orderBy("_f", "_h"))
    prefix = shared.withColumn("_after", left_of_text).filter(F.col("_after") + 1 >= F.ceil(F.col("_n") * F.lit(threshold)))
    left = prefix.select(F.col(key).alias("earlier_seq"), F.col("_n").alias("_ne"), F.col("_after").alias("_ae"), "_h")
    right = prefix.select(F.col(key).alias("later_seq"), F.col("_n").alias("_nl"), F.col("_after").alias("_al"), "_h")
    most = F.least("_ae", "_al") + 1
    # Sizes of checkpointed arrays are underestimated, so these joins must not broadcast a side.
    candidates = (
        left.hint("merge").join(right, "_h")
        .filter((F.col("earlier_seq") < F.col("later_seq")) & (most * (1 + threshold) >= (F.col("_ne") + F.col("_nl")) * threshold - 1e-6))
        .select("earlier_seq", "later_seq")
        .distinct()
    )
    return verify_jaccard(candidates, shingled, threshold, key)


def approx_jaccard_pairs(docs: DataFrame, threshold: float = 0.5, key: str = "seq", text: str = "text",
                         bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Jaccard pairs found through MinHash LSH, each verified exactly (no false pairs)."""
    shingled = docs.select(F.col(key), word_shingles(F.col(text)).alias("shingles"))
    shingled = shingled.filter(F.size("shingles") > 0)
    signed = materialize(shingled.withColumn("_sig", minhash_of_hashes(F.col("shingles"), bands, rows)))
    candidates = lsh_candidates(signed, "_sig", key, bands, rows)
    return verify_jaccard(candidates, signed, threshold, key)
