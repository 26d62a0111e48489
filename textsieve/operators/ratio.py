"""Near copies by the Ratcliff-Obershelp ratio: candidates, verification and survivors.

The ratio of two texts is ``2M / (len a + len b)`` for M matched characters, as Python's
``difflib.SequenceMatcher`` counts them with the later text as ``a`` (the junk heuristic on ``b``
included). Comparing all pairs is hopeless and no index loses nothing cheaply: at 0.9, texts may
differ in every tenth character, so the longest run that a pair must share is shorter than a word.
Candidates therefore share a band of MinHash values of their character runs. The runs are short
where texts are short, since there a few scattered changes spoil most longer runs. From 200 characters
on the junk heuristic itself breaks matches at scattered changes, so that pairs that still reach
0.9 share most of their longer runs.

Texts in one vocabulary also meet by chance, the more often the more there are. Band values that only one row
holds are dropped once, before anything is joined. Every candidate is verified, so no false pair is returned.
Bounds that lose nothing, on lengths, letters and common character runs, spare most candidates the full
comparison, and the first two spare them the texts.
"""

from __future__ import annotations

import difflib
import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsieve.operators.neardup import char_gram_hashes, minhash_signature, mixed, probe_table
from textsieve.operators.survivors import dropped_by_earlier_kept
from textsieve.session import materialize


@dataclass(frozen=True)
class Blocking:
    """How texts of some lengths are blocked: runs of ``gram`` characters in ``bands`` bands of ``rows`` MinHash values."""

    shortest: int
    longest: float
    gram: int
    rows: int
    bands: int


# Two texts at 0.9 differ in length by a factor of 11/9 at most, and the lengths overlap by that much,
# so every such pair meets in at least one of these.
BLOCKINGS = (
    Blocking(0, 78, 2, 3, 64),
    Blocking(52, 245, 4, 4, 128),
    Blocking(163, 1500, 8, 5, 128),
    Blocking(1227, float("inf"), 16, 5, 64),
)
#: So many characters switch on the junk heuristic: characters that make up over a hundredth can't start a match.
JUNK_FROM = 200
#: Pairs with so many characters in all are matched on whole arrays; below that, difflib's own search is as fast.
LONG_FROM = 2000
#: Letters are counted in this many classes; a text of ``UNCOUNTED`` characters or more has no counts.
CLASSES, UNCOUNTED = 32, 1 << 16
#: Character runs fall into so many classes, as a power of two: enough to tell unrelated texts apart without sorting their runs.
RUN_BITS, SPREAD = 13, np.uint64(0x9E3779B97F4A7C15)
#: A band value that more rows than this share is thinned out before pairs are formed.
CROWD = 64


def _value_table(k: int) -> tuple[np.ndarray, np.ndarray]:
    j = np.arange(1, k + 1, dtype=np.uint64)
    with np.errstate(over="ignore"):
        return mixed(j * np.uint64(0x9E3779B97F4A7C15)), mixed(j * np.uint64(0xD1B54A32D192ED03)) | np.uint64(1)


def band_values(text: str, tables: dict[int, tuple]) -> np.ndarray:
    """One number per band of every blocking that the text's length falls into."""
    out = []
    for number, b in enumerate(BLOCKINGS):
        if not b.shortest <= len(text) <= b.longest:
            continue
        grams, k = char_gram_hashes(text, min(b.gram, len(text))), b.rows * b.bands
        if number not in tables:
            tables[number] = (*_value_table(k), probe_table(k, 2))
        flips, factors, probes = tables[number]
        with np.errstate(over="ignore"):
            if b.longest < JUNK_FROM * 2:
                values = (((grams[:, None] ^ flips) * factors) >> np.uint64(16)).min(0)
            else:  # one hash for each run, instead of one for each run and value
                values = minhash_signature(grams, k, 2, probes).view(np.uint64)
            total = np.full(b.bands, number + 1, np.uint64) * np.uint64(1 << 20) + np.arange(b.bands, dtype=np.uint64)
            for row in values.reshape(b.bands, b.rows).T:
                total = mixed(total * np.uint64(0x9E3779B97F4A7C15) + row)
        out.append(total.view(np.int64))
    return np.concatenate(out)


def sign(rows: DataFrame, key: str = "seq", text: str = "text", scope: str | None = None) -> DataFrame:
    """What later runs need to find the near copies of ``rows`` again without reading their texts.

    Empty texts never match anything and have no row. With ``scope``, only rows that agree in that column match.
    """

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def values(texts: pd.Series) -> pd.Series:
        tables: dict[int, tuple] = {}
        return pd.Series([band_values(t, tables) if t else np.empty(0, np.int64) for t in texts])

    @F.pandas_udf(T.BinaryType())
    def letters(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_counts(t) if t else None for t in texts], dtype=object)

    within = F.xxhash64(scope) if scope else F.lit(0).cast("long")
    signed = rows.select(F.col(key).alias("seq"), within.alias("scope"), F.length(text).alias("length"), letters(text).alias("letters"), values(text).alias("bands"))
    return signed.where("length > 0")


def letter_counts(text: str) -> bytes | None:
    """How often each class of letters occurs, two bytes for each."""
    if len(text) < UNCOUNTED:
        return np.bincount(np.frombuffer(text.encode("utf-32-le"), np.uint32) % CLASSES, minlength=CLASSES).astype(np.uint16).tobytes()
    return None


def meeting(signed: DataFrame) -> DataFrame:
    """The signed rows that share a band value with another one of their scope, with only the values that are shared."""
    held = signed.select("seq", "scope", F.explode("bands").alias("band"))
    shared = held.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("band", "scope"))).where("_n > 1")
    return signed.drop("bands").join(shared.groupBy("seq").agg(F.collect_list("band").alias("bands")).hint("merge"), "seq")


def _common(a: np.ndarray, b: np.ndarray, most: int | None = None) -> int:
    """How many values two lists share, repeats counted; with ``most``, only values that ``b`` holds no more often."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    if most is not None:
        y, m = y[m <= most], m[m <= most]
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    return int(np.minimum(n[i], m[j]).sum())


def may_reach(later: str, earlier: str, threshold: float) -> bool:
    """False only if the ratio is below the threshold, told from character runs alone.

    Texts of S characters in all that reach t match in at least tS/2 characters. Between two matching
    stretches lies an unmatched character, so there are at most (1-t)S + 1 of them; where the junk heuristic
    is on, each but the first also holds a rare character of ``earlier``. A stretch shares all but q - 1 of its
    q-character runs, which gives the least number of runs that the texts must share.
    """
    size = len(later) + len(earlier)
    stretches = (1 - threshold) * size + 1
    if len(earlier) >= JUNK_FROM:
        a, b = (np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in (later, earlier))
        stretches = min(stretches, 1 + _common(a, b, most=len(b) // 100 + 1))
    for q in (8, 3):
        needed = threshold * size / 2 - (q - 1) * stretches - 1e-6
        if needed > 0:
            runs = char_gram_hashes(later, q), char_gram_hashes(earlier, q)
            if _common_at_most(*runs) < needed or _common(*runs) < needed:
                return False
    return True


def _common_at_most(a: np.ndarray, b: np.ndarray) -> int:
    """No less than ``_common``, from counts by class."""
    with np.errstate(over="ignore"):
        x, y = (np.bincount((v * SPREAD >> np.uint64(64 - RUN_BITS)).view(np.intp), minlength=1 << RUN_BITS) for v in (a, b))
    return int(np.minimum(x, y).sum())


class LongTexts:
    """The longest matches of two long texts, the same ones as ``difflib.SequenceMatcher`` finds, in time linear in the stretch.

    difflib takes the longest run without popular characters that both stretches hold, the first one in ``later``
    and then in ``earlier``, and lengthens it at both ends by all equal characters. Here, equal runs of one length
    have equal numbers, so that one look at each place tells whether the stretches share a run of that length.
    """

    def __init__(self, later: str, earlier: str):
        self.a, self.b = (np.frombuffer(t.encode("utf-32-le"), np.uint32) for t in (later, earlier))
        _, letters = np.unique(np.concatenate([self.a, self.b]), return_inverse=True)
        if len(earlier) >= JUNK_FROM:
            popular = np.bincount(letters[len(later):], minlength=letters.max() + 1) > len(earlier) // 100 + 1
            letters = np.where(popular[letters], 0, letters + 1)
        else:
            letters = letters + 1
        self.numbers = {1: letters}
        self.seen = np.zeros(len(letters) + 2, bool)

    def runs(self, length: int) -> np.ndarray:
        """A number for the run of that length at every place; 0 for runs with a popular character."""
        if length not in self.numbers:
            part = 1 << (length - 1).bit_length() - 1
            starts = self.runs(part)
            first, last = starts[:len(starts) - length + part], starts[length - part:]
            rare = (first > 0) & (last > 0)
            found = np.zeros(len(first), np.int64)
            found[rare] = np.unique(first[rare] * len(self.seen) + last[rare], return_inverse=True)[1] + 1
            if len(self.numbers) > 40:
                self.numbers = {1: self.numbers[1]}
            self.numbers[length] = found
        return self.numbers[length]

    def shared(self, length: int, a: int, a_end: int, b: int, b_end: int) -> tuple[int, int] | None:
        """Where both stretches first hold the same run of that length."""
        if min(a_end - a, b_end - b) < length:
            return None
        runs, start = self.runs(length), len(self.a)
        ours, theirs = runs[a:a_end - length + 1], runs[start + b:start + b_end - length + 1]
        self.seen[theirs] = True
        self.seen[0] = False
        hits = self.seen[ours]
        self.seen[theirs] = False
        i = int(hits.argmax())
        return (a + i, b + int((theirs == ours[i]).argmax())) if hits[i] else None

    def find_longest_match(self, a: int, a_end: int, b: int, b_end: int) -> tuple[int, int, int]:
        place, length, above = (a, b), 0, 1
        while found := self.shared(above, a, a_end, b, b_end):
            place, length, above = found, above, 2 * above
        while above - length > 1:
            middle = (length + above) // 2
            if found := self.shared(middle, a, a_end, b, b_end):
                place, length = found, middle
            else:
                above = middle
        i, j = place
        back = min(i - a, j - b)
        back = _equal(self.a[i - back:i][::-1], self.b[j - back:j][::-1])
        on = min(a_end - i, b_end - j)
        return i - back, j - back, back + _equal(self.a[i:i + on], self.b[j:j + on])


def _equal(x: np.ndarray, y: np.ndarray) -> int:
    """How many leading values are equal."""
    differ = x != y
    return int(differ.argmax()) if differ.any() else len(x)


def sequence_ratio(later: str, earlier: str, threshold: float) -> float | None:
    """difflib ratio with ``later`` as a; None as soon as it is certain to stay below the threshold.

    The largest open stretch is matched first. Long texts that only share passages fail early then, since their
    passages stand at different places and leave stretches of unequal length.
    """
    size, possible, matched = len(later) + len(earlier), min(len(later), len(earlier)), 0
    if 2 * possible < threshold * size or not may_reach(later, earlier, threshold):
        return None
    m = LongTexts(later, earlier) if size >= LONG_FROM else difflib.SequenceMatcher(None, later, earlier)
    waiting = [(-possible, 0, len(later), 0, len(earlier))]
    while waiting:
        if 2 * possible / size < threshold:
            return None
        most, a, a_end, b, b_end = heapq.heappop(waiting)
        i, j, length = m.find_longest_match(a, a_end, b, b_end)
        matched, possible = matched + length, possible + most + length
        for part in ((a, i, b, j), (i + length, a_end, j + length, b_end)) if length else ():
            most = min(part[1] - part[0], part[3] - part[2])
            possible += most
            if most:
                heapq.heappush(waiting, (-most, *part))
    return 2 * matched / size if size else 1.0


def ratio_matches(later: DataFrame, earlier: DataFrame, texts: DataFrame, threshold: float = 0.9, ordered: bool = True) -> DataFrame:
    """Pairs of a signed later and a signed earlier row whose ratio reaches the threshold.

    ``texts`` has seq and text of both sides. Unless ``ordered`` is false, only pairs whose earlier row
    has the lower seq count. Returns earlier_seq, later_seq and ratio.
    """
    a = later.select(F.col("seq").alias("later_seq"), F.col("scope").alias("_sa"), F.col("length").alias("_la"), F.explode("bands").alias("_band"))
    b = earlier.select(F.col("seq").alias("earlier_seq"), F.col("scope").alias("_sb"), F.col("length").alias("_lb"), F.explode("bands").alias("_band"))
    near = 2 * F.least("_la", "_lb") >= threshold * (F.col("_la") + F.col("_lb"))
    in_order = F.col("earlier_seq") < F.col("later_seq") if ordered else F.col("earlier_seq") != F.col("later_seq")
    pairs = a.join(b, "_band").where((F.col("_sa") == F.col("_sb")) & near & in_order).select("earlier_seq", "later_seq").distinct()

    def with_both(pairs: DataFrame, ours: DataFrame, theirs: DataFrame, column: str) -> DataFrame:
        # Sizes of checkpointed rows are underestimated, so these joins must not broadcast a side.
        pairs = pairs.join(theirs.select(F.col("seq").alias("earlier_seq"), F.col(column).alias("_eb")).hint("merge"), "earlier_seq")
        return pairs.join(ours.select(F.col("seq").alias("later_seq"), F.col(column).alias("_ea")).hint("merge"), "later_seq")

    @F.pandas_udf(T.BooleanType())
    def letters_agree(later: pd.Series, earlier: pd.Series) -> pd.Series:
        agree = (later.isna() | earlier.isna()).to_numpy()
        a, b = (np.frombuffer(b"".join(v[~agree]), np.uint16).reshape(-1, CLASSES).astype(np.int64) for v in (later, earlier))
        agree[~agree] = 2 * np.minimum(a, b).sum(1) >= threshold * (a.sum(1) + b.sum(1)) - 1e-6
        return pd.Series(agree)

    @F.pandas_udf(T.BooleanType())
    def runs_agree(later: pd.Series, earlier: pd.Series) -> pd.Series:
        return pd.Series([may_reach(a, b, threshold) for a, b in zip(later, earlier, strict=True)], dtype=bool)

    pairs = with_both(pairs, later, earlier, "letters").where(letters_agree("_ea", "_eb")).select("earlier_seq", "later_seq")
    told = with_both(pairs, texts, texts, "text").where(runs_agree("_ea", "_eb"))

    @F.pandas_udf(T.DoubleType())
    def ratio(later: pd.Series, earlier: pd.Series) -> pd.Series:
        return pd.Series([sequence_ratio(a, b, threshold) for a, b in zip(later, earlier, strict=True)], dtype="float64")

    # Dealt by pair: one text's pairs don't all land in one task.
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = told.repartition(parts, "later_seq", "earlier_seq").withColumn("ratio", ratio("_ea", "_eb"))
    return scored.where(F.col("ratio") >= threshold).select("earlier_seq", "later_seq", "ratio")


def ratio_pairs(docs: DataFrame, threshold: float = 0.9, key: str = "seq", text: str = "text") -> DataFrame:
    """All found pairs (earlier_seq, later_seq, ratio) of one table."""
    signed = materialize(meeting(materialize(sign(docs, key, text))))
    return ratio_matches(signed, signed, docs.select(F.col(key).alias("seq"), F.col(text).alias("text")), threshold)


def near_copies(signed: DataFrame, texts: DataFrame, threshold: float = 0.9, crowd: int = CROWD) -> DataFrame:
    """The seq of every row that matches an earlier kept row, where only kept rows remove others.

    Forming all pairs of k copies of one text would take k*k rows. So large groups are thinned out first: of
    the rows that share a crowded band value the earliest is compared with the rows before it. If none
    matches, it is kept for certain, and its own later matches go, in one pass over the group. That repeats while it
    removes more rows than it takes comparisons to find; what is left is settled pair by pair.
    """
    gone, waiting = [], materialize(meeting(signed))
    while True:
        shared = waiting.select("seq", "scope", F.explode("bands").alias("band")).groupBy("scope", "band")
        first = shared.agg(F.count("*").alias("n"), F.min("seq").alias("seq")).where(F.col("n") > crowd).select("seq").distinct()
        first = materialize(waiting.join(first, "seq", "left_semi"))
        if first.isEmpty():
            break
        matched = ratio_matches(first, waiting, texts, threshold).select(F.col("later_seq").alias("seq"))
        kept = materialize(first.join(matched, "seq", "left_anti"))
        copies = materialize(ratio_matches(waiting, kept, texts, threshold).select(F.col("later_seq").alias("seq")).distinct())
        gone.append(copies)
        waiting = materialize(waiting.join(kept.select("seq").union(copies), "seq", "left_anti"))
        if copies.count() <= first.count():
            break
    out = dropped_by_earlier_kept(ratio_matches(waiting, waiting, texts, threshold))
    for copies in gone:
        out = out.union(copies)
    return out
