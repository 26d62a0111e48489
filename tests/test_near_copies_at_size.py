"""Near copies among long and many texts: the same answers as the plain definitions, without their cost."""

import difflib
import itertools
import random

import numpy as np
import pytest

from textsieve.operators import neardup
from textsieve.operators.neardup import jaccard_pairs
from textsieve.operators.ratio import LongTexts, letter_counts, may_reach, meeting, sign
from textsieve.plans.curation import curate


@pytest.mark.parametrize("letters", ["ab", "etaoin shrdlu", "".join(map(chr, range(0x4E00, 0x4F00)))])
@pytest.mark.parametrize("length", [150, 400, 3000])
def test_long_texts_match_as_difflib_does(letters, length):
    # Made-up texts: the second is the first with scattered changes.
    rng = random.Random(length)
    later = "".join(rng.choices(letters, k=length))
    earlier = "".join(c if rng.random() < 0.95 else rng.choice(letters) * rng.randrange(3) for c in later)
    ours, theirs = LongTexts(later, earlier), difflib.SequenceMatcher(None, later, earlier)
    for _ in range(8):
        a, b = (sorted(rng.choices(range(len(t) + 1), k=2)) for t in (later, earlier))
        assert ours.find_longest_match(*a, *b) == tuple(theirs.find_longest_match(*a, *b))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_jaccard_pairs_equal_brute_force_and_broadcast_nothing(spark, capsys, threshold):
    # Made-up texts of few words, so that many of them share 3-grams; the last ones vary earlier ones.
    rng = random.Random(7)
    texts = [rng.choices("abcde", k=rng.randrange(1, 40)) for _ in range(120)]
    texts += [t[rng.randrange(4):] + rng.choices("abcde", k=rng.randrange(4)) for t in texts]
    grams = [{tuple(t[i:i + 3]) for i in range(len(t) - 2)} for t in texts]
    want = {
        (i, j) for i, j in itertools.combinations(range(len(texts)), 2)
        if grams[i] and len(grams[i] & grams[j]) >= threshold * len(grams[i] | grams[j])
    }
    found = jaccard_pairs(spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "seq long, text string"), threshold)
    assert {(r.earlier_seq, r.later_seq) for r in found.collect()} == want and len(want) > 20
    capsys.readouterr()
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_word_runs_are_computed_once_and_short_texts_form_no_pair(spark, capsys, monkeypatch):
    store, plans = neardup.materialize, []

    def stored(df):
        capsys.readouterr()
        df.explain()
        plans.append(capsys.readouterr().out)
        return store(df)

    monkeypatch.setattr(neardup, "materialize", stored)
    # Made-up texts: only the first two have three words.
    texts = ["a b c d", "a b c d e", "a b", "a b", "", None]
    found = jaccard_pairs(spark.createDataFrame(list(enumerate(texts)), "seq long, text string"))
    assert [(r.earlier_seq, r.later_seq) for r in found.collect()] == [(0, 1)]
    assert [p.count("regexp_extract_all") for p in plans] == [1]


@pytest.mark.parametrize("content", ["content", "text"])
def test_curation_stores_one_text_for_each_record(spark, content):
    # Made-up records; the last one is a copy.
    texts = [" ".join(f"{word}{n}" for n in range(30)) for word in ("alpha", "beta", "gamma", "beta")]
    rows = [(i, f"<p>{t}</p>", f"t{i}") for i, t in enumerate(texts)]
    result = curate(spark.createDataFrame(rows, f"seq long, {content} string, title string"), "jaccard", content=content)
    assert result.cleaned.columns == ["seq", *(["title", "text"] if content == "content" else ["text", "title"]), "passed"]
    assert result.dataset.columns == ["seq", content, "title", "split"]
    assert sorted((r.seq, r[content]) for r in result.dataset.collect()) == list(enumerate(texts[:3]))


def test_only_shared_band_values_are_joined(spark):
    # Made-up texts: 0 and 1 are near copies, 2 stands alone, and 3 copies 0 in another scope.
    rng = random.Random(3)
    first, alone = (" ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(30)) for _ in range(2))
    rows = [(0, first, "x"), (1, first[:-1] + "z", "x"), (2, alone, "x"), (3, first, "y")]
    signed = sign(spark.createDataFrame(rows, "seq long, text string, topic string"), scope="topic")
    found = {r.seq: set(r.bands) for r in meeting(signed).collect()}
    whole = {r.seq: set(r.bands) for r in signed.collect()}
    assert set(found) == {0, 1} and found[0] == found[1] == whole[0] & whole[1] != whole[0]


@pytest.mark.parametrize("length", [40, 150, 900])
def test_early_bounds_never_reject_a_near_copy(length):
    rng = random.Random(length)
    for changes in range(0, length // 8, max(1, length // 60)):
        earlier = "".join(rng.choices("etaoin shrdlu.XY", k=length))
        later = list(earlier)
        for i in rng.sample(range(length), changes):
            later[i] = rng.choice("etaoinéж")
        later = "".join(later)
        if difflib.SequenceMatcher(None, later, earlier).ratio() >= 0.9:
            a, b = (np.frombuffer(letter_counts(t), np.uint16) for t in (later, earlier))
            assert np.minimum(a, b).sum() >= 0.9 * length and may_reach(later, earlier, 0.9)
