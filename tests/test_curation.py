"""Dedup, near-duplicate rules, survivors and positional splits."""

import difflib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from textsieve.operators import neardup, ratio
from textsieve.operators.dedup import exact_dedup
from textsieve.operators.ordering import global_rank, running_aggregate, split_assign
from textsieve.operators.survivors import greedy_survivors
from textsieve.plans.curation import curate


def test_exact_dedup_keeps_first_case_sensitive(spark):
    df = spark.createDataFrame([(3, "same"), (1, "same"), (2, "SAME"), (4, "")], "seq long, text string")
    assert sorted(r.seq for r in exact_dedup(df).collect()) == [1, 2, 4]


@pytest.mark.parametrize("n, expected", [(0, (0, 0, 0)), (1, (0, 0, 1)), (9, (7, 0, 2)), (10, (8, 1, 1)),
                                         (17, (13, 1, 3)), (66, (52, 6, 8))])
def test_split_sizes(spark, n, expected):
    df = spark.range(n).withColumnRenamed("id", "seq")
    out = split_assign(df, index_col="idx").collect()
    counts = tuple(sum(1 for r in out if r.split == s) for s in ("train", "val", "test"))
    assert counts == expected
    for s in ("train", "val", "test"):
        part = sorted((r.seq, r.idx) for r in out if r.split == s)
        assert [i for _, i in part] == list(range(len(part)))


def test_rank_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000, 7).withColumnRenamed("id", "seq")
    a = {r.seq: r.rank for r in global_rank(df.repartition(3), ["seq"], partitions=5).collect()}
    b = {r.seq: r.rank for r in global_rank(df.repartition(11), ["seq"], partitions=2).collect()}
    assert a == b == {s: i for i, s in enumerate(sorted(a))}


def test_running_aggregate_by_group(spark):
    rows = [(g, i, v) for g in ("a", "b") for i, v in enumerate([3, 1, 4, 1, 5, 9, 2, 6])]
    df = spark.createDataFrame(rows, "g string, i long, v long")
    out = running_aggregate(df, ["i"], "v", "s", "sum", group_by=["g"], partitions=4).collect()
    got = {(r.g, r.i): r.s for r in out}
    for g in ("a", "b"):
        total = 0
        for i, v in enumerate([3, 1, 4, 1, 5, 9, 2, 6]):
            total += v
            assert got[(g, i)] == total
    mx = running_aggregate(df, ["i"], "v", "m", "max", group_by=["g"], inclusive=False, partitions=3).collect()
    got = {(r.g, r.i): r.m for r in mx}
    assert got[("a", 0)] is None and got[("a", 5)] == 5 and got[("a", 7)] == 9


def test_ratio_is_asymmetric_and_uses_autojunk():
    assert ratio.sequence_ratio("tide", "diet", 0.0) == 0.25
    assert ratio.sequence_ratio("diet", "tide", 0.0) == 0.5
    x, y = "X" + "ab " * 100, "Y" + "ab " * 100
    assert ratio.sequence_ratio(x, y, 0.0) == difflib.SequenceMatcher(None, x, y).ratio()


def test_greedy_survivors_chain(spark):
    texts = ["abcdefghijklmnopqrst", "12cdefghijklmnopqrst", "12cdefghijklmnopqr34"]
    rows = spark.createDataFrame(list(enumerate(texts)), "seq long, text string")
    edges = spark.createDataFrame([(0, 1), (1, 2)], "earlier_seq long, later_seq long")
    assert sorted(r.seq for r in greedy_survivors(rows, edges).collect()) == [0, 2]


def _brute_ratio(rows, t=0.9):
    out = set()
    for (sa, ta), (sb, tb) in itertools.combinations(sorted(rows), 2):
        if ta and tb and difflib.SequenceMatcher(None, tb, ta).ratio() >= t:
            out.add((sa, sb))
    return out


def _made_up_corpus():
    # Invented text for the test: a base passage, near copies with typos, cut
    # ends and appended words, an unrelated passage and odd rows.
    base = ("tidal cells store charge in layered salts while the brine moves slowly across "
            "the membrane and the current rises with each cycle of the pump")
    other = "a completely different sentence about river barges and their cargo of grain and timber"
    typo = base.replace("charge", "chorge").replace("brine", "brune")
    return [
        (1, base), (2, other), (3, typo), (4, base[:-20]), (5, base + " and then some more"),
        (6, base.upper()), (7, ""), (8, "x"), (9, other.replace("grain", "grein")), (10, typo[:-10]),
    ]


def test_ratio_pairs_match_brute_force(spark):
    rows = _made_up_corpus()
    df = spark.createDataFrame(rows, "seq long, text string")
    got = {(r.earlier_seq, r.later_seq) for r in ratio.ratio_pairs(df).collect()}
    assert got == _brute_ratio(rows)


def _jaccard(a, b):
    def sh(t):
        w = t.split(" ")
        return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)} if t and len(w) >= 3 else set()
    A, B = sh(a), sh(b)
    return len(A & B) / len(A | B) if A and B else 0.0


def test_jaccard_pairs_exact_and_approx(spark):
    rows = _made_up_corpus()
    df = spark.createDataFrame(rows, "seq long, text string")
    truth = {(a, b) for (a, ta), (b, tb) in itertools.combinations(sorted(rows), 2) if _jaccard(ta, tb) >= 0.5}
    exact = {(r.earlier_seq, r.later_seq): r.jaccard for r in neardup.jaccard_pairs(df).collect()}
    assert set(exact) == truth
    for (a, b), j in exact.items():
        assert j == pytest.approx(_jaccard(dict(rows)[a], dict(rows)[b]))
    approx = {(r.earlier_seq, r.later_seq) for r in neardup.approx_jaccard_pairs(df).collect()}
    assert approx <= truth


def test_curate_small_frame(spark):
    rows = [(i, None, f"https://s{i}.org/a", "t", text, 0.5, "2026-03-01T00:00:00.000000", "search", None)
            for i, text in _made_up_corpus()]
    schema = ("seq long, topic string, url string, title string, content string, score double, "
              "scraped_at string, source string, metadata struct<lang:string>")
    df = spark.createDataFrame([(r[0], "t", *r[2:]) for r in rows], schema)
    result = curate(df, metric="jaccard")
    card = result.card.first()
    assert card.num_total == 10
    assert card.num_after_dedup == sum(card.splits)
    assert result.dataset.columns[-1] == "split"
    assert result.dataset.select(F.countDistinct("seq")).first()[0] == card.num_after_dedup


def test_long_chain_survivors(spark):
    # A path 0-1-...-79 needs 40 rounds: each round keeps the next even node and drops its successor.
    from textsieve.operators.survivors import dropped_by_earlier_kept

    edges = spark.createDataFrame([(i, i + 1) for i in range(79)], "earlier_seq long, later_seq long")
    assert sorted(r.seq for r in dropped_by_earlier_kept(edges).collect()) == list(range(1, 80, 2))


def _typing_errors(count, length, changes, seed):
    """Made-up texts and copies of them with some letters changed at random."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(count):
        text = " ".join(rng.choice(words) for _ in range(length))[:length]
        copy = list(text)
        for at in rng.sample(range(length), changes):
            copy[at] = rng.choice("bcdfgkmpvw")
        rows += [(2 * i, text), (2 * i + 1, "".join(copy))]
    return rows


@pytest.mark.parametrize("length, changes", [(60, 2), (70, 5), (140, 3), (140, 6), (140, 9), (140, 12), (190, 15), (230, 8), (400, 12), (900, 18)])
def test_scattered_changes_do_not_hide_near_copies(spark, length, changes):
    rows = _typing_errors(60, length, changes, length + changes)
    got = {(r.earlier_seq, r.later_seq): r.ratio for r in ratio.ratio_pairs(spark.createDataFrame(rows, "seq long, text string")).collect()}
    truth = _brute_ratio(rows)
    assert set(got) == truth and (length > 200 or len(truth) >= 55)


def test_many_copies_of_one_text_form_no_table_of_pairs(spark, monkeypatch):
    rng, base = random.Random(4), _typing_errors(1, 140, 0, 4)[0][1]
    copies = [(i, base[:at] + rng.choice("bcdfg") + base[at + 1 :]) for i in range(2000) for at in [rng.randrange(140)]]
    rows = spark.createDataFrame([*copies, (5000, base.upper()), (5001, "")], "seq long, text string")
    compared, whole = [], ratio.ratio_matches

    def counted(later, earlier, *args, **kwargs):
        compared.append(later.count() * earlier.count())
        return whole(later, earlier, *args, **kwargs)

    monkeypatch.setattr(ratio, "ratio_matches", counted)
    gone = {r.seq for r in ratio.near_copies(ratio.sign(rows), rows).collect()}
    kept = []
    for i, text in copies:
        if not any(difflib.SequenceMatcher(None, text, k).ratio() >= 0.9 for k in kept):
            kept.append(text)
    assert len(gone) == len(copies) - len(kept) and sum(compared) < 100 * len(copies)


def test_scopes_are_curated_and_split_on_their_own(spark):
    rows = [(10 * i + k, "ab"[k], text) for i, (_, text) in enumerate(_typing_errors(12, 140, 6, 1)) for k in (0, 1)]
    rows += [(1000, "c", "short"), (1001, "a", rows[0][2])]
    df = spark.createDataFrame(rows, "seq long, topic string, content string")
    whole = curate(df, scope="topic")
    cards = {r.name: r for r in whole.card.collect()}
    assert cards["c"].num_total == 1 and cards["c"].num_after_dedup == 0 and tuple(cards["c"].splits) == (0, 0, 0)
    for topic in "ab":
        alone = curate(df.where(F.col("topic") == topic))
        assert sorted(alone.dataset.collect()) == sorted(whole.dataset.where(F.col("topic") == topic).collect())
        assert tuple(cards[topic])[2:] == tuple(alone.card.first())[2:]
