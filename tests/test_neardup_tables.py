"""Near-duplicate jobs on real tables against brute-force Python over all pairs."""

import difflib
import itertools
import os

import pytest

from textsieve.plans import curation


def _population(spark, root):
    return sorted((r.seq, r.text) for r in curation.dedup_population(curation._records(spark, root))
                  .select("seq", "text").collect())


def _greedy(rows, edges):
    later = {}
    for a, b in edges:
        later.setdefault(a, set()).add(b)
    dropped, kept = set(), []
    for seq, _ in rows:
        if seq in dropped:
            continue
        kept.append(seq)
        dropped |= later.get(seq, set())
    return kept


@pytest.fixture(scope="module")
def small(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    return root, _population(spark, root)


def test_ratio_pairs_and_survivors_equal_brute_force(spark, small):
    root, rows = small
    truth = set()
    for (sa, ta), (sb, tb) in itertools.combinations(rows, 2):
        if 2 * min(len(ta), len(tb)) / (len(ta) + len(tb)) < 0.9:
            continue
        if difflib.SequenceMatcher(None, tb, ta).ratio() >= 0.9:
            truth.add((sa, sb))
    got = {(r.earlier_seq, r.later_seq) for r in curation.near_dup_pairs(spark, root).collect()}
    assert got == truth
    kept = sorted(r.seq for r in curation.fuzzy_dedup(spark, root).collect())
    assert kept == sorted(_greedy(rows, truth))


def _shingles(t):
    w = t.split(" ")
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)} if t and len(w) >= 3 else set()


def test_jaccard_survivors_equal_brute_force(spark, small):
    root, rows = small
    sh = {s: _shingles(t) for s, t in rows}
    truth = {(a, b) for (a, _), (b, _) in itertools.combinations(rows, 2)
             if sh[a] and sh[b] and len(sh[a] & sh[b]) / len(sh[a] | sh[b]) >= 0.5}
    kept = sorted(r.seq for r in curation.fuzzy_dedup_jaccard(spark, root).collect())
    assert kept == sorted(_greedy(rows, truth))


def test_approx_pairs_recall(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    exact = {(r.earlier_seq, r.later_seq): r.jaccard for r in curation.near_dup_pairs_jaccard(spark, root).collect()}
    approx = {(r.earlier_seq, r.later_seq): r.jaccard for r in curation.approx_near_dup_pairs(spark, root).collect()}
    assert set(approx) <= set(exact)
    assert all(approx[k] == exact[k] for k in approx)
    strong = {k for k, j in exact.items() if j >= 0.65}
    assert len(strong & set(approx)) >= 0.99 * len(strong)
    assert len(approx) >= 0.9 * len(exact)


def test_curation_card_is_consistent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    card = curation.dataset_card(spark, root).first()
    counts = curation.curation_counts(spark, root).first()
    assert card.num_total == counts.total and card.num_after_filter == counts.after_filter
    assert card.num_after_dedup <= counts.after_exact
    n = card.num_after_dedup
    assert tuple(card.splits) == (n * 8 // 10, n // 10, n - n * 8 // 10 - n // 10)
