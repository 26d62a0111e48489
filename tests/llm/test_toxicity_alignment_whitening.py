"""Toxicity scores, token alignment and whitening against plain Python and held-out labels."""

import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from textsieve.llm import jobs, token_alignment, toxicity, whitening
from textsieve.sources.tables import table

COLUMNS = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def told(spark, data_dir):
    """Sample documents, and made-up rows: nulls, blanks, repeated rows, signs that tokenizers change, long runs of one letter."""
    found = table(spark, os.path.join(data_dir, "odd"), "documents").select("doc_id", "text").limit(150).collect()
    odd = [
        (-1, None), (-2, ""), (-3, " "), (-4, "a"), (-5, "x" * 3001), (-6, "<|endoftext|> <s> ▁ b"), (-7, "你好\U0001f600\x00\r\n\t ok"),
        (-8, "one two"), (-8, "one two"), (-9, "\n\n  \n ab   cd"), (-10, "0123456789" * 40), (-11, "b▁"), (-12, "ab" * 2000 + "é"),
    ]
    return [*map(tuple, found), *odd]


@pytest.fixture(scope="module")
def docs(spark, told):
    return spark.createDataFrame([(*r, "x") for r in told], COLUMNS)


def test_aligned_tokens_equal_a_walk_over_offsets(docs, told):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_file, b_file = jobs.tokenizer_file("byte_bpe_50k.json"), jobs.tokenizer_file("piece_bpe_32k.model")
    first, second = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    first.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def tokens(text):
        whole = (" " + (text or "")).encode()
        a = [(i, len(bytes(byte_of[c] for c in first.id_to_token(i)))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = []
        for i in second.encode(text or ""):
            piece = second.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()))
        same = text and b"".join(x for _, x in b) == whole and sum(n for _, n in a) == len(whole)
        return (a, [(i, len(x)) for i, x in b]) if same else ([], [])

    groups, links, counts = [], [], Counter()
    for _, text in told:
        a, b = tokens(text)
        ends = [set(np.cumsum([n for _, n in side]).tolist()) for side in (a, b)]
        cuts, found = sorted(ends[0] & ends[1]), []
        for side in (a, b):
            parts, at = [[] for _ in cuts], 0
            for i, n in side:
                parts[np.searchsorted(cuts, at, "right")].append(i)
                at += n
            found.append(parts)
        groups.append(list(zip(*found, strict=True)))
        links.append([(i, j) for x, y in groups[-1] for i in x for j in y])
        counts.update(set(links[-1]))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    expected = []
    for (doc_id, _), own, pairs in zip(told, groups, links, strict=True):
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in own)
        expected.append((
            doc_id, sum(len(x) for x, _ in own), sum(len(y) for _, y in own), len(own), len(pairs),
            sum(counts[p] == highest[p[0]] for p in pairs), sum(counts[p] for p in pairs),
            hashlib.sha256(written.encode()).hexdigest() if written else "", written,
        ))
    got, translation = token_alignment.align_tokens(docs, a_file, b_file)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert {(r.a_id, r.b_id): (r.documents, r.best) for r in translation.collect()} == {p: (n, n == highest[p[0]]) for p, n in counts.items()}
    assert {x[0] for x in expected if not x[1] and x[0] < 0} == {-1, -2, -6, -11}  # null, empty, and the sign that B writes for a space
    nothing, _ = token_alignment.align_tokens(docs.limit(0), a_file, b_file, with_groups=False)
    assert nothing.count() == 0


def test_toxicity_of_held_out_documents(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    truth = {r.doc_id: r.toxic for r in table(spark, root, "labels").where("toxic is not null").collect()}
    scored = jobs.toxic_documents(spark, root).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and r.predicted == (r.score >= 0.5) for r in scored)
    judged = [(truth[r.doc_id], r) for r in scored if r.held_out and r.doc_id in truth]
    toxic, clean = ([r for t, r in judged if t == label] for label in (1, 0))
    assert sum(r.predicted for r in toxic) >= 0.75 * len(toxic) and sum(r.predicted for r in clean) <= 0.01 * len(clean)
    assert np.mean([x.score > y.score for x in toxic for y in clean]) > 0.95


def test_toxicity_learns_word_pairs_and_survives_odd_tables(spark, docs):
    # Insults made up for the test; only the pair tells, not its words.
    told = [(i, f"thing {i} you total {'muppet' if i % 2 else 'friend'}" if i % 3 else f"{'friend' if i % 2 else 'muppet'} show {i}", i) for i in range(600)]
    rows = spark.createDataFrame(told, "doc_id long, text string, label int")
    labels = spark.createDataFrame([(i, int("total muppet" in t)) for i, t, _ in told] + [(5, None), (10**6, 1)], "doc_id long, toxic int")
    weights = toxicity.learn_toxicity(rows, labels)
    fresh = spark.createDataFrame([(1, "YOU total-muppet!"), (2, "you total friend"), (3, None), (4, ""), (4, "")], "doc_id long, text string")
    got = toxicity.score_toxicity(fresh, weights).collect()
    scores = {r.doc_id: r.score for r in got}
    assert len(got) == 5 and scores[1] > 0.5 > scores[2] and scores[3] == scores[4]
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0
    assert len(weights.places) < 200


def test_whitened_embeddings_equal_an_eigenvalue_solver(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    vectors = {r.vec_id: r.embedding for r in table(spark, root, "embeddings").collect()}
    kept = {i: [math.floor(1024 * c) + 100000 for c in v] for i, v in vectors.items() if v and all(c is not None and math.isfinite(c) for c in v)}
    x = np.array(list(kept.values()))
    sums = x.sum(0)
    values, directions = np.linalg.eigh(np.cov((x - 100000).T, bias=True))
    expected = dict(zip(kept, (x - x.mean(0)) @ directions[:, ::-1][:, :8] / np.sqrt(values[::-1][:8]), strict=True))
    got = defaultdict(dict)
    for r in jobs.whitened_embeddings(spark, root).collect():
        got[r.vec_id][r.component] = r
    assert got.keys() == kept.keys() and all(sorted(rows) == list(range(1, 9)) for rows in got.values())
    signs = [1 if got[next(iter(kept))][k + 1].whitened * expected[next(iter(kept))][k] > 0 else -1 for k in range(8)]
    for i, rows in got.items():
        for k, r in rows.items():
            assert r.n == len(kept) and r.deviation == sum((len(kept) * int(a) - int(s)) ** 2 for a, s in zip(kept[i], sums, strict=True))
            assert abs(r.whitened * signs[k - 1] - expected[i][k - 1]) < 1e-8
            assert abs(r.explained / (values[-k] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-9


def test_whitening_of_odd_vectors(spark):
    told = [
        (1, [1e9, 2e9, 3.0]), (2, [2e9, 4e9, 1e9]), (3, [3e9, 6e9, -1e9]), (3, [3e9, 6e9, -1e9]), (4, None), (5, [1.0, None, 2.0]),
        (6, [float("nan"), 1.0, 1.0]), (7, [float("inf"), 1.0, 1.0]), (8, [1e300, 0.0, 0.0]), (9, [1.0]), (10, []),
    ]
    vectors = spark.createDataFrame(told, "vec_id long, embedding array<double>")
    fit = whitening.fit_whitening(vectors)
    assert fit.n == 4 and fit.components.shape == (3, 2)  # the second entry is twice the first
    got = whitening.whiten(vectors, fit).collect()
    assert sorted(r.vec_id for r in got) == [1, 2, 3, 3] and all(len(r.whitened) == 2 for r in got)
    exact = [sum((4 * int(1024 * v[k]) - sum(int(1024 * u[1][k]) for u in told[:4])) ** 2 for k in range(3)) for _, v in told[:4]]
    assert max(exact) > 2**63 and [r.deviation for r in sorted(got)] == [x if x < 2**63 else None for x in exact]
    assert whitening.identity_error(whitening.whiten(vectors, fit), 2) < 1e-6
    for nothing in (vectors.limit(0), vectors.where("vec_id = 1")):
        fit = whitening.fit_whitening(nothing)
        assert fit.components.shape[1] == 0 and all(r.whitened == [] for r in whitening.whiten(nothing, fit).collect())


@pytest.mark.parametrize("rank", [1, 5, 7])
def test_factor_and_rotation_give_back_the_matrix(rank):
    parts = np.random.default_rng(rank).normal(size=(7, rank)) * 3.0 ** np.arange(rank)
    matrix = parts @ parts.T
    factor = whitening.pivoted_cholesky(matrix)
    turned = whitening.orthogonal_columns(factor)
    assert factor.shape == (7, rank) and np.allclose(factor @ factor.T, matrix) and np.allclose(turned @ turned.T, matrix)
    lengths = np.sort((turned**2).sum(0))[::-1]
    assert np.allclose(lengths[:rank], np.linalg.eigvalsh(matrix)[::-1][:rank])
