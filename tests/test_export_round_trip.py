"""Export jobs read their files back; the rows must equal what was exported."""

import os
from collections import Counter

import pytest

from textsieve.plans import curation, exports

DETAILED = ("url", "title", "content", "score", "source")


def _bag(rows, cols):
    return Counter(tuple(r[c] for c in cols) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("delimiter", [",", "\t", ";"])
def test_csv_export_round_trip(spark, data_dir, folder, delimiter):
    root = os.path.join(data_dir, folder)
    want = _bag(exports.project_detailed(spark, root).collect(), DETAILED)
    assert _bag(exports.csv_export(spark, root, delimiter).collect(), DETAILED) == want


def test_csv_export_bom_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    want = _bag(exports.project_detailed(spark, root).collect(), DETAILED)
    assert _bag(exports.csv_export_bom(spark, root).collect(), DETAILED) == want


def test_split_exports_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    dataset = curation.curate_records(spark, root).collect()
    full = ("seq", "url", "title", "content", "score", "scraped_at", "split")
    assert _bag(exports.jsonl_split_sink(spark, root).collect(), full) == _bag(dataset, full)
    assert _bag(exports.export_dataset_parquet(spark, root).collect(), full) == _bag(dataset, full)

    by_seq = {r.seq: r for r in dataset}
    detailed = {r.seq: {**r.asDict(), "content": by_seq[r.seq].content}
                for r in exports.project_detailed(spark, root).collect() if r.seq in by_seq}
    want = Counter((by_seq[s].split, *(detailed[s][c] for c in DETAILED)) for s in by_seq)
    rows = exports.csv_export_splits(spark, root).collect()
    assert _bag(rows, ("split", *DETAILED)) == want
    for split in {r.split for r in rows}:
        indexes = sorted(r["index"] for r in rows if r.split == split)
        assert indexes == list(range(len(indexes)))
    order = {}
    for s in sorted(by_seq):
        order.setdefault(by_seq[s].split, []).append(tuple(detailed[s][c] for c in DETAILED))
    for r in rows:
        assert order[r.split][r["index"]] == tuple(r[c] for c in DETAILED)
