"""Hard negatives, compared with a search through all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from factorframe.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<long>"


def all_pairs(rows, anchors, least=30, most=90):
    rows = [r for r in rows if r[1] is not None and r[2] and None not in r[2]]
    out = set()
    for key, label, vector in rows:
        if key not in anchors:
            continue
        scored = sorted(((int(np.dot(vector, other)), -other_key, other_label)
                         for other_key, other_label, other in rows if len(other) == len(vector)), reverse=True)
        positives = [(s, k) for s, k, l in scored if l == label and -k != key][:5]
        for score, positive in positives:
            fits = [(s, -k) for s, k, l in scored if l != label and least * score <= 100 * s <= most * score]
            out |= {(key, -positive, rank, k, score, s) for rank, (s, k) in enumerate(fits[:10], 1)}
    return out


def test_equals_a_search_through_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hn, "SHARD_ROWS", 60)
    monkeypatch.setattr(hn, "ANCHORS_AT_ONCE", 5)
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(4, 12)) * 30
    rows = [(n, int(n % 4), [int(x) for x in centers[(n // 3) % 4] + rng.normal(size=12) * 20]) for n in range(300)]
    # made-up odd rows: missing labels and components, another length, zeros, many equal vectors
    rows += [(300, None, [1] * 12), (301, 1, None), (302, 1, [None] + [2] * 11), (303, 2, [5, 6]),
             (304, 3, [0] * 12), (305, 2, []), *[(310 + n, n % 3, [40] * 12) for n in range(40)]]
    table = spark.createDataFrame(rows, SCHEMA)
    anchors = [n for n in range(0, 350, 10)]
    found = hn.mine_negatives(table, table.where(F.col("vec_id") % 10 == 0)).collect()
    assert {tuple(r) for r in found} == all_pairs(rows, anchors)
    assert len(found) == len(set(found))


def test_intervals_hold_every_product_and_rule_rows_out():
    rng = np.random.default_rng(1)
    for size in (3, 64, 100):
        vectors = np.rint(rng.normal(size=(500, size)) * 40)
        codes, anchor = hn.Codes.of(vectors), np.rint(rng.normal(size=size) * 40)
        low, high = codes.bounds(anchor)
        products = vectors @ anchor
        assert (low <= products).all() and (products <= high).all()
        assert (high - low < 0.5 * np.linalg.norm(anchor) * np.linalg.norm(vectors, axis=1)).mean() > 0.9


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, 1, [1, 2])], SCHEMA)
    assert hn.mine_negatives(table.limit(0), table.limit(0)).count() == 0
    assert hn.mine_negatives(table, table).count() == 0
