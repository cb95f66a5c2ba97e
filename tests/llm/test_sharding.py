"""Uniform shuffles into shards of exact size."""

from __future__ import annotations

from math import comb

import pytest
from pyspark.sql import functions as F

from factorframe.llm import sharding


def test_hypergeometric_follows_its_distribution(spark):
    total, marked, taken = 12, 5, 7
    expected = [comb(marked, k) * comb(total - marked, taken - k) / comb(total, taken) for k in range(6)]
    chances = spark.range(4000).select(((F.col("id") + 0.5) / 4000).alias("chance"))
    drawn = chances.select(sharding.hypergeometric(
        F.lit(float(total)), F.lit(float(marked)), F.lit(float(taken)), F.col("chance")).alias("k"))
    shares = {int(row["k"]): row["count"] / 4000 for row in drawn.groupBy("k").count().collect()}
    for k, share in enumerate(expected):
        assert shares.get(k, 0) == pytest.approx(share, abs=1 / 2000)


def test_matrix_fills_every_shard_and_uses_every_row(spark):
    rows = [3, 0, 40, 1000, 7, 500]
    blocks = spark.createDataFrame([(at * 37, size) for at, size in enumerate(rows)], "block long, rows long")
    sizes = [sum(rows) // 4 + (shard < sum(rows) % 4) for shard in range(4)]
    matrix = {row["block"]: row["taken"] for row in
              sharding.communication_matrix(blocks, sizes, seed=3).collect()}
    assert [sum(matrix[at * 37]) for at in range(len(rows))] == rows
    assert [sum(column) for column in zip(*matrix.values())] == sizes


def test_shards_differ_by_a_row_and_slots_have_no_gaps(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 7)
    # made-up rows: a key that a third of them share, nulls, repeats, and a column to be replaced
    rows = [(None if n % 3 == 0 else n // 2, None if n % 5 == 0 else "x" * n, n) for n in range(301)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    placed = sharding.assign_shards(table, shards=4).collect()
    assert sorted((r["doc_id"] or -1, r["text"] or "") for r in placed) == sorted(
        (r[0] or -1, r[1] or "") for r in rows)
    slots = [sorted(r["slot"] for r in placed if r["shard"] == shard) for shard in range(4)]
    assert slots == [list(range(76)), *[list(range(75))] * 3]
    assert sharding.assign_shards(table.limit(0)).count() == 0
    assert sharding.assign_shards(table.limit(2)).agg(F.countDistinct("shard")).first()[0] == 2


def test_every_row_is_as_likely_in_every_shard(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BLOCK", 50)
    table = spark.range(400)
    together = [0] * 4
    for seed in range(12):
        shard = {r["id"]: r["shard"] for r in sharding.assign_shards(table, 4, seed=100 * seed).collect()}
        for n in range(0, 400, 2):
            together[(shard[n] - shard[n + 1]) % 4] += 1
    # 2400 pairs of neighbours; two of a pair meet in a shard slightly less often than a quarter
    assert all(500 < count < 700 for count in together)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    sharding.write_shards(spark.range(50).withColumnRenamed("id", "doc_id"), f"{tmp_path}/out", shards=3)
    for shard, size in enumerate([17, 17, 16]):
        part = spark.read.parquet(f"{tmp_path}/out/shard={shard}").collect()
        assert [row["slot"] for row in part] == list(range(size))
