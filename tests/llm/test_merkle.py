"""Merkle trees over groups of rows, compared with trees built in one piece."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from factorframe.llm import merkle


def hashed(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def whole_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and each leaf's siblings from the bottom up."""
    beside: list[list[str]] = [[] for _ in leaves]
    nodes = [(leaf, [at]) for at, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[at:at + 2] for at in range(0, len(nodes), 2)]
        for run in runs:
            for number, (_, below) in enumerate(run):
                for leaf in below:
                    beside[leaf] += [node for other, (node, _) in enumerate(run) if other != number]
        nodes = [(hashed(*[node for node, _ in run]), sum((below for _, below in run), [])) for run in runs]
    return nodes[0][0], beside


@pytest.mark.parametrize("levels", [1, 2, 12])
def test_trees_equal_trees_built_in_one_piece(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    # made-up rows: groups of one, of odd sizes and without a name, and a repeated key
    rows = [(n, group, hashed(group or "", str(n))) for group, count in
            [(None, 5), ("", 1), ("de", 2), ("en", 37), ("z", 1), ("é", 9)] for n in range(count)]
    rows.append((3, "en", hashed("again")))
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    changed = F.when(F.col("doc_id") % 4 == 1, F.sha2(F.col("leaf").cast("binary"), 256)).otherwise(F.col("leaf"))
    found = {(r["lang"], r["doc_id"], r["leaf"]): r for r in
             merkle.check_rows(table.withColumn("present", changed).repartition(5)).collect()}
    assert len(found) == len(rows)

    groups = sorted({row[1] for row in rows}, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((row[0], row[2]) for row in rows if row[1] == g) for g in groups}
    roots = {g: whole_tree([leaf for _, leaf in trees[g]]) for g in groups}
    root, above = whole_tree([roots[g][0] for g in groups])
    for at, group in enumerate(groups):
        for place, (key, leaf) in enumerate(trees[group]):
            row = found[group, key, leaf]
            assert (row["subroot"], row["root"]) == (roots[group][0], root)
            assert row["proof_sha256"] == hashed(*roots[group][1][place], *above[at])
            assert row["verified"] == (key % 4 != 1) == (row["folded_root"] == root)
    # one changed leaf gives the root of a tree built with it
    key, leaf = trees["en"][1]
    new = [hashed(leaf) if at == 1 else other for at, (_, other) in enumerate(trees["en"])]
    tops = [whole_tree(new)[0] if g == "en" else roots[g][0] for g in groups]
    assert found["en", key, leaf]["folded_root"] == whole_tree(tops)[0]


def test_single_row_and_empty_table(spark):
    table = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, leaf string").withColumn("present", F.col("leaf"))
    row = merkle.check_rows(table).first()
    assert (row["subroot"], row["root"], row["folded_root"], row["verified"]) == ("a", "a", "a", True)
    assert row["proof_sha256"] == hashed("")
    assert merkle.check_rows(table.limit(0)).count() == 0


def test_digest_tells_values_and_nulls_apart(spark):
    row = spark.createDataFrame([(12, None, "é-")], "a long, b string, c string").select(
        merkle.row_digest([F.col("a"), F.col("b"), F.col("c")]).alias("d")).first()
    assert row["d"] == hashed("2:12", "-", "3:é-")
