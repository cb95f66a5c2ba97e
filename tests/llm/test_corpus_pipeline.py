"""Every stage of the corpus pipeline on small, made-up documents with null, empty,
repeated and very long texts, clashing column names, and without any rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, "
           "score string, copies string, kept_id long, times string")
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def document(doc_id: int | None, text: str | None, lang: str | None = "one", source: str | None = "s") -> tuple:
    return (doc_id, text, lang, source, None, "own", None, 7, "x")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Good texts are words, poor ones are full of signs."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [document(i, prose(i, 60) if i % 3 else "$$ ## ".join(prose(i, 60).split())) for i in range(150)]
    rows += [document(200, None, None, None), document(201, ""), document(202, prose(5, 40_000), None)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)] + [(100, None), (None, 1)],
                          "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def ids(rows) -> list:
    return sorted((row.doc_id for row in rows), key=lambda i: -1 if i is None else i)


def test_poor_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = STAGES["quality classifier"](spark, docs, folder)
    assert kept.columns == docs.columns
    found = ids(kept.where("doc_id < 200").collect())
    assert not [i for i in found if i % 3 == 0]
    assert len(found) >= 97


def test_documents_without_language_go(spark, folder):
    rows = [document(i, prose(i, 30, "abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two")
            for i in range(40)]
    rows += [document(50, None), document(51, ""), document(52, "12 $ 3"), document(53, prose(9, 20, "abcde"), None),
             document(None, prose(10, 20, "vwxyz"), None), rows[1]]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = STAGES["language identification"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept.collect()) == [None, 0, 1, 1, *range(2, 40), 53]


def test_one_of_each_group_stays(spark, folder):
    base = prose(1, 100)
    changed = base.replace(base.split()[50], "new", 1)
    rows = [document(4, base), document(2, changed), document(9, base), document(2, changed), document(3, prose(3, 50)),
            document(5, None), document(6, ""), document(7, None), document(None, "lone words"), document(3, prose(3, 50))]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = STAGES["near duplicates"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept.collect()) == [None, 2, 3, 5, 6, 7]


def test_mix_takes_whole_documents(spark, folder):
    rows = [document(i, prose(i, 10), source=("a", "b", None)[i % 3]) for i in range(90)]
    rows += [document(100, None, source="b"), document(101, "", source="wordless")]
    docs = spark.createDataFrame(rows, COLUMNS)
    mixed = STAGES["source mix"](spark, docs, folder)
    assert mixed.columns == docs.columns
    found = Counter(map(tuple, mixed.collect()))
    assert set(found) <= set(rows) and max(found.values()) == 2
    words = Counter()
    for row, times in found.items():
        words[row[3]] += times * len((row[1] or "").split())
    # 900 words; half as many again are shared 5 : 2 : 5, and no source gives more than twice its own.
    assert words == {"a": pytest.approx(562, abs=10), "b": pytest.approx(225, abs=10),
                     None: pytest.approx(562, abs=10)}


def test_packing_follows_repeats(spark, folder):
    docs = spark.createDataFrame([document(1, "a b"), document(1, "a b"), document(2, None),
                                  document(3, prose(3, 5000))], COLUMNS)
    rows = STAGES["packing"](spark, docs, folder).collect()
    assert Counter(row.doc_id for row in rows if row.piece == 0) == {1: 2, 2: 1, 3: 1}
    assert max(row.offset + row.length for row in rows) <= 2048


@pytest.mark.parametrize("name", STAGES)
def test_no_documents_give_no_rows(spark, folder, name):
    assert STAGES[name](spark, spark.createDataFrame([], COLUMNS), folder).count() == 0


def test_stages_follow_each_other(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    found = {row.doc_id for row in packed}
    assert found and not [i for i in found if i < 200 and i % 3 == 0] and not found & {200, 201}
