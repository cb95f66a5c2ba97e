"""Mixing, packing, language, quality and near-duplicate operators on small,
made-up documents, with null, empty, repeated and very long texts."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from factorframe.llm.batches import keep_rows
from factorframe.llm import language, mixing, packing, quality, text_links, text_scores
from factorframe.llm import context_tree as tree

SCHEMA = "doc_id long, text string, source string"


def prose(seed: int, words: int, letters: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(words))


def test_mix_meets_targets_and_repeats(spark):
    sizes = {"a": 30, "b": 200, None: 100}
    rows = [(i, prose(i, 5 + i % 9), source) for i, source in enumerate(
        s for s, n in sizes.items() for _ in range(n))] + [(999, None, "a"), (998, "", "empty")]
    docs = spark.createDataFrame(rows, SCHEMA)
    counted = docs.select(docs["doc_id"].alias("key"), "source",
                          mixing.word_count(docs["text"]).alias("size"))
    plan = mixing.plan_copies(counted)
    found = plan.toPandas().fillna({"source": "(null)"})
    size = found.groupby("source")["size"].sum().to_dict()
    total = sum(size.values())
    weight = {"a": 5.0, "b": 2.0, "empty": 1.0}
    open_, target = {k: weight.get(k, 5.0) for k in size}, {}
    while True:  # hand back what exceeds a limit until nothing does
        left = 1.5 * total - sum(target.values())
        over = [k for k, w in open_.items() if left * w / sum(open_.values()) > 2 * size[k]]
        if not over:
            break
        for k in over:
            target[k] = 2 * size[k]
            del open_[k]
    target |= {k: left * w / sum(open_.values()) for k, w in open_.items()}
    for name, group in found.groupby("source"):
        assert group.target.iloc[0] == pytest.approx(target[name])
        assert abs((group["size"] * group.copies).sum() - target[name]) <= 14
    assert found.copies.max() <= 2
    assert sorted(map(str, plan.collect())) == sorted(map(str, mixing.plan_copies(counted).collect()))


def test_mix_keeps_columns_and_takes_no_rows(spark):
    docs = spark.createDataFrame([(i, prose(i, 9), "s", i) for i in range(20)],
                                 SCHEMA + ", copies long")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in mixed.collect() if r.copies != r.doc_id} == set()
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_packing_keeps_every_token(spark):
    from tokenizers import Tokenizer
    texts = [None, "", "It's A-B, c.d. Über 12,5 \u00a0x\u0301.", prose(1, 3000), prose(2, 30), prose(2, 30),
             *[prose(i, 40 * i) for i in range(3, 12)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack_documents(docs, capacity=512).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for doc_id, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = rows[rows.doc_id == doc_id].sort_values("piece")
        assert pieces.start.tolist() == list(range(0, len(ids), 512))
        assert pieces.ids_crc32.tolist() == [zlib.crc32(ids[a:a + 512].tobytes()) for a in pieces.start]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum().tolist()[:-1]]
        assert sequence.length.sum() <= 512
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_packing_needs_few_sequences():
    lengths = np.random.default_rng(3).integers(1, 900, 5000)
    sequence, _ = packing.fit_pieces(lengths, 1000)
    assert len(set(sequence.tolist())) <= 1.02 * lengths.sum() / 1000


def test_language_of_held_out_texts(spark):
    rows = [(i, prose(i, 40, "abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two")
            for i in range(60)]
    model = language.fit_language_model(spark.createDataFrame(rows, "id long, text string, lang string"))
    asked = [(1, prose(901, 9, "abcde"), "x"), (2, prose(902, 9, "vwxyz"), "y"), (3, None, "z"),
             (4, "12 !?", "z"), (5, "", None)]
    docs = spark.createDataFrame(asked, "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert [found[i].lang_pred for i in range(1, 6)] == ["one", "two", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    assert [r.doc_id for r in language.keep_identified(docs, model).orderBy("doc_id").collect()] == [1, 2]
    nothing = language.fit_language_model(docs.limit(0).withColumnRenamed("score", "lang"))
    assert nothing.predict("words")[0] == "und"


def test_language_scores_equal_plain_sums(spark):
    rows = [(prose(i, 30, "abcdef" if i % 2 else "defghi"), "one" if i % 2 else "two") for i in range(40)]
    model = language.fit_language_model(spark.createDataFrame(rows, "text string, lang string"))
    seen: dict[int, dict[str, Counter]] = {n: {"one": Counter(), "two": Counter()} for n in range(6)}
    for text, name in rows:
        for word in text.split():
            seen[0][name][word] += 1
            for n in range(1, 6):
                seen[n][name].update(f"<{word}>"[i:i + n] for i in range(len(word) + 3 - n))
    known = {n: {t for t in {*both["one"], *both["two"]} if both["one"][t] + both["two"][t] >= 3}
             for n, both in seen.items()}

    def log_share(term: str, n: int, name: str) -> float:
        return math.log((seen[n][name][term] + 0.5) / sum(seen[n][name][t] + 0.5 for t in known[n]))

    def word_score(word: str, name: str) -> float:
        if word in known[0]:
            return log_share(word, 0, name)
        for n in range(5, 0, -1):
            parts = [f"<{word}>"[i:i + n] for i in range(len(word) + 3 - n)]
            if parts := [part for part in parts if part in known[n]]:
                return sum(log_share(part, n, name) for part in parts) / len(parts)
        return 0.0

    for text in [rows[0][0], "zzz", "abzz Defzzz", "ab ef gh hi", prose(77, 3, "defg"), prose(78, 2, "cdefgh")]:
        one, two = (sum(word_score(word, name) for word in text.lower().split()) for name in ("one", "two"))
        best, score = model.predict(text)
        assert best == ("one" if one >= two else "two")
        assert score == pytest.approx(1 / (1 + math.exp(-abs(one - two))))


def test_quality_weights_equal_a_direct_fit(spark):
    rows = [(i, prose(i, 10 + i % 50, "abC1$"[: 2 + i % 4])) for i in range(120)]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string")).repartition(7)
    labels = spark.createDataFrame([(i, int(i % 4 > 1)) for i in range(120)], "doc_id long, quality int")
    model = quality.fit_quality_model(measured, labels, count=20)
    statistics = np.array([quality.text_statistics(text) for _, text in rows])
    assert model.features.center == pytest.approx(statistics.mean(axis=0))
    x, y = model.features(statistics), np.array([i % 4 > 1 for i in range(120)], float)
    # Ridge regression as least squares with one more row for each held-back weight.
    held = np.diag([1.0] * 20 + [1e-3])
    direct = np.linalg.lstsq(np.vstack([x, held]), np.concatenate([y, np.zeros(21)]), rcond=None)[0]
    assert model.weights == pytest.approx(direct, abs=1e-6)


def test_calibration_is_the_best_rising_fit():
    draw = np.random.default_rng(4)
    scores, labels, rows = np.arange(40.0), draw.random(40), draw.integers(1, 9, 40).astype(float)
    steps, chances = quality.isotonic(scores, labels, rows)
    mean = [[np.average(labels[a:b + 1], weights=rows[a:b + 1]) if a <= b else 0 for b in range(40)]
            for a in range(40)]
    best = [max(min(mean[a][b] for b in range(i, 40)) for a in range(i + 1)) for i in range(40)]
    assert chances == pytest.approx(np.unique(np.round(best, 12)))
    assert (np.diff(steps) > 0).all()


def test_quality_separates_held_out_texts(spark):
    rows = [(i, prose(i, 60) if i % 3 else "$$ ## ".join(prose(i, 60).split())) for i in range(240)]
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)] + [(161, None)],
                                   "doc_id long, quality int")
    measured = quality.measure(docs)
    model = quality.fit_quality_model(measured, labels)
    found = {r.doc_id: r for r in quality.score_quality(measured, model).collect()}
    assert len(found) == 242 and all(0 <= r.score <= 1 for r in found.values())
    assert np.mean([found[i].predicted == (i % 3 > 0) for i in range(160, 240)]) > 0.95
    assert quality.fit_quality_model(measured, labels.limit(0))(np.zeros((1, quality.STATISTICS))) == 1


def test_near_duplicates_equal_all_pairs(spark):
    base = [prose(i, 80) for i in range(6)]
    texts = [None, "", "two words", "Two  WORDS", *base, base[0], base[0].upper()]
    for i in range(30):  # made-up near copies: one or more words changed
        words = base[i % 3].split()
        for at in range(0, 1 + i % 4):
            words[(7 * i + 20 * at) % 80] = f"new{i}{at}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(text_links.ngrams(text, 5).tolist()) for text in texts]
    linked = {i: {j for j in range(len(texts)) if i != j and sets[i] and
                  len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in range(len(texts))}
    group = {i: i for i in linked}
    for _ in linked:
        group = {i: min([group[i], *[group[j] for j in linked[i]]]) for i in linked}
    found = text_links.link_texts(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in found} == {
        i: (group[i], len(linked[i])) for i in linked}
    assert text_links.link_texts(docs.limit(0)).count() == 0


def test_scores_equal_one_tree_over_all_texts(spark):
    texts = [None, "", "A b  a", *[prose(i, 30) for i in range(20)]]
    rows = [(i, text, i % 4 != 0) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, training boolean")
    grams = [tree.text_grams(text_scores.normal(text), text_scores.DEPTH) for text in texts]
    keys = np.unique(np.concatenate(grams))
    counts = np.zeros(len(keys))
    for (_, _, training), own in zip(rows, grams):
        np.add.at(counts, np.searchsorted(keys, own), training)
    ones, _, _ = tree.mix_subtrees(keys, counts, text_scores.DEPTH, 0)
    logs = tree.byte_log10(ones, keys & 0xFF)
    words = [[*text_scores.normal(text).split(), b" "] for text in texts]
    seen = [word for (_, _, training), own in zip(rows, words) if training for word in own]
    for r in text_scores.score_texts(docs).collect():
        assert r.score == pytest.approx(logs[np.searchsorted(keys, grams[r.doc_id])].sum(), rel=1e-5)
        own = [seen.count(word) for word in words[r.doc_id]]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in own), len(seen))
        assert r.base_score == pytest.approx(sum(np.log10((c + 1) / (len(seen) + len(set(seen)) + 1))
                                                 for c in own))
    assert text_scores.score_texts(docs.limit(0)).count() == 0


def test_context_tree_predicts_a_distribution():
    grams, counts = np.unique(tree.text_grams(b"abracadabra", 3), return_counts=True)
    context = grams[5] >> 8 << 8
    every = np.union1d(grams, context | np.arange(256))
    known = np.zeros(len(every))
    known[np.searchsorted(every, grams)] = counts
    ones, _, _ = tree.mix_subtrees(every, known, 3, 0)
    logs = tree.byte_log10(ones, every & 0xFF)
    assert (10 ** logs[(every >> 8 << 8) == context]).sum() == pytest.approx(1)


def test_filter_keeps_whole_rows(spark):
    rows = [(1, "a", None), (2, None, "x"), (3, "", "x"), (4, "long", "y"), (4, "long", "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, is_wanted string")
    kept = keep_rows(documents, lambda text: text is None or len(text) > 1)
    assert kept.columns == documents.columns
    assert sorted(map(tuple, kept.collect())) == [rows[1], rows[3], rows[4]]
    assert keep_rows(documents.limit(0), lambda text: True).count() == 0
