"""Scoring texts with a context tree learned from the corpus.

The counts behind the model grow with the corpus, so no task and not the driver
ever holds them all.  Texts are dealt into chunks; each chunk lists the distinct
grams (a byte and those before it) and words that it contains, with their counts
in training texts.  The lists are cut by context, and one task per part sums them
over all chunks, mixes the estimates of the tree's depths, and answers every
chunk with the probabilities for its own list.  Only the tree's two topmost
levels, whose size is bounded, pass through the driver.

Both the model and the word counts see a text as its lower-cased words, separated
by single spaces, and an end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm import context_tree as tree
from factorframe.llm.batches import kept, values
from factorframe.llm.text_links import WordHashes, mixed
from factorframe.session import cut_lineage

DEPTH = 5
TOP = 2  # context bytes that one part's grams share; the levels above join all parts
CHUNK_BYTES = 4_000_000
DOCUMENTS_PER_PART = 4_000
WORDS_KEPT = 300_000
END_WORD = " "  # counted at the end of every text; no word contains white space
TEXTS, GRAMS, WORDS = 0, 1, 2


def packed(numbers: np.ndarray) -> bytes:
    """Ascending 64-bit numbers in few bytes."""
    steps = np.diff(numbers.view(np.uint64), prepend=np.uint64(0))
    return zstandard.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(columns.T).view(np.uint64).ravel(), dtype=np.uint64)


def normal(text: str | None) -> bytes:
    """A text as its words: A-Z in lower case, one space between."""
    return b" ".join((text or "").encode().lower().split())


def word_keys(text: bytes) -> np.ndarray:
    """64-bit hashes of the text's words and its end."""
    known = kept(WordHashes)
    words = text.decode().split(" ") if text else []
    return np.fromiter(map(known.__getitem__, [*words, END_WORD]), np.uint64, len(words) + 1)


class Chunk:
    """The distinct grams and words of some texts, and where each text has them."""

    def __init__(self, texts: list[bytes]):
        if len(kept(WordHashes)) > WORDS_KEPT:
            kept(WordHashes).clear()
        grams = [tree.text_grams(text, DEPTH) for text in texts]
        words = [word_keys(text) for text in texts]
        self.starts = {GRAMS: np.cumsum([0, *map(len, grams)]), WORDS: np.cumsum([0, *map(len, words)])}
        self.keys, self.places = {}, {}
        for kind, found in ((GRAMS, grams), (WORDS, words)):
            self.keys[kind], self.places[kind] = np.unique(np.concatenate(found), return_inverse=True)

    def parts(self, kind: int, count: int) -> np.ndarray:
        """The part that sums each key: by context for grams, by hash for words."""
        keys = self.keys[kind]
        if kind == GRAMS:
            keys = mixed((keys >> (8 * (DEPTH + 1 - TOP))).astype(np.uint64) + np.uint64(1))
        return (keys % np.uint64(count)).astype(np.int64)

    def counts(self, kind: int, training: np.ndarray) -> np.ndarray:
        """How often each key occurs in the training texts."""
        weights = np.repeat(training, np.diff(self.starts[kind]))
        return np.bincount(self.places[kind], weights=weights, minlength=len(self.keys[kind]))

    def sums(self, kind: int, of_keys: np.ndarray) -> np.ndarray:
        """A number for each key, summed over every text."""
        return np.add.reduceat(of_keys[self.places[kind]], self.starts[kind][:-1])


LIST_SCHEMA = "chunk long, kind int, part int, keys binary, counts binary"


def _chunk_lists(documents: DataFrame, parts: int) -> DataFrame:
    """The texts of every chunk and the lists of their grams and words."""
    schema = pa.schema({"chunk": pa.int64(), "kind": pa.int32(), "part": pa.int32(),
                        "keys": pa.binary(), "counts": pa.binary()})

    def rows(ids: list[int], training: list[bool], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        number = int(np.random.default_rng().integers(1 << 62))  # a retried task writes new ones
        header = np.array([ids, training], np.int64)
        out = [(number, TEXTS, 0, zstandard.compress(b"\n".join(texts), 3), header.tobytes())]
        chunk = Chunk(texts)
        for kind in (GRAMS, WORDS):
            part, counts = chunk.parts(kind, parts), chunk.counts(kind, np.array(training))
            for p in np.unique(part):
                at = part == p
                out.append((number, kind, int(p), packed(chunk.keys[kind][at]),
                            zstandard.compress(counts[at].astype(np.uint32).tobytes(), 1)))
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in
                                          zip(zip(*out), schema)], schema=schema)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for batch in batches:
            for doc_id, training, text in zip(batch.column(0).to_pylist(),
                                              batch.column(1).to_pylist(), values(batch.column(2))):
                words = normal(text)
                if held[0] and size + len(words) > CHUNK_BYTES:
                    yield from rows(*held)
                    held, size = ([], [], []), 0
                for column, value in zip(held, (doc_id, bool(training), words)):
                    column.append(value)
                size += len(words) + 1
        if held[0]:
            yield from rows(*held)

    return documents.select(F.col("doc_id").cast("long"), "training", "text").mapInArrow(
        gather, LIST_SCHEMA)


def _summed(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys of a part, their counts over all chunks, and for each row of
    the part where its keys are among them."""
    lists = [unpacked(row.as_py()) for row in group["keys"]]
    counts = np.concatenate([np.frombuffer(zstandard.decompress(row.as_py()), np.uint32)
                             for row in group["counts"]])
    keys, places = np.unique(np.concatenate(lists), return_inverse=True)
    return (keys, np.bincount(places, weights=counts, minlength=len(keys)), places,
            np.cumsum([0, *map(len, lists)]))


def _top_of_tree(lists: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How the tree's levels above ``TOP`` mix with those below: a decision after
    context byte c has probability ``base[c] + share[c] * below``."""
    def climb(group: pa.Table) -> pa.Table:
        keys, counts, _, _ = _summed(group)
        _, nodes, sums = tree.mix_subtrees(keys.astype(np.int64), counts, DEPTH, TOP)
        # One byte of context and the decision remain: (c1, c2, decision) -> (c1, decision).
        above, place = np.unique((nodes >> 16 << 8) | (nodes & 0xFF), return_inverse=True)
        return pa.table({"node": above, **{name: np.bincount(place, weights=column) for name, column
                                           in zip(("zeros", "ones", "evidence"), sums)}})

    rows = (lists.where(F.col("kind") == GRAMS).select("part", "keys", "counts").groupBy("part")
            .applyInArrow(climb, "node long, zeros double, ones double, evidence double")
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "evidence")])
            .toArrow())  # at most 256 * 255 rows
    zeros, ones, below = np.zeros((3, 256, 256))
    node = rows["node"].to_numpy()
    for table, name in ((zeros, "zeros"), (ones, "ones"), (below, "evidence")):
        table[node >> 8, node & 0xFF] = rows[name].to_numpy()
    evidence, own, estimate = tree.weigh(zeros, ones, below)
    present = np.zeros((256, 256), bool)
    present[node >> 8, node & 0xFF] = True
    _, root_own, root_estimate = tree.weigh(zeros.sum(axis=0), ones.sum(axis=0),
                                            np.where(present, evidence, 0).sum(axis=0))
    return root_own * root_estimate + (1 - root_own) * own * estimate, (1 - root_own) * (1 - own)


def _answers(lists: DataFrame, base: np.ndarray, share: np.ndarray) -> DataFrame:
    """For every chunk's lists, in their order: log10 probabilities of its grams
    and training counts of its words.  ``total`` and ``distinct`` describe a
    part's training words, once per part."""
    shared = lists.sparkSession.sparkContext.broadcast((base, share))

    def answer(group: pa.Table) -> pa.Table:
        keys, counts, places, starts = _summed(group)
        kind = group["kind"][0].as_py()
        if kind == GRAMS:
            keys = keys.astype(np.int64)
            below, _, _ = tree.mix_subtrees(keys, counts, DEPTH, TOP)
            coded = keys & 0xFF
            at = ((keys >> (8 * DEPTH)) & 0xFF)[:, None], tree.decision_keys(coded)
            base, share = shared.value
            found = tree.byte_log10(base[at] + share[at] * below, coded).astype(np.float32)
        else:
            found = counts.astype(np.uint32)
        rows = len(group)
        once = np.arange(rows) == 0
        words = once * (kind == WORDS)
        return pa.table({
            "chunk": group["chunk"], "kind": group["kind"], "part": group["part"],
            "found": pa.array([zstandard.compress(found[places[a:b]].tobytes(), 1)
                               for a, b in zip(starts, starts[1:])], pa.binary()),
            "total": words * int(counts.sum()), "distinct": words * int((counts > 0).sum())})

    return (lists.where(F.col("kind") != TEXTS).groupBy("kind", "part").applyInArrow(
        answer, "chunk long, kind int, part int, found binary, total long, distinct long"))


def score_texts(documents: DataFrame) -> DataFrame:
    """Score ``text`` of every row, learning from rows where ``training`` is true.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (those that
    occur in training), ``train_tokens``, ``base_score`` and ``score``: the log10
    probability of the text's words under smoothed word frequencies and of its
    bytes under the context tree.  Null texts are empty; an empty text is its end
    alone.  Without training rows nothing is known and every decision is even.
    Repeated rows are scored, and learned from, each on its own.
    """
    parts = max(1, -(-documents.count() // DOCUMENTS_PER_PART))
    lists = cut_lineage(_chunk_lists(documents, parts), "lists")
    answers = cut_lineage(_answers(lists, *_top_of_tree(lists)), "answers")
    totals = answers.agg(F.sum("total").alias("total"), F.sum("distinct").alias("distinct")).first()
    total, distinct = totals.total or 0, totals.distinct or 0

    def score(group: pa.Table) -> pa.Table:
        kinds, order = group["kind"].to_numpy(), group["part"].to_numpy()
        texts = int(np.flatnonzero(kinds == TEXTS)[0])
        ids = np.frombuffer(group["counts"][texts].as_py(), np.int64).reshape(2, -1)[0]
        chunk = Chunk(zstandard.decompress(group["found"][texts].as_py()).split(b"\n"))
        of_keys = {}
        for kind, number in ((GRAMS, np.float32), (WORDS, np.uint32)):
            rows = np.flatnonzero(kinds == kind)
            found = np.concatenate([np.frombuffer(zstandard.decompress(group["found"][int(r)].as_py()),
                                                  number) for r in rows[np.argsort(order[rows])]])
            of_keys[kind] = np.empty(len(found))
            of_keys[kind][np.argsort(chunk.parts(kind, parts), kind="stable")] = found
        known = of_keys[WORDS]
        return pa.table({
            "doc_id": ids, "n_tokens": np.diff(chunk.starts[WORDS]),
            "n_known": chunk.sums(WORDS, known > 0).astype(np.int64),
            "train_tokens": np.full(len(ids), total, np.int64),
            "base_score": chunk.sums(WORDS, np.log10((known + 1) / (total + distinct + 1))),
            "score": chunk.sums(GRAMS, of_keys[GRAMS])})

    texts = lists.where(F.col("kind") == TEXTS).select(
        "chunk", "kind", "part", F.col("keys").alias("found"), "counts")
    return (texts.unionByName(answers.select("chunk", "kind", "part", "found",
                                             F.lit(None).cast("binary").alias("counts")))
            .groupBy("chunk").applyInArrow(score, "doc_id long, n_tokens long, n_known long, "
                                           "train_tokens long, base_score double, score double"))
