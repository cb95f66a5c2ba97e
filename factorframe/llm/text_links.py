"""Near-duplicate texts: a Jaccard join of word n-gram sets by chosen paths.

Every set is embedded as a fixed number of minimum hash values, its tokens; two
sets share each token with a chance equal to their Jaccard similarity.  A run
starts with all sets together and splits them recursively: each node draws a few
tokens and sends a set on under the values it has for them, so that similar sets
stay together along some path.  Groups that are small enough, or that do not split
because their members are alike, are searched for connected members.  Runs are
repeated, here side by side, until a pair at the threshold is missed with less than
the allowed probability.

What this finds are families of similar texts.  Inside a family every pair is then
compared exactly, on the whole texts.  Texts with equal n-gram sets are one class
and are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorframe.llm.batches import kept, values
from factorframe.llm.groups import Forest, compare_part, connected_components, split_groups
from factorframe.llm.vector_links import vector_matrix
from factorframe.session import cut_lineage

TOKENS = 64
BRANCHES = 2  # tokens that a node draws
SMALL_GROUP = 1000
DEEPEST = 4  # levels of splitting; what is still large is compared in blocks
TOKENS_AT_ONCE = 16_384  # sets that one task connects by their tokens
TEXTS_AT_ONCE = 512
SETS_AT_ONCE = 2048  # sets that one task compares exactly, pair by pair
WORDS_KEPT = 250_000
MIXERS = np.random.default_rng(7).integers(1, 1 << 63, (2, TOKENS), np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: str) -> int:
        self[word] = found = xxhash.xxh3_64_intdigest(word.encode())
        return found


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


def ngrams(text: str | None, n: int) -> np.ndarray:
    """Distinct hashes of the word n-grams of a lower-cased text.  A text with
    fewer words is one n-gram; one without words has none."""
    words = (text or "").lower().split()
    known = kept(WordHashes)
    if len(known) > WORDS_KEPT:
        known.clear()
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    if not len(hashes):
        return hashes
    width = min(n, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for at in range(width):
        total = mixed(total + hashes[at:len(hashes) - width + 1 + at])
    return np.unique(total)


def minimum_hashes(grams: np.ndarray) -> np.ndarray:
    """The tokens of a non-empty set: one minimum for each hash function."""
    least = np.full(TOKENS, np.iinfo(np.uint64).max)
    for start in range(0, len(grams), 1024):
        part = grams[start:start + 1024, None] * MIXERS[0] + MIXERS[1]
        np.minimum(least, part.min(axis=0), out=least)
    return (least >> np.uint64(33)).astype(np.int32)


def sketch(documents: DataFrame, n: int) -> DataFrame:
    """``doc_id``, a ``key`` that only equal n-gram sets share, and ``tokens``;
    both are null for texts without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, tokens = [], []
            for text in values(batch.column(1)):
                grams = ngrams(text, n)
                keys.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                tokens.append(minimum_hashes(grams) if len(grams) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.binary()), pa.array(tokens, pa.list_(pa.int32()))],
                names=["doc_id", "key", "tokens"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, key binary, tokens array<int>"))


def runs_needed(threshold: float, recall: float) -> int:
    """Runs until a pair at the threshold is found with probability ``recall``.

    A pair is lost at a node with the chance that none of its branches carries it
    on to the end, the smallest solution of lost = (1 - s + s * lost) ** branches.
    """
    lost = 0.0
    for _ in range(200):
        lost = (1 - threshold + threshold * lost) ** BRANCHES
    return max(1, math.ceil(math.log(1 - recall) / math.log(lost))) if lost > 0 else 1


def chosen_paths(classes: DataFrame, runs: int) -> DataFrame:
    """Groups of sets (``node``, ``class_id``) that came down a common path."""
    def branches(level: int, run: Column, above: Column) -> Column:
        # No token is drawn twice along a path or by two runs at one level.
        drawn = [(level * BRANCHES + branch) * runs for branch in range(BRANCHES)]
        return F.array(*[F.xxhash64(above, F.lit(first), run, F.element_at(
            "tokens", (F.lit(first) + run) % TOKENS + 1)) for first in drawn])

    ready: list[DataFrame] = []
    large = classes.select("class_id", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"),
                           F.lit(0).cast("long").alias("node"), F.lit(None).cast("long").alias("size"))
    for level in range(DEEPEST):
        members = cut_lineage(
            large.join(classes.select("class_id", "tokens"), "class_id")
            .select("class_id", "run", F.col("node").alias("above"), F.col("size").alias("above_size"),
                    F.explode(branches(level, F.col("run"), F.col("node"))).alias("node")), "paths")
        sizes = cut_lineage(members.groupBy("node", "above", "above_size").agg(
            F.count(F.lit(1)).alias("size")).where("size > 1"), "sizes")
        # A group that hardly splits is alike throughout: compare it as it is, once.
        alike = sizes.where("2 * size >= above_size").select("above").distinct()
        ready.append(large.join(alike, F.col("node") == F.col("above"), "left_semi")
                     .select("node", "class_id"))
        shared = cut_lineage(members.join(alike, "above", "left_anti").join(
            sizes.select("node", "size"), "node").select("node", "class_id", "run", "size"), "paths")
        ready.append(shared.where(F.col("size") <= SMALL_GROUP).select("node", "class_id"))
        large = shared.where(F.col("size") > SMALL_GROUP)
        if large.isEmpty():
            return _all(ready)
    return _all([*ready, large.select("node", "class_id")])


def _all(frames: list[DataFrame]) -> DataFrame:
    found = frames[0]
    for frame in frames[1:]:
        found = found.unionByName(frame)
    return found


def connected_rows(tokens: np.ndarray, agreeing: int) -> np.ndarray:
    """For every row the first one that it is connected with, through rows that agree
    in so many columns.  Rows that are already connected are not compared again, so
    a group of alike rows takes one pass."""
    root, waiting = np.arange(len(tokens)), np.arange(len(tokens))
    rest = tokens
    while len(waiting):
        first, front = waiting[0], tokens[waiting[:1]]
        waiting, rest = waiting[1:], rest[1:]
        while len(front) and len(waiting):
            near = np.zeros(len(waiting), bool)
            for row in front:
                if near.all():
                    break
                near |= np.count_nonzero(rest == row, axis=1) >= agreeing
            if not near.any():
                break
            root[waiting[near]], front = first, rest[near]
            waiting, rest = waiting[~near], rest[~near]
    return root


def _families(classes: DataFrame, paths: DataFrame, threshold: float) -> DataFrame:
    """Classes connected by similarities that their tokens make likely."""
    doubt = 4 * math.sqrt(threshold * (1 - threshold) / TOKENS)
    agreeing = math.floor((threshold - doubt) * TOKENS)

    def connect(part: pa.Table) -> pa.Table:
        tokens, ids = vector_matrix(part["tokens"]).astype(np.int32), part["class_id"].to_numpy()
        root = connected_rows(tokens, agreeing)
        linked = root != np.arange(len(root))
        return pa.table({"class_id": ids[linked], "root": ids[root[linked]]})

    near = (split_groups(paths, "node", "class_id", TOKENS_AT_ONCE)
            .join(classes.select("class_id", "tokens"), "class_id")
            .select("part", "class_id", "tokens").groupBy("part")
            .applyInArrow(connect, "class_id long, root long"))
    return connected_components(near, "class_id", "root")


def _differences(members: DataFrame, texts: DataFrame, n: int) -> DataFrame:
    """Each member's n-gram set as its ``size`` and its symmetric difference from that
    of the family's first member.  Near copies differ in few n-grams, so thousands of
    them fit where their texts would not."""
    def differ(part: pa.Table, first: pa.Table) -> pa.Table:
        model = ngrams(first["model"][0].as_py(), n)
        sizes, apart = [], []
        for text in values(part["text"]):
            grams = ngrams(text, n)
            sizes.append(len(grams))
            apart.append(np.setxor1d(grams, model, assume_unique=True).tobytes())
        return pa.table({"class_id": part["class_id"], "family": part["family"], "copies": part["copies"],
                         "size": pa.array(sizes, pa.int64()), "apart": pa.array(apart, pa.binary())})

    parts = F.ceil(F.count(F.lit(1)) / TEXTS_AT_ONCE).cast("int")
    counts = cut_lineage(members.groupBy("family").agg(parts.alias("parts")), "families")
    dealt = (members.join(counts, "family").join(texts, "class_id")
             .withColumn("part", F.pmod(F.xxhash64("class_id"), F.col("parts")).cast("int")))
    first = counts.join(texts, F.col("family") == F.col("class_id")).select(
        "family", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.col("text").alias("model"))
    return cut_lineage(
        dealt.select("family", "part", "class_id", "copies", "text").groupBy("family", "part")
        .cogroup(first.groupBy("family", "part"))
        .applyInArrow(differ, "class_id long, family long, copies long, size long, apart binary"), "differences")


def common_grams(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common elements of every two sets."""
    grams = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), [len(grams) for grams in sets])
    _, column, times = np.unique(grams, return_inverse=True, return_counts=True)
    shared = times > 1  # what only one set has is in no intersection
    number = np.cumsum(shared) - 1
    owners, column = owners[shared[column]], number[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owners, column = owners[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = 2048
    for first in range(0, int(shared.sum()), step):
        start, end = np.searchsorted(column, [first, first + step])
        present = np.zeros((len(sets), step), np.float32)
        present[owners[start:end], column[start:end] - first] = 1
        common += present @ present.T
    return common


def link_texts(documents: DataFrame, *, threshold: float = 0.8, n: int = 5,
               recall: float = 0.999) -> DataFrame:
    """Groups of near-duplicate texts among rows of ``doc_id`` and ``text``.

    Two texts link when the Jaccard similarity of their sets of ``n`` successive
    lower-cased words is at least ``threshold``.  Returns for every row the
    ``class_id``, the smallest ``doc_id`` that links lead to, ``n_links``, the
    number of other rows linked directly, and ``kept``, whether the row stands
    for its group.  Only true links count; one exactly at the threshold is found
    with probability ``recall`` at least.  Null texts and texts without words link
    with nothing.  ``doc_id`` must tell texts apart; exact repeats of a row link
    with each other.
    """
    documents = documents.select(F.col("doc_id").cast("long"), "text")
    sketched = cut_lineage(sketch(documents, n), "sketches")
    classes = cut_lineage(sketched.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies"),
        F.first("tokens").alias("tokens")), "classes")
    paths = chosen_paths(classes, runs_needed(threshold, recall))
    families = cut_lineage(_families(classes, paths, threshold).join(
        classes.select(F.col("class_id").alias("node"), "copies"), "node"), "families")

    def compare(part: pa.Table) -> pa.Table:
        ids, copies = part["class_id"].to_numpy(), part["copies"].to_numpy()
        apart = [np.frombuffer(grams, np.uint64) for grams in part["apart"].to_pylist()]
        common = common_grams(apart)
        # Twice the common n-grams of two sets: their sizes less what only one of them has.
        rest = part["size"].to_numpy() - np.array([len(grams) for grams in apart])
        sizes = part["size"].to_numpy()
        links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))

        def linked(start: int, end: int) -> np.ndarray:
            both = (rest[start:end, None] + rest[None, :]) / 2 + common[start:end]
            return both >= threshold * (sizes[start:end, None] + sizes[None, :] - both) - 1e-6

        for start, found in compare_part(len(ids), part["inner"][0].as_py(),
                                         part["side"].to_numpy(), linked):
            forest.join(start, found)
            links[start:start + len(found)] = found @ copies
        return pa.table({"class_id": ids, "links": links, "root": ids[forest.roots()]})

    members = families.select(F.col("node").alias("class_id"), F.col("component").alias("family"),
                              "copies")
    texts = documents.select(F.col("doc_id").alias("class_id"), "text").join(
        members.select("class_id"), "class_id", "left_semi").dropDuplicates(["class_id"])
    compared = cut_lineage(
        split_groups(_differences(members, texts, n), "family", "class_id", SETS_AT_ONCE)
        .select("part", "inner", "side", "class_id", "copies", "size", "apart")
        .groupBy("part").applyInArrow(compare, "class_id long, links long, root long")
        .where("links > 0"), "compared")
    linked = compared.groupBy("class_id").agg(F.sum("links").alias("links"))
    components = connected_components(compared, "class_id", "root")
    several = classes.where("copies > 1").select("key", F.col("class_id").alias("first_id"), "copies")
    return (sketched.select("doc_id", "key").join(several, "key", "left")
            .withColumn("class_id", F.coalesce("first_id", "doc_id"))
            .join(linked, "class_id", "left")
            .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", F.coalesce("component", "class_id").alias("class_id"),
                    (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
                    .alias("n_links"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def keep_one_of_each(documents: DataFrame, **options) -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    Options are those of :func:`link_texts`.  Repeated rows, which share both
    ``doc_id`` and text, are kept once.  Documents whose text is null or has no
    words are near nothing and stay, as do those without ``doc_id``.
    """
    ids = cut_lineage(link_texts(documents, **options).groupBy(F.col("doc_id").alias("id")).agg(
        F.count_if(F.expr("kept or doc_id is null")).alias("times")).where("times != 1"), "not-once")

    def matched(ids: DataFrame, how: str) -> DataFrame:
        return documents.join(ids, documents["doc_id"].eqNullSafe(ids["id"]), how)

    # Fewer documents go than stay, so their ids are what is joined with: Spark can send
    # those to the texts for longer.  Only repeated keys are compared by text.
    return matched(ids, "left_anti").unionByName(
        matched(ids.where("times > 1"), "left_semi").dropDuplicates(["doc_id", "text"]))
