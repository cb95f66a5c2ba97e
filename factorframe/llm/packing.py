"""Packing tokenized documents into sequences of fixed capacity.

Documents are tokenized once, where they lie; only pieces' lengths are moved.
Pieces are dealt into groups large enough that a group's last, partly filled
sequence does not matter, and every group is packed by itself: pieces above a
third of the capacity can share a sequence with one other such piece at most,
so they are matched first, largest with the largest that fits; smaller pieces
then go where they leave the least room.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.batches import kept, values

PIECES_PER_GROUP = 50_000
WORDS_KEPT = 800_000
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordTokens(dict):
    """Token ids of words between ASCII white space, as little-endian 32-bit
    integers.  The tokenizer splits at white space before anything else, so a
    text's ids are those of its words in a row.  Words are encoded once."""

    def __init__(self, path: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)

    def encode(self, text: str) -> bytes:
        data = text.encode()
        if b"<|" not in data:  # the tokenizer ignores case, but not in its special tokens
            data = data.lower()
        words = data.split()
        unseen = [word for word in set(words) if word not in self]
        if unseen:
            if len(self) > WORDS_KEPT:
                self.clear()
                unseen = list(set(words))
            self.learn(unseen)
        return b"".join(map(self.__getitem__, words))

    def learn(self, words: list[bytes]) -> None:
        """Encode words.  A comma or full stop behind a letter is a token of its
        own, so such a word is made of two parts."""
        marked = [word for word in words if word[-1:] in b",." and word[-2:-1].isalpha()]
        parts = {word[:-1] for word in marked} | {b",", b"."} | set(words).difference(marked)
        plain = [part for part in parts if part not in self]
        encoded = self.tokenizer.encode_batch_fast([part.decode() for part in plain],
                                                   add_special_tokens=False)
        self.update((part, np.array(found.ids, "<u4").tobytes())
                    for part, found in zip(plain, encoded))
        self.update((word, self[word[:-1]] + self[word[-1:]]) for word in marked)


def cut_documents(documents: DataFrame, *, capacity: int = 2048, end_id: int = 0,
                  tokenizer: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """Tokenize ``doc_id`` and ``text`` and cut what is longer than ``capacity``.

    One row per piece: its number, the ids before it, its length and the CRC-32
    of its ids.  Every document ends with ``end_id``, so an empty or null text
    is one piece of one token.  ``folder`` holds the tokenizer's file; without
    it, every task takes the folder that ``TOKENIZER_DIR`` names.  The tokenizer
    must split at white space and drop it.
    """
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = kept(WordTokens, os.path.join(folder or os.environ["TOKENIZER_DIR"], tokenizer))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), values(batch.column(1))):
                ids = tokens.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_SCHEMA)


def fit_pieces(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of the sequence and the offset in it for pieces of these lengths."""
    order = np.argsort(-lengths, kind="stable").tolist()
    sizes = lengths.tolist()
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]  # large pieces by length
    large = [i for i in order if 3 * sizes[i] > capacity]
    present = 0  # bit n: some piece of length n waits
    for i in reversed(large):
        waiting[sizes[i]].append(i)
        present |= 1 << sizes[i]
    sequence = np.zeros(len(sizes), np.int64)
    offset = np.zeros(len(sizes), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by room left
    open_rooms, used = 0, 0

    def take(size: int) -> int:
        nonlocal present
        i = waiting[size].pop()
        if not waiting[size]:
            present ^= 1 << size
        return i

    while present:
        size = present.bit_length() - 1
        first = take(size)
        sequence[first] = used
        left = capacity - size
        fitting = present & ((2 << left) - 1)
        if fitting:
            partner = take(fitting.bit_length() - 1)
            sequence[partner], offset[partner] = used, size
            left -= sizes[partner]
        room[left].append(used)
        open_rooms |= 1 << left
        used += 1
    for i in order[len(large):]:
        size = sizes[i]
        fitting = open_rooms >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            target = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left, target = capacity, used
            used += 1
        sequence[i], offset[i] = target, capacity - left
        room[left - size].append(target)
        open_rooms |= 1 << (left - size)
    return sequence, offset


def pack_pieces(pieces: DataFrame, rows: int, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to
    ``capacity``.  ``rows`` is about how many pieces there are and sets the
    number of groups; sequence numbers are unique, not consecutive."""
    groups = max(1, -(-rows // PIECES_PER_GROUP))

    def pack(table: pa.Table) -> pa.Table:
        sequence, offset = fit_pieces(table["length"].to_numpy(), capacity)
        group = table["pack_group"].to_numpy()
        return (table.drop_columns(["pack_group"])
                .append_column("sequence_id", pa.array((group << 40) + sequence))
                .append_column("offset", pa.array(offset)))

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInArrow(
        pack, PIECE_SCHEMA + ", sequence_id long, offset long")


def pack_documents(documents: DataFrame, *, capacity: int = 2048, **options) -> DataFrame:
    """Pack ``doc_id`` and ``text`` into sequences; options are those of
    :func:`cut_documents`.  Repeated rows are packed each on its own."""
    return pack_pieces(cut_documents(documents, capacity=capacity, **options),
                       documents.count(), capacity)
