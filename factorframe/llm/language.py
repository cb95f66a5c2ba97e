"""Language identification: known words first, character n-grams for the rest.

A text's score for a language is the sum over its words of the word's log
frequency in that language.  A word that the model doesn't know is scored by its
longest known character n-grams instead: five characters, then four, and so on.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorframe.llm.batches import keep_rows, values

LETTERS = regex.compile(r"\p{L}+")
LONGEST = 5
UNKNOWN = "und"


def word_parts(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its ends marked."""
    marked = f"<{word}>"
    return [marked[i:i + length] for i in range(len(marked) - length + 1)]


class LanguageModel:
    """Log frequencies by language of words and of character n-grams."""

    def __init__(self, languages: list[str], terms: list[str], counts: np.ndarray):
        """``terms`` are words, and n-grams behind a digit for their length;
        ``counts`` has a row for each and a column for each language."""
        self.languages = languages
        self.tables: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
        kinds = np.array([int(t[0]) if t[0].isascii() and t[0].isdigit() else 0 for t in terms], int)
        self.logs = np.zeros(counts.shape)
        for kind, table in enumerate(self.tables):
            rows = np.flatnonzero(kinds == kind)
            table.update((terms[row][kind > 0:], int(row)) for row in rows)
            smooth = counts[rows] + 0.5
            self.logs[rows] = np.log(smooth / smooth.sum(axis=0))

    def parts(self, word: str) -> list[int]:
        """Rows of the longest n-grams of the word that are known."""
        for length in range(LONGEST, 0, -1):
            table = self.tables[length]
            found = [table[part] for part in word_parts(word, length) if part in table]
            if found:
                return found
        return []

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of the whole text and its probability."""
        words = LETTERS.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNKNOWN, 0.0
        known = self.tables[0]
        rows = np.fromiter((known.get(word, -1) for word in words), np.int64, len(words))
        scores = self.logs[rows[rows >= 0]].sum(axis=0)
        unseen = [self.parts(words[at]) for at in np.flatnonzero(rows < 0)]
        if parts := [row for found in unseen for row in found]:
            shares = np.repeat([1 / len(found) for found in unseen if found],
                               [len(found) for found in unseen if found])
            scores = scores + shares @ self.logs[parts]
        best = int(np.argmax(scores))
        return self.languages[best], float(1 / np.exp(scores - scores[best]).sum())


def fit_language_model(labelled: DataFrame, *, max_documents: int = 10_000,
                       min_count: int = 3) -> LanguageModel:
    """Learn from rows of ``text`` and ``lang``; null in either is left out.

    About ``max_documents`` texts are used, picked by a hash of the text, which
    bounds the model's size.  Words and n-grams seen fewer than ``min_count``
    times are unknown.  Without any row the model has no language.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    languages = labelled.groupBy("lang").count().orderBy("lang").collect()
    scale = 1 << 30
    part = min(scale, scale * max_documents // max(1, sum(row["count"] for row in languages)))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(scale)) < part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, language in zip(values(batch.column(0)), batch.column(1).to_pylist()):
                words.setdefault(language, Counter()).update(LETTERS.findall(text.lower()))
        for language, found in words.items():
            terms = Counter(found)
            for word, times in found.items():
                for length in range(1, LONGEST + 1):
                    for gram in word_parts(word, length):
                        terms[f"{length}{gram}"] += times
            yield pa.RecordBatch.from_pydict({
                "lang": [language] * len(terms), "term": list(terms), "times": list(terms.values())})

    counted = (sample.mapInArrow(count, "lang string, term string, times long").groupBy("term")
               .agg(F.sum("times").alias("total"),
                    *[F.sum(F.when(F.col("lang") == row.lang, F.col("times")).otherwise(0))
                      .alias(f"language_{i}") for i, row in enumerate(languages)])
               .where(F.col("total") >= min_count).drop("total").toArrow())
    counts = [column.to_numpy() for column in counted.columns[1:]]
    return LanguageModel([row.lang for row in languages], counted["term"].to_pylist(),
                         np.column_stack(counts) if counts else np.zeros((0, 0)))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to rows with ``text``.

    Whole texts are read.  A null text, one without any letter and any text under
    an empty model get ``und`` and 0.  Other columns pass unchanged, unless they
    have one of the two names, in which case they are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = documents.drop("lang_pred", "score")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = [model.predict(text) for text in values(batch["text"])]
            yield (batch.append_column("lang_pred", pa.array([x[0] for x in found], pa.string()))
                   .append_column("score", pa.array([x[1] for x in found], pa.float64())))

    return schema.mapInArrow(predict, schema.withColumns(
        {"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def keep_identified(documents: DataFrame, model: LanguageModel, least: float = 0.5) -> DataFrame:
    """The documents whose language is known with probability ``least``, unchanged."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def known(text: str | None) -> bool:
        language, score = shared.value.predict(text)
        return language != UNKNOWN and score >= least

    return keep_rows(documents, known)
