"""From raw documents to packed training sequences.

Every stage takes a session, the documents that the stage before it kept, and the
folder of the tables.  All but the last return documents with their columns; the
last returns the place of every piece of text in a sequence.

Whole texts of any length are read.  Columns beyond ``doc_id``, ``text``, ``source``
and ``lang`` pass through unchanged, whatever their names, and may hold nulls.  No
documents give no rows.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from factorframe.llm import language, mixing, packing, quality, text_links
from factorframe.llm.batches import prepare_session
from factorframe.llm.jobs import read
from factorframe.session import cut_lineage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def stage(function: Stage) -> Stage:
    """A stage whose tasks can import the library, wherever the session began."""
    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        prepare_session(spark)
        return function(spark, docs, sf_dir)
    return run_stage


@stage
def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on the labelled ones finds good.

    A null text is judged as an empty one.  Without any label all documents stay.
    """
    measured = cut_lineage(quality.measure(docs), "statistics")
    model = quality.fit_quality_model(measured, read(spark, sf_dir, "labels"))
    return quality.keep_good(docs, model)


@stage
def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told.

    Null texts and texts without letters have none.  If no document names its
    language, nothing can be learned and none stays.
    """
    return language.keep_identified(docs, language.fit_language_model(docs))


@stage
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest
    ``doc_id``; a repeated row stays once, a text without words is near nothing."""
    return text_links.keep_one_of_each(docs)


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out and repeat documents until every source has its share of words.

    Null is a source too.  Documents of a source without any word are left out.
    """
    return mixing.mix_documents(docs)


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens.

    Null texts count as empty and take one token.  A document that the mix repeats
    is packed each time; only texts beyond 2048 tokens are cut.
    """
    return packing.pack_documents(docs.select("doc_id", "text"))


STAGES = [("quality classifier", drop_poor_quality), ("language identification", drop_unknown_language),
          ("near duplicates", drop_near_duplicates), ("source mix", mix_sources),
          ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; every stage's result is
    written before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = cut_lineage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
