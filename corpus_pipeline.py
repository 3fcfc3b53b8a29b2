"""From raw documents to packed training sequences, stage by stage.

Each stage works on all that the one before it kept. Between stages the documents are written to the shared checkpoint folder,
so a failed stage can be repeated on its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm.exact_copies import drop_exact_copies
from cohortkit.llm.language import drop_unreadable
from cohortkit.llm.mixing import mixed_documents
from cohortkit.llm.near_copies import drop_near_copies
from cohortkit.llm.packing import packed_pieces
from cohortkit.llm.tables import in_small_batches, read_corpus, settle


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in some language; what has no letters or fits no language's statistics goes."""
    return drop_unreadable(in_small_batches(docs))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each set of equal texts."""
    return drop_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(in_small_batches(docs))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One and a half times the corpus, its sources weighing 5, 2 and 1 in turn and none read more than twice."""
    return mixed_documents(docs, (5, 2, 1), share=1.5)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids (16 bits each) of all documents, placed in sequences of 2048; the vocabulary is in the folder TOKENIZER_DIR."""
    return packed_pieces(in_small_batches(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048, id_bytes=2)


STAGES = [
    ("language", known_languages),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("source mix", source_mix),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = settle(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
