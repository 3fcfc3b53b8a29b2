"""Named jobs over a corpus folder: each reads a whole table of it and returns the operator's result for every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.llm import exact_copies as exact
from cohortkit.llm import language, mixing, near_copies as near, neighbours, packing, passages, private_data as private, secret_scan, token_alignment as alignment, toxicity, windows
from cohortkit.llm.tables import read_corpus


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    return mixing.source_mix(read_corpus(spark, folder))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return private.private_data(read_corpus(spark, folder))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share."""
    return passages.shared_passages(read_corpus(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_vectors(read_corpus(spark, folder, "embeddings"))


def repeated_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the windows of 20 words that occurred before."""
    return windows.repeated_windows(read_corpus(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near.near_copies(read_corpus(spark, folder))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return secret_scan.secrets_in_documents(read_corpus(spark, folder))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which one of its equals stays, for each document."""
    return exact.exact_copies(read_corpus(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in sequences of a fixed length."""
    return packing.packed_documents(read_corpus(spark, folder))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document."""
    return language.predicted_languages(read_corpus(spark, folder))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is."""
    return toxicity.toxic_documents(read_corpus(spark, folder), read_corpus(spark, folder, "labels"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in each document."""
    return alignment.token_alignment(read_corpus(spark, folder))
