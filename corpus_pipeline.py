"""Prepare a document table for training: languages, repeated lines, near copies, source mix, tokens.

Every stage is a function ``(spark, docs, data_dir) -> DataFrame`` that works on the rows which the
stage before it kept. All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm import language, linededup, mixing, neardup, tokens
from moodlens.llm.common import WORD, stored
from moodlens.sources.inputs import input_table


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents without an identified language."""
    return language.keep_identified(docs)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete line runs that stand earlier in the corpus from the texts, and documents of which nothing is left."""
    left = linededup.drop_repeated_lines(docs).where((F.size("deleted") == 0) | F.col("text").rlike(WORD))
    return left.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return neardup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.emit_copies(mixing.mix_sources(docs)).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each text."""
    return tokens.encode(docs).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("language ID", identify_languages),
    ("line dedup", delete_repeated_lines),
    ("MinHash near-dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("BPE encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``, each to the stored result of the last."""
    docs = input_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
