"""Clean a table of documents for training: keep texts in a known language, one of
each group of near duplicates, and none with benchmark passages; then encode them.

Each stage takes ``(spark, docs, data_dir)``.  Its result is written to the shared
folder and read back before the next stage, so a lost executor never repeats more
than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm import decontamination, language_id, pieces, simhash
from tessera.llm.queries import tokenizer_file
from tessera.llm.storage import saved
from tessera.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a recognizable language."""
    return language_id.with_known_language(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the ``benchmark`` table."""
    return decontamination.without_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's SentencePiece ids."""
    return pieces.encode(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), "stage")
    return docs
