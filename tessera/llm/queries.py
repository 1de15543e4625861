"""Ready-made corpus jobs over a folder of tables: each takes ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (chat_trees, decontamination, html_extraction, interpolated_lm, language_id, license_scan, pieces,
                         simhash, source_divergence, token_files, vector_search, whitening)
from tessera.llm.storage import saved
from tessera.session import run_folder
from tessera.sources.tables import read_table

TOKENIZERS = "TOKENIZER_DIR"


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers named by the environment."""
    return os.path.join(os.environ[TOKENIZERS], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in documents."""
    return decontamination.contaminated_passages(read_table(spark, data_dir, "documents"),
                                                 read_table(spark, data_dir, "benchmark"))


def fold(key: str, folds: int = 5):
    """A stable fold number from 0 for each row, from its id as text."""
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled documents outside fold 0."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id") == 0, F.lit(False))
    net, languages = language_id.fit(docs.where(fold("doc_id") != 0))
    return docs.select("doc_id", held_out.alias("held_out"), language_id.language_column(net, languages, "text").alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and digest what is read back from them."""
    path = run_folder(spark, "token-files")
    token_files.write_tokens(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(spark, path) \
        .select("doc_id", "start", (F.octet_length("tokens") / 4).cast("bigint").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pieces.decode(pieces.encode(docs, model).drop("text"), model)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products of every hundredth embedding among all embeddings."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector_search.integer_vector("embedding"))
    return vector_search.top_products(vectors.where("vec_id % 100 = 0"), vectors, k=10)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from the documents outside fold 1."""
    docs = read_table(spark, data_dir, "documents")
    scored = interpolated_lm.score_texts(docs, fold("doc_id") != 1)
    return scored.select("doc_id", F.coalesce(fold("doc_id") == 1, F.lit(False)).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every web page."""
    return read_table(spark, data_dir, "pages").select("page_id", "url", html_extraction.main_text("html").alias("text")) \
        .withColumn("n_chars", F.char_length("text").cast("bigint"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document, with their coverage and place."""
    return license_scan.license_notices(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding, one row each.

    A ``deviation`` beyond 64 bits is null."""
    found = whitening.whiten(read_table(spark, data_dir, "embeddings"), components=4)
    parts = found.select("vec_id", "n", F.expr("try_cast(deviation as bigint)").alias("deviation"), "identity_error",
                         F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "part"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "part.whitened", "part.explained", "identity_error")


def diverging_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each source apart."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"), min_documents=3, top_terms=200)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations as training records, write these, and digest what is read back from them."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    records = saved(chat_trees.format_conversations(turns, vocabulary), "chat-records", group_bytes=8 << 20)
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chat_trees.read_conversations(records, vocabulary) \
        .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                F.char_length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                F.char_length("formatted").cast("bigint").alias("formatted_chars"))
