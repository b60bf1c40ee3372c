"""The corpus operators over a folder of tables, with production settings.

Each function takes the session and the folder that holds ``documents.parquet`` (and
``labels.parquet``), works on the whole table and returns its full result. Tokenizer files come
from the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm import classifier, hmm
from smogwatch.llm.fingerprints import edited_fingerprints
from smogwatch.llm.jaccard_join import near_duplicates
from smogwatch.llm.line_dedup import without_repeated_lines
from smogwatch.llm.mixing import mix_sources
from smogwatch.llm.packing import pack_documents
from smogwatch.llm.pseudonyms import pseudonymise
from smogwatch.llm.quality_rules import quality_rules
from smogwatch.llm.token_counts import count_tokens
from smogwatch.llm.token_store import read_tokens, stored_documents, write_tokens
from smogwatch.session import new_run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def fold(parts: int) -> Column:
    """The part of a document when ids are dealt into ``parts`` by their checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 3, 1, 2 takes."""
    mixed = mix_sources(documents(spark, folder), weights=(3.0, 1.0, 2.0), share=1.5, max_repeats=2.0)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(fold(5) != 0)
    docs = documents(spark, folder)
    weights = classifier.fit(docs, labels.select("doc_id", F.col("quality").alias("label")))
    return classifier.score(docs, weights, threshold=0.3).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack_documents(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"), window=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they pass 4096."""
    return count_tokens(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"), limit=4096)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of every document and of an edited copy, with their likeness."""
    return edited_fingerprints(documents(spark, folder), k=128)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near_duplicates(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document by a model of six sevenths of them."""
    scores = hmm.score_texts(documents(spark, folder), training=fold(7) != 2)
    return scores.select(
        "doc_id", (fold(7) == 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced, by the session's key or a new random one."""
    key = spark.conf.get("smogwatch.pseudonym.key", None) or secrets.token_hex(32)
    return pseudonymise(documents(spark, folder), key)


def host_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether it and its host pass the quality rules."""
    return quality_rules(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that repeat an earlier line of the corpus."""
    return without_repeated_lines(documents(spark, folder))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to a compressed store and check what is read back."""
    path = new_run_folder(spark, "tokens")
    write_tokens(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=2, path=path)
    return stored_documents(read_tokens(spark, path))
