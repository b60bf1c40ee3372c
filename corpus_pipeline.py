"""From raw documents to packed training sequences, in five stages.

Every stage reads what the one before it has written, so a stopped run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogwatch.llm.frames import shuffles_dropped
from smogwatch.llm.jaccard_join import without_near_duplicates
from smogwatch.llm.line_dedup import without_repeated_lines
from smogwatch.llm.mixing import mixed_documents
from smogwatch.llm.packing import pack_documents
from smogwatch.llm.quality_rules import passing_documents
from smogwatch.session import new_run_folder


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, as does their host."""
    return passing_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier document has; those that have nothing else go."""
    cleaned = without_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & ~F.col("text").rlike("[^\\x20\\x09-\\x0D]")
    return (
        cleaned.where(~F.coalesce(emptied, F.lit(False)))
        .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
        .select(*docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for, twice at most."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns the packed pieces."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        result = stage(spark, docs, sf_dir)
        with shuffles_dropped(spark):
            result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
