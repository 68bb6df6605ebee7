"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, tables_dir) and works on all that the
stage before it kept. Between stages the documents are written as Parquet and
read again, so a lost executor costs one stage at most. All stages but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordwise import session
from ordwise.llm import line_duplicates, mixing, near_duplicates, packing, text_quality, tokens
from ordwise.tables import load


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that fail the text rules or their language's perplexity band."""
    return text_quality.good_documents(docs, tokens.tokenizer_path("word_bpe_49k.json"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line, and documents left without a word by that."""
    left = line_duplicates.without_repeated_lines(docs).filter(
        (F.col("lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of every class of near duplicates."""
    return near_duplicates.one_per_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or sample documents until each source has its share of words."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in training sequences."""
    return packing.pack(docs, tokens.tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = load(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = session.materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
