"""The corpus pipeline: from raw documents to token files.

Each stage takes ``(spark, docs, source_dir)`` and works on everything that its
predecessor kept. All but the last return documents, with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layercake.llm.decontamination import drop_contaminated
from layercake.llm.mixing import mix_documents
from layercake.llm.simhash import keep_one_per_group
from layercake.llm.tables import read_table, stage
from layercake.llm.token_files import default_tokenizer, encode_documents
from layercake.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are not toxic, judged by a model learned from the labelled ones."""
    return drop_toxic(docs, read_table(spark, source_dir, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    return keep_one_per_group(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without long benchmark passages."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents in the proportions that the sources' weights ask for."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token files of the mix, and where each document lies in them."""
    return encode_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every result is written and read again."""
    docs = read_table(spark, source_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, source_dir), name)
    return docs
