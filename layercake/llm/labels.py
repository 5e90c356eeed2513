"""Labelled training rows for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layercake.llm.tables import stage

HOLDOUT_FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document, by the CRC-32 of its id's digits, is kept from training.

    Rows with a null id are held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % HOLDOUT_FOLDS == 0, F.lit(True))


def training_texts(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of up to ``most`` labelled rows outside the held-out fold.

    The rows with the smallest hashes of their ids are taken, so reruns agree.
    Null labels and null texts teach nothing. The chosen ids are few by
    construction and are broadcast.
    """
    chosen = (labels.where(~is_held_out(F.col("doc_id")) & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return stage(docs.select("doc_id", "text").where("text is not null")
                 .join(F.broadcast(chosen), "doc_id").select("text", "label"), f"{label}-training")
