"""Text quality by the votes of the most similar labelled documents.

A text is described by how its characters follow each other by kind (letters,
capitals, digits, marks, ...) and by how much its words repeat. A truncated
singular value decomposition of labelled documents turns these counts into
short latent vectors. The labelled vectors, a bounded number, are broadcast;
every document is compared with all of them by exact cosine products in blocks,
and the nearest ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.labels import is_held_out, training_texts
from layercake.llm.tables import read_table

#: Most labelled documents to compare with.
TRAINING_ROWS = 6_000
DIMENSIONS = 48
NEIGHBOURS = 15
THRESHOLD = 0.3
BLOCK = 512

#: Kinds of UTF-8 bytes: each group of characters is a kind; kind 0 is any other byte.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,;:", "!?",
         "|/\\_=+~<>", "#$%&*@^", "()[]{}", "\"'`-"]
N_KINDS = len(KINDS) + 2
SHARE_BINS = 10


def _kind_table() -> bytes:
    table = bytearray(256)
    for kind, characters in enumerate(KINDS, 1):
        for c in characters.encode():
            table[c] = kind
    table[128:] = bytes([N_KINDS - 1]) * 128
    return bytes(table)


KIND_OF_BYTE = _kind_table()
N_FEATURES = N_KINDS ** 3 + 2 * (SHARE_BINS + 1)


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of each run of three kinds, and repetition in steps."""
    kinds = np.frombuffer(text.translate(KIND_OF_BYTE), np.uint8)
    runs = (kinds[:-2] * np.uint16(N_KINDS ** 2) + kinds[1:-1] * np.uint16(N_KINDS) + kinds[2:]
            if len(kinds) > 2 else np.empty(0, np.uint16))
    out = np.zeros(N_FEATURES, np.float32)
    out[:N_KINDS ** 3] = np.sqrt(np.bincount(runs, minlength=N_KINDS ** 3) / max(len(runs), 1))
    words = text.split()
    repeats = sum(map(eq, words, words[1:])) / max(len(words) - 1, 1)
    variety = len(set(words)) / max(len(words), 1)
    # A share lies between two steps and counts for both by its distance.
    for place, share in enumerate((repeats, variety)):
        step, part = divmod(share * SHARE_BINS, 1)
        at = N_KINDS ** 3 + place * (SHARE_BINS + 1) + int(step)
        out[at] = 0.5 * (1 - part)
        if part:
            out[at + 1] = 0.5 * part
    return out


@dataclass
class QualityModel:
    """The projection into latent space and the labelled vectors in it."""

    mean: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, described: np.ndarray) -> np.ndarray:
        vectors = (described - self.mean) @ self.axes
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, described: np.ndarray) -> np.ndarray:
        """The similarity-weighted share of label 1 among each row's nearest labelled vectors."""
        if not len(self.labels):
            return np.full(len(described), 0.5)
        near = min(NEIGHBOURS, len(self.labels))
        likeness = self.latent(described) @ self.vectors.T
        chosen = np.argpartition(-likeness, near - 1, axis=1)[:, :near]
        weights = np.maximum(np.take_along_axis(likeness, chosen, axis=1), 1e-6).astype(np.float64) ** 4
        return (weights * self.labels[chosen]).sum(axis=1) / weights.sum(axis=1)


def learn(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit the latent space on up to ``training_rows`` labelled documents.

    Only their feature vectors reach the driver. Without usable labels every
    text scores 0.5.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t.as_py()).tobytes() for t in batch.column(0)], pa.binary()), batch.column(1)],
                names=["described", "label"])
    rows = (training_texts(docs, labels, "quality", training_rows)
            .select(F.col("text").cast("binary"), "label").mapInArrow(run, "described binary, label int").toArrow())
    described = np.frombuffer(b"".join(rows["described"].to_pylist()), np.float32).reshape(-1, N_FEATURES)
    order = np.lexsort((described[:, -1], described.sum(axis=1)))  # the rows' order must not matter
    described, known = described[order], rows["label"].to_numpy()[order]
    if not len(known):
        none = np.zeros((0, DIMENSIONS), np.float32)
        return QualityModel(np.zeros(N_FEATURES, np.float32), np.zeros((N_FEATURES, DIMENSIONS), np.float32), none, known)
    mean = described.mean(axis=0)
    _, axes = np.linalg.eigh((described - mean).T @ (described - mean))
    model = QualityModel(mean, np.ascontiguousarray(axes[:, :-DIMENSIONS - 1:-1]), described, known)
    model.vectors = model.latent(described)
    return model


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.3) of every row.

    Only texts are scored; a null text counts as empty. Repeated rows are scored
    one by one.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [np.empty(0)]
            for start in range(0, batch.num_rows, BLOCK):
                block = batch.column(2)[start:start + BLOCK]
                scores.append(sent.value.scores(np.stack([features(t.as_py() or b"") for t in block])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.concatenate(scores), pa.float64())],
                names=["doc_id", "held_out", "score"])
    return (docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), F.col("text").cast("binary"))
            .mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, held_out boolean, score double")
            .withColumn("score", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, source_dir, "documents")
    return quality_scores(docs, learn(docs, read_table(spark, source_dir, "labels")))
