"""Mixing sources to target weights.

Each source's words, in document order, are packed into blocks of fixed length.
A mix is a number of slots per source; multinomial draws spread them over output
shards, and a pseudorandom permutation of the source's block numbers says which
block fills which slot. Joining slots and blocks by number gives the mix. Once a
source is used up, its next pass follows another permutation.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm.tables import free_name, read_table, stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_PASSES = 2
BLOCK_WORDS = 512
SHARD_SLOTS = 1024
SEED = 17


def mix_targets(sizes: list[int], weights: list[float], total: float, most: float = MOST_PASSES) -> list[float]:
    """Share ``total`` by weight; what a source cannot give (``most`` times its size) goes to the others."""
    targets = [0.0] * len(sizes)
    open_sources = [i for i, size in enumerate(sizes) if size]
    while open_sources:
        level = total / sum(weights[i] for i in open_sources)
        full = [i for i in open_sources if level * weights[i] > most * sizes[i]]
        if not full:
            for i in open_sources:
                targets[i] = level * weights[i]
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            total -= targets[i]
        open_sources = [i for i in open_sources if i not in set(full)]
    return targets


def shard_counts(slots: list[int], shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> np.ndarray:
    """Slots of each source (column) in each output shard (row), drawn without exceeding a source's total."""
    left = np.array(slots, np.int64)
    rng, rows = np.random.default_rng(seed), []
    while left.sum():
        row, size = np.zeros_like(left), min(shard_slots, int(left.sum()))
        while row.sum() < size:
            rest = left - row
            row += np.minimum(rng.multinomial(size - row.sum(), rest / rest.sum()), rest)
        rows.append(row)
        left -= row
    return np.array(rows, np.int64).reshape(len(rows), len(slots))


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where ``index`` goes in the ``key``-th pseudorandom permutation of ``range(count)``.

    A Feistel network permutes the next power of four; values beyond ``count``
    go through it again until they fall inside.
    """
    half = np.ones_like(count)
    while (short := (np.int64(1) << (2 * half)) < count).any():
        half[short] += 1
    mask, out = (np.int64(1) << half) - 1, index.astype(np.int64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo] * 0x9E3779B1 + turn * 0x85EBCA77).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
            mixed ^= mixed >> np.uint64(29)
            mixed *= np.uint64(0x165667B19E3779F9)
            left, right = right, left ^ ((mixed >> np.uint64(33)).astype(np.int64) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= count[todo]]
    return out


def _placed(docs: DataFrame) -> DataFrame:
    """Each row's ``row`` key, ``size`` and the number of its source's words before it."""
    ordered = stage(docs.select("row", "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")),
                                                                          F.lit(WORD_PATTERN)).cast("long").alias("size"))
                    .repartitionByRange("source", "doc_id", "row")
                    .withColumn("part", F.spark_partition_id()), "sizes")
    parts = ordered.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.partitionBy("source").orderBy("part")) - F.col("words")
    inside = Window.partitionBy("source", "part").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, 0)
    offsets = parts.select(F.col("source").alias("of"), F.col("part").alias("in"), before.alias("before"))
    return (ordered.withColumn("upto", F.sum("size").over(inside))
            .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
            .select("row", "doc_id", "source", "size", (F.col("before") + F.col("upto") - F.col("size")).alias("start")))


def _plan(placed: DataFrame) -> DataFrame:
    """One row per source, in code point order and null last, with its weight and target."""
    sources = [(r.source, r.words) for r in placed.groupBy("source").agg(F.sum("size").alias("words")).collect()]
    sources.sort(key=lambda s: (s[0] is None, s[0] or ""))
    weights = [WEIGHTS[i % len(WEIGHTS)] for i in range(len(sources))]
    targets = mix_targets([w for _, w in sources], weights, TOTAL_SHARE * sum(w for _, w in sources))
    rows = [(i, source, words, target) for i, ((source, words), target) in enumerate(zip(sources, targets))]
    return placed.sparkSession.createDataFrame(rows, "source_no int, source string, source_size long, target double")


def _slots(plan: DataFrame, block_words: int, shard_slots: int) -> DataFrame:
    """``shard``, ``source_no``, ``pass``, ``block`` and how many of its words each slot takes."""
    spark, rows = plan.sparkSession, plan.orderBy("source_no").collect()
    kept = [(r.source_no, *divmod(r.source_size, block_words), *divmod(round(r.target), r.source_size))
            for r in rows if r.source_size]
    slots = [passes * (full + bool(tail)) + -(-rest // block_words) for _, full, tail, passes, rest in kept]
    drawn = shard_counts(slots, shard_slots)
    first = np.cumsum(drawn, axis=0) - drawn
    shares = [(shard, *map(int, source), int(first[shard, i]), int(drawn[shard, i]))
              for shard in range(len(drawn)) for i, source in enumerate(kept) if drawn[shard, i]]
    names = ["shard", "source_no", "full", "tail", "passes", "rest", "first", "n"]
    shares = spark.createDataFrame(pd.DataFrame(shares, columns=names, dtype="int64"),
                                   ", ".join(f"{n} long" for n in names))
    per_pass = F.col("full") + (F.col("tail") > 0).cast("long")
    placed = (shares.repartition("shard", "source_no")
              .withColumn("slot", F.explode(F.expr("sequence(first, first + n - 1)")))
              .withColumn("pass", F.expr("slot div (full + if(tail > 0, 1, 0))"))
              .withColumn("at", F.col("slot") % per_pass))
    block = F.pandas_udf(_block_at, "long")
    # The short last block of a source closes each pass; the last pass ends within a block.
    return (placed.withColumn("block", F.when(F.col("at") < F.col("full"), block("at", "full", "source_no", "pass"))
                              .otherwise(F.col("full")))
            .withColumn("words", F.when(F.col("pass") < F.col("passes"), F.lit(block_words))
                        .otherwise(F.least(F.lit(block_words), F.col("rest") - F.col("at") * block_words)))
            .select("shard", "source_no", "pass", "block", "words"))


def _block_at(at: pd.Series, full: pd.Series, source_no: pd.Series, turn: pd.Series) -> pd.Series:
    at, full = at.to_numpy(), np.maximum(full.to_numpy(), 1)
    return pd.Series(permuted(np.minimum(at, full - 1), full, source_no.to_numpy() * 1009 + turn.to_numpy()))


def _taken(placed: DataFrame, slots: DataFrame, plan: DataFrame, block_words: int) -> DataFrame:
    """``row``, ``pass`` and the range of its words (``from``, ``upto``) that each slot takes of a document."""
    numbers = F.broadcast(plan.select("source_no", F.col("source").alias("of")))
    pieces = (placed.where("size > 0").join(numbers, F.col("source").eqNullSafe(F.col("of")))
              .select("row", "source_no", "start", "size", F.explode(F.sequence(
                  F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)))
                  .alias("block")))
    begin = F.col("block") * block_words
    return (pieces.join(slots, ["source_no", "block"])
            .select("row", "pass", F.greatest(begin - F.col("start"), F.lit(0)).alias("from"),
                    F.least(begin + F.col("words") - F.col("start"), F.col("size")).alias("upto"))
            .where(F.col("upto") > F.col("from")))


def mix_sizes(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """How many words the mix takes of every document.

    Columns: ``doc_id``, ``size`` (words; null text: 0), ``source_size``,
    ``target`` (words wanted of the source) and ``taken``. Sources, by code point
    and null last, weigh 5, 2, 1 in turn and share 150% of all words; none gives
    more than twice its size. Repeated rows are mixed one by one, and an empty
    table gives an empty result. Only one row per source reaches the driver.
    """
    placed = stage(_placed(docs.select("doc_id", "source", "text")
                           .withColumn("row", F.monotonically_increasing_id())), "placed")
    plan = _plan(placed)
    taken = (_taken(placed, _slots(plan, block_words, shard_slots), plan, block_words)
             .groupBy("row").agg(F.sum(F.col("upto") - F.col("from")).alias("taken")))
    totals = F.broadcast(plan.select(F.col("source").alias("of"), "source_size", "target"))
    return (placed.join(totals, F.col("source").eqNullSafe(F.col("of"))).join(taken, "row", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix_sizes(read_table(spark, source_dir, "documents"))


def _cut(text: str, ranges: list[tuple[int, int]]) -> str:
    """The given ranges of words, each with the white space between its words."""
    spans = [m.span() for m in re.finditer(WORD_PATTERN, text)]
    return "\n".join(text[spans[a][0]:spans[b - 1][1]] for a, b in ranges)


def mix_documents(docs: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS) -> DataFrame:
    """The mix as documents: a row, with the columns of ``docs``, for each pass over a document.

    A pass that takes all words keeps the text as it is; otherwise the text holds
    the blocks taken, one per line. ``n_chars``, if present, is counted anew.
    Documents without words are not in the mix.
    """
    key, cuts = free_name(docs, "row"), free_name(docs, "ranges")
    keyed = stage(docs.withColumn(key, F.monotonically_increasing_id()), "mixed")
    placed = stage(_placed(keyed.select(F.col(key).alias("row"), "doc_id", "source", "text")), "placed")
    plan = _plan(placed)
    takes = (_taken(placed, _slots(plan, block_words, shard_slots), plan, block_words)
             .groupBy("row", "pass").agg(F.array_sort(F.collect_list(F.struct("from", "upto"))).alias("ranges"),
                                         F.sum(F.col("upto") - F.col("from")).alias("n"))
             .join(placed.select("row", "size"), "row")
             .select(F.col("row").alias(key), F.when(F.col("n") < F.col("size"), F.col("ranges")).alias(cuts)))
    names, at = docs.columns, docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t if r is None else _cut(t, _joined(r))
                     for t, r in zip(batch.column(at).to_pylist(), batch.column(len(names)).to_pylist())]
            columns = [pa.array(texts, pa.string()) if i == at else batch.column(i) for i in range(len(names))]
            yield pa.RecordBatch.from_arrays(columns, names=names)
    mixed = keyed.join(takes, key).select(*(F.col(f"`{n}`") for n in names), cuts).mapInArrow(run, docs.schema)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in names else mixed


def _joined(ranges: list[dict]) -> list[tuple[int, int]]:
    """Ranges that follow each other without a gap as one."""
    out: list[tuple[int, int]] = []
    for r in ranges:
        if out and out[-1][1] == r["from"]:
            out[-1] = (out[-1][0], r["upto"])
        else:
            out.append((r["from"], r["upto"]))
    return out
