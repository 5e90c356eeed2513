"""Near-duplicate documents by 64-bit similarity fingerprints.

A fingerprint takes the majority of each bit over the hashes of the text's word
shingles, so that small edits flip few bits. Documents whose fingerprints
differ in at most ``max_bits`` (2) bits are linked, and groups of linked
documents share the smallest document id.

Links come from an inverted index over the fingerprint's eight byte positions.
Two linked fingerprints agree in at least six of their eight positional bytes.
Each posting is therefore keyed by six positions and their values, so a pair
meets in a posting exactly when its count of shared bytes reaches that minimum,
and the bits are then compared. Members of a posting differ in two bytes only:
a posting holds at most 65,536 distinct fingerprints, however common a text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from layercake.llm.graph import components
from layercake.llm.tables import read_table, stage

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
BYTES = 8
#: Postings up to this size are compared pair by pair, larger ones through the space of values.
PAIRWISE = 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned fingerprint of a UTF-8 text; 0 when it has no words.

    ``bytes.lower`` and ``bytes.split`` know ASCII letters and white space only.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))) or [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[start:start + 4096].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a signed long) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "bits"])
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
            .mapInArrow(run, "doc_id long, bits long"))


def _flipped_minimum(labels: np.ndarray) -> np.ndarray:
    """For every 16-bit value the least label among it and its one-bit neighbours."""
    values = np.arange(len(labels))
    return np.minimum.reduce([labels, *(labels[values ^ (1 << b)] for b in range(16))])


def posting_roots(members: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """For each fingerprint of one posting the least index it reaches by links.

    ``members`` are distinct unsigned fingerprints that differ in two bytes at most.
    """
    n = len(members)
    roots = np.arange(n)
    if n <= PAIRWISE or max_bits != 2:
        linked = np.empty((n, n), bool)
        for start in range(0, n, PAIRWISE):
            linked[start:start + PAIRWISE] = np.bitwise_count(
                members[start:start + PAIRWISE, None] ^ members[None, :]) <= max_bits
        while True:
            reached = np.where(linked, roots[None, :], n).min(axis=1)
            if (reached == roots).all():
                return roots
            roots = reached
    spread = np.bitwise_or.reduce(members ^ members[0])
    where = [b for b in range(BYTES) if (int(spread) >> (8 * b)) & 255]
    low = sum(((members >> np.uint64(8 * b)) & np.uint64(255)).astype(np.int64) << (8 * i)
              for i, b in enumerate(where))
    space = np.full(65536, n)
    while True:
        # Two values are at most two bits apart exactly if one value is next to both.
        space[:] = n
        space[low] = roots
        reached = _flipped_minimum(_flipped_minimum(space))[low]
        if (reached == roots).all():
            return roots
        roots = reached


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``u``, ``v`` that connect all fingerprints within ``max_bits`` bits.

    ``prints`` has distinct ``bits``. Within a posting every member is tied to
    its group's first member, so no pairs are listed.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("postings over six byte positions find distances up to two bits")
    keys = [sum(255 << (8 * b) for b in kept) for kept in combinations(range(BYTES), BYTES - 2)]
    signed = [k - (1 << 64) if k >> 63 else k for k in keys]
    postings = (prints
                .select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(k)) for k in signed)))
                        .alias("positions", "value"))
                .groupBy("positions", "value").agg(F.collect_list("bits").alias("members"))
                .where(F.size("members") > 1).select("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [np.empty((0, 2), np.int64)]
            for row in batch.column(0):
                members = np.sort(row.values.to_numpy(zero_copy_only=False))
                roots = members[posting_roots(members.view(np.uint64), max_bits)]
                edges.append(np.column_stack([members, roots])[members != roots])
            u, v = np.concatenate(edges).T
            yield pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])
    return postings.mapInArrow(run, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Rows with a null id keep their group's id; repeated rows stay repeated.
    An empty table gives an empty result. Other columns are not read.
    """
    prints = stage(fingerprints(docs, shingle_words), "fingerprints")
    distinct = prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc"))
    roots = components(fingerprint_links(distinct.select("bits"), max_bits))
    owned = distinct.join(roots.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_doc", F.coalesce("root", "bits").alias("root"))
    groups = owned.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = stage(owned.join(groups, "root").select("bits", "component_id"), "groups")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The documents whose id is the smallest of its near-duplicate group.

    Documents with a null id belong to no group and stay.
    """
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id is null"))
