"""Removing long passages that occurred before, byte for byte.

Every byte covered by a string of ``SPAN`` bytes that also starts earlier in the
corpus is removed. Documents are read in the order of their ids.

Suffix arrays find the repeats, but only of text that can hold any. From every
span the 32 bytes with the least hash are its anchor, so equal spans have equal
anchors at the same place. An anchor's context holds all spans around it. Anchors
that occur once are dropped. Of equal contexts the first stays, and the others
are repeats as a whole. The remaining contexts of an anchor differ: they go to
one shard, whose suffix array and common prefixes tell which of their spans are
equal. An anchor with more contexts than a shard holds gets several shards, which
are merged by binary search. One with more contexts than a task can hold is divided
first: its spans with few bytes before the anchor all hold the bytes right behind it,
the others those right before it, so equal spans still meet under these longer anchors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from layercake.llm.suffixes import Shard, words_at_every_byte
from layercake.llm.tables import read_table, stage

SPAN = 100
ANCHOR = 32
#: A shard ends with the anchor that fills it; only an anchor of more than
#: ``MOST_SHARDS`` times that size is split.
SHARD_BYTES = 1 << 19
MOST_SHARDS = 16
#: Contexts of one anchor that a task holds at a time, at some 2.5 KB each.
MOST_CONTEXTS = 1 << 16
#: A place in the corpus is the document's rank in its task and the byte, in one number.
PLACE_BITS = 34
#: Stands for a null id.
FIRST_ID = -(1 << 63)


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if reach < width else values


def anchors(text: bytes, span: int = SPAN) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the anchors of all spans of a text of at least ``span`` bytes."""
    words = words_at_every_byte(np.frombuffer(text, np.uint8))
    mixed = (words ^ (words >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    n = len(text) - ANCHOR + 1
    hashes = sum((mixed[i:i + n] * np.uint64(odd) for i, odd in
                  zip(range(0, ANCHOR, 8), (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))),
                 np.zeros(n, np.uint64))
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xFF51AFD7ED558CCD)
    width = span - ANCHOR + 1
    least = _sliding(hashes, width, np.minimum)
    edge = np.zeros(width - 1, np.uint64)
    starts = np.flatnonzero(_sliding(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    return starts, hashes[starts].view(np.int64)


def _contexts(docs: DataFrame, span: int) -> DataFrame:
    """``anchor``, ``context`` (hashes), ``doc``, ``twin``, ``start``, ``size`` and ``lead`` of every anchor's context.

    ``lead`` is the number of its bytes before the anchor.
    """
    schema = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("doc", pa.int64()), ("twin", pa.int64()),
                        ("start", pa.int64()), ("size", pa.int32()), ("lead", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some, found = batch.slice(at, 256), []
                for doc, twin, text in zip(*(c.to_pylist() for c in some.columns)):
                    if len(text) < span:
                        continue
                    places, hashes = anchors(text, span)
                    starts = np.maximum(places - (span - ANCHOR), 0)
                    ends = np.minimum(places + span, len(text))
                    digests = np.fromiter((xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())),
                                          np.uint64, len(starts))
                    n = len(starts)
                    found.append((hashes, digests.view(np.int64), np.full(n, doc), np.full(n, twin), starts,
                                  (ends - starts).astype(np.int32), (places - starts).astype(np.int32)))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], schema=schema)
    return docs.select("doc", "twin", "text").mapInArrow(
        run, "anchor long, context long, doc long, twin long, start long, size int, lead int")


def _sort_out(contexts: DataFrame) -> DataFrame:
    """The contexts that can hold repeats: later copies, and first ones whose anchor has others.

    Copies lose their ``anchor``. A text that repeats an anchor can have the same
    context for several of them; it counts once, for the first. Running windows pass
    over an anchor's rows in a stream, so a frequent anchor needs no more memory than
    a rare one.
    """
    rows = Window.partitionBy("anchor").orderBy("context", "doc", "twin", "start", "lead")
    upto = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    place = F.struct(*(c for c in contexts.columns if c not in ("anchor", "context")))
    itself = F.lit(True)
    for c in ("doc", "twin", "start"):
        itself &= F.lag(c).over(rows) == F.col(c)
    other = F.col("fresh") & (F.col("nth") == 2)
    kept = (contexts.withColumn("fresh", ~F.lag("context").over(rows).eqNullSafe(F.col("context")))
            .withColumn("nth", F.count_if("fresh").over(upto)).withColumn("first", F.first(place).over(upto))
            .withColumn("itself", itself).where("nth > 1 and fresh or not fresh and not itself")
            .select(F.when(F.col("fresh"), F.col("anchor")).alias("anchor"),
                    F.explode(F.when(other, F.array(place, "first")).otherwise(F.array(place))).alias("at")))
    return kept.select("anchor", "at.*")


def _shared_spans(pieces: DataFrame, span: int, shard_bytes: int) -> DataFrame:
    """``doc``, ``twin``, ``start``, ``end`` of the runs of repeated spans inside an anchor's contexts."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc", "twin", "start", "end")])

    def runs(shards: list[list[tuple]]) -> pa.RecordBatch:
        """Runs of repeats in shards that may share anchors."""
        owners = sorted({(row[1], row[2]) for rows in shards for row in rows})
        rank = {owner: i for i, owner in enumerate(owners)}
        built = [Shard([row[4] for row in rows],
                       np.array([(rank[row[1], row[2]] << PLACE_BITS) + row[3] for row in rows], np.int64), span)
                 for rows in shards]
        for shard in built:
            for other in built:
                if other is not shard:
                    shard.merge(other)
        places = np.unique(np.concatenate([shard.repeats() for shard in built]))
        first = np.flatnonzero(np.diff(places, prepend=-span - 1) > span)
        begins, ends = places[first], places[np.append(first[1:], len(places)) - 1] if len(places) else places
        doc, twin = np.array(owners, np.int64)[begins >> PLACE_BITS].T if len(places) else (places, places)
        low = (1 << PLACE_BITS) - 1
        return pa.RecordBatch.from_arrays([pa.array(c) for c in (doc, twin, begins & low, (ends & low) + span)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards, size, last = [[]], 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= shard_bytes and (row[0] != last or size >= MOST_SHARDS * shard_bytes):
                    if row[0] != last:
                        yield runs(shards)
                        shards = []
                    shards.append([])
                    size = 0
                shards[-1].append(row)
                size, last = size + len(row[4]), row[0]
        if shards[0]:
            yield runs(shards)
    return (pieces.repartition(F.col("anchor")).sortWithinPartitions("anchor", "doc", "twin", "start")
            .mapInArrow(run, "doc long, twin long, start long, end long"))


def _cut_pieces(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted contexts: ``anchor``, ``doc``, ``twin``, ``start``, ``lead``, ``piece``."""
    by_doc = wanted.groupBy("doc", "twin").agg(F.collect_list(F.struct("anchor", "start", "size", "lead")).alias("at"))
    return (docs.select("doc", "twin", "text").join(by_doc, ["doc", "twin"])
            .select("doc", "twin", "text", F.explode("at").alias("at"))
            .select("at.anchor", "doc", "twin", "at.start", "at.lead",
                    F.expr("substring(text, int(at.start) + 1, at.size)").alias("piece")))


def _halves(pieces: DataFrame, span: int) -> DataFrame:
    """Contexts of longer anchors, two for each piece, as ``_contexts`` gives them.

    The spans of a piece have ``low`` to ``high`` bytes before the anchor. Each half
    of that range is a context of its own, and the bytes that all its spans share
    are its anchor.
    """
    middle = F.expr("(low + high) div 2").cast("int")
    ranges = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct((middle + 1).alias("low"), F.col("high")))
    return (pieces.withColumn("range", F.explode(ranges))
            .withColumn("most", F.least("range.high", "lead"))
            .withColumn("least", F.greatest(F.col("range.low"), F.col("lead") + span - F.octet_length("piece")))
            .where("least <= most")
            .withColumn("shared", F.expr(f"substring(piece, lead - range.low + 1, {span} - range.high + range.low)"))
            .withColumn("piece", F.expr(f"substring(piece, lead - most + 1, {span} + most - least)"))
            .select(F.xxhash64("anchor", "range.low", "shared").alias("anchor"), F.xxhash64("piece").alias("context"),
                    "doc", "twin", (F.col("start") + F.col("lead") - F.col("most")).alias("start"),
                    F.octet_length("piece").alias("size"), F.col("most").alias("lead"), "piece", "range.low", "range.high"))


def _divided(texts: DataFrame, found: DataFrame, span: int, most_contexts: int) -> tuple[DataFrame, DataFrame]:
    """Pieces with at most ``most_contexts`` to an anchor, and the copies found on the way.

    Ranges halve until they hold a single span, whose equals are all copies.
    """
    def crowded(rows: DataFrame) -> DataFrame:
        return stage(rows.where("anchor is not null").groupBy("anchor").agg(F.count("*").alias("n"))
                     .where(F.col("n") > most_contexts).select("anchor"), "crowded-anchors")
    columns = ["anchor", "doc", "twin", "start", "piece"]
    copies = found.where("anchor is null").select("doc", "twin", "start", "size")
    wanted, many = found.where("anchor is not null"), crowded(found)
    if many.isEmpty():
        return _cut_pieces(texts, wanted).select(columns), copies
    pieces = _cut_pieces(texts, wanted.join(many, "anchor", "left_anti")).select(columns)
    rest = (_cut_pieces(texts, wanted.join(many, "anchor", "left_semi"))
            .withColumns({"low": F.lit(0), "high": F.lit(span - ANCHOR)}))
    while not many.isEmpty():
        found = stage(_sort_out(_halves(rest, span)), "divided-contexts")
        copies = copies.unionByName(found.where("anchor is null").select("doc", "twin", "start", "size"))
        wanted, many = found.where("anchor is not null"), crowded(found)
        pieces = pieces.unionByName(wanted.join(many, "anchor", "left_anti").select(columns))
        rest = wanted.join(many, "anchor", "left_semi")
    return pieces, copies


def repeated_spans(docs: DataFrame, span: int = SPAN, shard_bytes: int = SHARD_BYTES,
                   most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """``doc_id``, ``text`` (as UTF-8 bytes) and ``spans`` (``start``, ``end``) of every row.

    ``spans`` are the bytes to remove, overlapping ones not yet joined. A null text
    is empty. A null id comes before all others; rows that share an id are
    ordered by a hash of their text, and of rows equal in id and text all get the
    spans of the first. Other columns are not read.
    """
    if span < ANCHOR:
        raise ValueError(f"a span has at least {ANCHOR} bytes")
    ids = docs.agg(F.count("*"), F.count_distinct(F.coalesce("doc_id", F.lit(FIRST_ID)))).first()
    twin = F.xxhash64("text") if ids[0] > ids[1] else F.lit(0).cast("long")
    texts = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST_ID)).alias("doc"),
                        twin.alias("twin"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = stage(_sort_out(_contexts(texts, span)), "contexts")
    pieces, copies = _divided(texts, found, span, most_contexts)
    spans = copies.select("doc", "twin", "start", (F.col("start") + F.col("size")).alias("end"))
    spans = (spans.unionByName(_shared_spans(pieces, span, shard_bytes)).groupBy("doc", "twin")
             .agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    return texts.join(spans, ["doc", "twin"], "left").select("doc_id", "text", "spans")


def _joined(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Maximal runs of removed bytes in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, span: int = SPAN, shard_bytes: int = SHARD_BYTES,
                    most_contexts: int = MOST_CONTEXTS) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that stay) of every row.

    Cuts may fall inside a character. See ``repeated_spans`` for odd rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                some, rows = batch.slice(at, 1024), []
                for text, spans in zip(some.column(1).to_pylist(), some.column(2).to_pylist()):
                    gone = _joined(spans)
                    edges = [0, *(e for s in gone for e in s), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                    rows.append((len(text), len(text) - len(kept), len(gone), kept))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), *(pa.array(c, t) for c, t in
                                       zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
    kind = dict(docs.dtypes)["doc_id"]
    return repeated_spans(docs, span, shard_bytes, most_contexts).mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeats takes from every document, and a digest of what stays."""
    cleaned = without_repeats(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
