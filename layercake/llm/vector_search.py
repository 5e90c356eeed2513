"""Exact top-k search by inner product with M-trees.

Vectors are lengthened by one coordinate so that all of a shard have the same
norm; the largest inner product then belongs to the nearest vector, and metric
bounds apply. Each shard of vectors becomes an M-tree: pages of vectors under
routing vectors with covering radii, each entry with its distance to its parent.
A block of queries walks a tree best-first. Stored distances and the triangle
inequality rule out pages and entries without computing their distance; a page that
remains is scored for all queries that still need it in one matrix product. Scores
are exact integer inner products.
"""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layercake.llm.tables import read_table, stage

SCALE = 64
TOP = 20
QUERY_EVERY = 20
PAGE_ENTRIES = 512
FANOUT = 16
#: Vectors per tree and queries per block, which one task holds. Trees grow with the table up to
#: the larger number: fewer trees mean fewer answers to merge.
SHARD_VECTORS = (16_384, 65_536)
BLOCK_QUERIES = 16_384
#: Queries that walk a tree together.
WALKERS = 2_048


@dataclass
class Page:
    """A node: its entries' distances to its routing vector, and pages or rows below."""

    routing: np.ndarray
    radius: float
    to_parent: np.ndarray
    children: list["Page"] | None
    rows: np.ndarray | None


class MTree:
    """An M-tree over integer vectors for searches by inner product."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, page_entries: int = PAGE_ENTRIES) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, vectors = ids[order], vectors[order]
        largest = int(np.abs(vectors).max(initial=0))
        self.vectors = vectors.astype(next((t for t in (np.int8, np.int16, np.int32) if largest <= np.iinfo(t).max), np.int64))
        norms = (vectors.astype(np.float64) ** 2).sum(axis=1)
        self.norm = float(norms.max(initial=0))
        self.page_entries = page_entries
        points = np.column_stack([vectors.astype(np.float64), np.sqrt(self.norm - norms)])
        self.root = self._build(points, np.arange(len(ids))) if len(ids) else None

    def _build(self, points: np.ndarray, rows: np.ndarray) -> Page:
        centre = points[rows].mean(axis=0)
        away = _distances(points[rows], centre)
        if len(rows) <= self.page_entries:
            near = np.argsort(away, kind="stable")
            return Page(centre, float(away.max()), away[near], None, rows[near])
        # Routing vectors far from each other; every row goes to the nearest.
        chosen, nearest, least = [int(away.argmax())], np.zeros(len(rows), np.int64), np.full(len(rows), np.inf)
        for i in range(FANOUT):
            distance = _distances(points[rows], points[rows[chosen[-1]]])
            nearest[distance < least] = i
            least = np.minimum(distance, least)
            chosen.append(int(least.argmax()))
        groups = [rows[nearest == i] for i in range(FANOUT) if (nearest == i).any()]
        if max(map(len, groups)) > 0.9 * len(rows):  # alike vectors: any even split is as good
            groups = np.array_split(rows[np.argsort(away, kind="stable")], FANOUT)
        children = [self._build(points, g) for g in groups]
        to_parent = np.array([math.dist(c.routing, centre) for c in children])
        return Page(centre, float(away.max()), to_parent, children, None)

    def search(self, queries: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each query's ``top`` largest inner products, ties to smaller ids: row of the query, id and score.

        The queries walk the tree together, best page first; a page is opened only
        for those that it may still hold a better vector for.
        """
        best = Best(len(queries), top)
        if self.root is None or not len(queries):
            return best.found(self.ids)
        points = np.pad(queries, ((0, 0), (0, 1)))
        offset = (queries ** 2).sum(axis=1) + self.norm
        slack = 1e-6 * (1 + np.sqrt(offset))
        first = _distances(points, self.root.routing)
        queue, count = [(0.0, 0, np.arange(len(queries)), first, self.root)], 0
        while queue:
            _, _, asking, away, page = heapq.heappop(queue)
            reach = np.sqrt(np.maximum(offset[asking] - 2 * best.least(asking), 0)) + slack[asking]
            near = away - page.radius <= reach
            asking, away, reach = asking[near], away[near], reach[near]
            if page.children is None:
                # The entries lie in order of their distance to the routing vector.
                low, high = (away - reach).min(initial=math.inf), (away + reach).max(initial=-math.inf)
                rows = page.rows[slice(*np.searchsorted(page.to_parent, [low, np.nextafter(high, math.inf)]))]
                if len(rows):
                    best.add(asking, rows, queries[asking] @ self.vectors[rows].T.astype(np.float64))
                continue
            for to_parent, child in zip(page.to_parent, page.children):
                near = np.abs(away - to_parent) - child.radius <= reach
                if near.any():
                    count += 1
                    distance = _distances(points[asking[near]], child.routing)
                    heapq.heappush(queue, (float((distance - child.radius).min()), count, asking[near], distance, child))
        return best.found(self.ids)


class Best:
    """The best rows found so far for each of several queries."""

    def __init__(self, queries: int, top: int) -> None:
        self.top = top
        self.scores = np.full((queries, top), -math.inf)
        self.rows = np.zeros((queries, top), np.int64)

    def least(self, queries: np.ndarray) -> np.ndarray:
        """The score that a further row must reach."""
        return self.scores[queries, -1]

    def add(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of ``rows`` (columns) for ``queries`` (rows)."""
        which, column = np.nonzero(scores >= self.least(queries)[:, None])
        better = np.unique(which)
        query = np.concatenate([np.repeat(better, self.top), which])
        row = np.concatenate([self.rows[queries[better]].ravel(), rows[column]])
        score = np.concatenate([self.scores[queries[better]].ravel(), scores[which, column]])
        order = np.lexsort((row, -score, query))
        starts = np.searchsorted(query[order], better)
        kept = order[starts[:, None] + np.arange(self.top)]
        self.rows[queries[better]], self.scores[queries[better]] = row[kept], score[kept]

    def found(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, place = np.nonzero(self.scores > -math.inf)
        return query, ids[self.rows[query, place]], self.scores[query, place].astype(np.int64)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - centre) ** 2).sum(axis=1))


def _matrix(values: pa.Array) -> np.ndarray:
    """Lists of integers as rows, the shorter ones filled up with zeros."""
    lengths = np.array([len(v) for v in values], np.int64)
    out = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = values.flatten().to_numpy()
    return out


def integer_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``ints``, each component times ``scale`` rounded down.

    Rows whose id or vector is null, or that hold a null or non-finite
    component, are left out. Of rows with the same id only the one with the least
    vector counts.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where("vec_id is not null and embedding is not null").where(whole)
            .select(F.col("vec_id").cast("long"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("ints"))
            .groupBy("vec_id").agg(F.min("ints").alias("ints")))


def _trees(points: DataFrame, shards: int) -> DataFrame:
    """``shard`` and ``tree``: an M-tree for each shard of the vectors."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, ids, ints in zip(batch.column(0), batch.column(1), batch.column(2)):
                tree = MTree(ids.values.to_numpy(), _matrix(ints.values))
                yield pa.RecordBatch.from_pydict({"shard": [shard.as_py()], "tree": [pickle.dumps(tree)]},
                                                 schema=pa.schema([("shard", pa.int32()), ("tree", pa.binary())]))
    return stage(points.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int"))
                 .repartition(shards, "shard").groupBy("shard")
                 .agg(F.collect_list("vec_id").alias("ids"), F.collect_list("ints").alias("ints"))
                 .select("shard", F.col("ids"), F.col("ints")).mapInArrow(build, "shard int, tree binary"), "trees")


def _meetings(groups: DataFrame, trees: DataFrame, blocks: int, shards: int) -> DataFrame:
    """``tree``, ``firsts`` and ``ints``: every tree beside every block of distinct queries.

    Both sides are dealt to the tasks that search them. A broadcast would gather the
    blocks at the driver, once for every tree.
    """
    def every(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = (groups.groupBy(F.pmod(F.xxhash64("first"), F.lit(blocks)).cast("int").alias("block"))
             .agg(F.collect_list("first").alias("firsts"), F.collect_list("ints").alias("ints"))
             .withColumn("shard", every(shards)))
    placed = trees.withColumn("block", every(blocks))
    return (asked.repartition(blocks * shards, "block", "shard").hint("merge")
            .join(placed.repartition(blocks * shards, "block", "shard"), ["block", "shard"]).select("tree", "firsts", "ints"))


def top_products(queries: DataFrame, vectors: DataFrame, top: int = TOP) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``top`` largest inner products.

    Both tables have ``vec_id`` and ``ints``. A query is no candidate for itself;
    ties go to the smaller ``vec_id``, and fewer rows are returned if there are
    fewer candidates. Equal queries are searched once, and of equal vectors only
    the first ``top`` + 1 can ever be returned, so only these enter the trees.
    Missing components count as zero.
    """
    copies = Window.partitionBy("ints").orderBy("vec_id")
    points = stage(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= top + 1)
                   .select("vec_id", "ints"), "points")
    size = points.count()
    shards = max(1, -(-size // min(max(SHARD_VECTORS[0], size // 32), SHARD_VECTORS[1])))
    groups = stage(queries.groupBy("ints").agg(F.min("vec_id").alias("first")), "distinct-queries")
    blocks = max(1, -(-groups.count() // BLOCK_QUERIES))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, firsts, ints in zip(batch.column(0), batch.column(1), batch.column(2)):
                tree = pickle.loads(data.as_py())
                width = tree.vectors.shape[1]
                wanted = _matrix(ints.values)[:, :width].astype(np.float64)
                wanted = np.pad(wanted, ((0, 0), (0, width - wanted.shape[1])))
                for start in range(0, len(wanted), WALKERS):
                    query, ids, scores = tree.search(wanted[start:start + WALKERS], top + 1)
                    first = firsts.values.to_numpy()[start + query]
                    yield pa.RecordBatch.from_arrays([pa.array(first), pa.array(ids), pa.array(scores)],
                                                     names=["first", "vec_id", "score"])
    found = (_meetings(groups, _trees(points, shards), blocks, shards)
             .mapInArrow(search, "first long, vec_id long, score long"))
    best = Window.partitionBy("first").orderBy(F.desc("score"), "vec_id")
    merged = stage(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= top + 1), "found")
    # Stored vectors and answers take far more memory than their files: neither side is gathered at the driver.
    answers = (queries.join(groups.hint("merge"), "ints").select(F.col("vec_id").alias("query_id"), "first")
               .join(merged.hint("merge"), "first")
               .where("query_id <> vec_id"))
    ranked = Window.partitionBy("query_id").orderBy("place")
    return (answers.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The vectors most similar to every twentieth vector."""
    vectors = integer_vectors(read_table(spark, source_dir, "embeddings"))
    return top_products(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
