"""Near-duplicate vectors: groups linked by a cosine of 0.93 or more, within a label.

Candidates come from random-hyperplane sign hashing: in each of several tables a
vector falls into the bucket that the signs of its products with random directions
name. It is compared with its bucket's first vector, so a bucket of any size gives one
pair per member, and then with those of its bucket that this left in other groups, so
no link is lost to a stranger that comes first. Buckets are fine enough to hold few
strangers. Their fineness and the number of tables follow from the table's size, so that
a pair at the threshold is found with the same probability at every size.

Candidates are verified by exact cosine, and distributed connected components join
the verified ones. Vectors of one component are then compared in blocks to count
everyone's links. In a component larger than a block, the vectors close to its centre
are all linked with each other by the triangle inequality: they are counted, not
compared, so a third of all rows may be near copies of one vector.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.llm.graph import components
from layercake.llm.tables import read_table, stage

LEAST_COSINE = 0.93
#: Probability that the tables bring a pair at the threshold together.
RECALL = 0.999
#: Bits beyond those that would give every vector a bucket of its own: 1 stranger in 32 buckets.
SPARE_BITS = 5
SEED = 11
BLOCK_VECTORS = 1024
#: Parts that the members of one component are dealt over while they learn its size and centre.
PARTS = 64


def table_shape(vectors: int, least_cosine: float = LEAST_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Bits per table and number of tables for so many comparable vectors."""
    bits = min(62, max(vectors - 1, 1).bit_length() + SPARE_BITS)
    together = (1 - math.acos(least_cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - together))


def _matrix(lists: pa.ListArray) -> np.ndarray:
    """Lists of numbers as rows in double precision, the shorter ones filled up with zeros."""
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _usable(vectors: DataFrame) -> DataFrame:
    """``row``, ``label`` and ``unit`` (the vector at length one) of every vector that can be linked."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("embedding"))
            values /= np.maximum(np.abs(values).max(axis=1, initial=0), 1e-300)[:, None]
            values /= np.sqrt((values ** 2).sum(axis=1))[:, None]
            units = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * values.shape[1], pa.int32()), values.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("label"), units], names=["row", "label", "unit"])
    kind = dict(vectors.dtypes)["label"]
    return (vectors.where("label is not null and embedding is not null").where(finite)
            .where(F.exists("embedding", lambda x: x != 0)).select("row", "label", "embedding")
            .mapInArrow(scale, f"row long, label {kind}, unit array<double>"))


def _buckets(units: DataFrame, bits: int, tables: int) -> DataFrame:
    """``row`` and ``bucket`` of every vector in every table."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.empty((0, bits * tables))
        for batch in batches:
            values = _matrix(batch.column("unit"))
            if len(planes) < values.shape[1]:  # the same directions for the components before
                planes = np.random.default_rng(SEED).standard_normal((values.shape[1], bits * tables))
            for start in range(0, len(values), BLOCK_VECTORS):
                some = values[start:start + BLOCK_VECTORS]
                signs = (some @ planes[:values.shape[1]] > 0).reshape(len(some), tables, bits)
                keys = signs @ (1 << np.arange(bits, dtype=np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * tables, pa.int32()), keys.ravel())
                part = batch.slice(start, len(some))
                yield pa.RecordBatch.from_arrays([part.column("row"), part.column("label"), lists], names=["row", "label", "keys"])
    kind = dict(units.dtypes)["label"]
    return (units.mapInArrow(sign, f"row long, label {kind}, keys array<long>")
            .select("row", "label", F.posexplode("keys").alias("table", "key"))
            .select("row", F.xxhash64("label", "table", "key").alias("bucket")))


def linked_groups(units: DataFrame, least_cosine: float = LEAST_COSINE, recall: float = RECALL,
                  block: int = BLOCK_VECTORS) -> DataFrame:
    """``node`` and ``root`` of the vectors that a cosine of ``least_cosine`` or more links within their label.

    First every vector is compared with the first of each of its buckets. Whoever of a
    bucket is not in one group by then is compared with the rest of the bucket.
    """
    crowd = units.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    buckets = stage(_buckets(units, *table_shape(crowd, least_cosine, recall)), "buckets")
    firsts = buckets.groupBy("bucket").agg(F.min("row").alias("first"), F.count("*").alias("size")).where("size > 1")
    shared = stage(buckets.join(firsts, "bucket"), "shared-buckets")
    pairs = shared.where("row <> first").select("row", "first").distinct()
    sides = (pairs.join(units, "row")
             .join(units.select(F.col("row").alias("first"), F.col("label").alias("its_label"), F.col("unit").alias("its_unit")), "first")
             .where("label = its_label").select("row", "first", "unit", "its_unit"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = _matrix(batch.column("unit")), _matrix(batch.column("its_unit"))
            both = min(one.shape[1], two.shape[1])
            near = np.einsum("ij,ij->i", one[:, :both], two[:, :both]) >= least_cosine
            yield pa.RecordBatch.from_arrays([c.filter(pa.array(near)) for c in batch.columns[:2]], names=["u", "v"])
    groups = components(sides.mapInArrow(verify, "u long, v long"))
    # In a bucket of two, the second has met the first.
    bridges = stage(_bridges(shared.where("size > 2").select("bucket", "row"), groups, units, least_cosine, block), "bridges")
    if bridges.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(bridges))


def _bridges(buckets: DataFrame, groups: DataFrame, units: DataFrame, least_cosine: float, block: int) -> DataFrame:
    """Edges between groups (``node``, ``root``) of which two vectors of a bucket are linked.

    The members of a bucket's largest group are at home there; all others are compared
    with every member, block by block.
    """
    placed = (buckets.join(groups.withColumnRenamed("node", "row"), "row", "left")
              .withColumn("root", F.coalesce("root", "row")))
    sizes = (placed.groupBy("bucket", "root").count().groupBy("bucket")
             .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.sum("count").alias("size"),
                  F.count("*").alias("groups"), F.max("count").alias("most")).where("groups > 1")
             .select("bucket", "main", "size", (F.col("size") - F.col("most")).alias("others")))
    mixed = (placed.join(sizes, "bucket").join(units.select("row", "unit", "label"), "row")
             .withColumn("core", F.col("root") == F.col("main")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((0, 2), np.int64)]
            for i in range(batch.num_rows):
                tile = batch.column(0).slice(i, 1).flatten()
                at_home, root = (tile.field(c).to_numpy(zero_copy_only=False) for c in range(2))
                units = _matrix(tile.field(2))
                home, guest = np.nonzero(units[at_home] @ units[~at_home].T >= least_cosine)
                found.append(np.unique(np.column_stack([root[at_home][home], root[~at_home][guest]]), axis=0))
            edges = np.concatenate(found)
            edges = edges[edges[:, 0] != edges[:, 1]]
            yield pa.RecordBatch.from_arrays([pa.array(edges[:, 0]), pa.array(edges[:, 1])], names=["u", "v"])
    return _tiles(mixed, ["bucket", "label"], ["root", "unit"], block).mapInArrow(compare, "u long, v long").distinct()


def _angle(unit, centre):
    """Angle in radians between two arrays of numbers, the second of any length."""
    def dot(a, b):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + F.coalesce(x, F.lit(0.0)))
    return F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), dot(unit, centre) / F.sqrt(dot(centre, centre)))))


def _with_facts(members: DataFrame, facts: DataFrame) -> DataFrame:
    """``members`` with what ``facts`` tells of large components, a component spread over many tasks."""
    spread = facts.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    return (members.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(PARTS)))
            .join(spread, ["root", "part"], "left").drop("part"))


def _tiles(members: DataFrame, keys: list[str], columns: list[str], block: int) -> DataFrame:
    """``members``: a block of a group's members at home and one of its members that are not ``core``.

    Every member of the group (``keys``) has a home block and meets every block of the
    members that are not core. The group has ``size`` members, ``others`` of them not core.
    """
    def blocks(rows):
        return F.ceil(rows / block).cast("int")

    def meet(count):
        return F.explode(F.sequence(F.lit(0), blocks(F.col(count)) - 1))

    def own(count):
        return F.pmod(F.xxhash64("row"), blocks(F.col(count))).cast("int")
    homes = members.select(*keys, own("size").alias("home"), meet("others").alias("guests"), F.lit(True).alias("at_home"), *columns)
    guests = members.where("not core").select(*keys, meet("size").alias("home"), own("others").alias("guests"),
                                              F.lit(False).alias("at_home"), *columns)
    return (homes.unionByName(guests).groupBy(*keys, "home", "guests")
            .agg(F.collect_list(F.struct("at_home", *columns)).alias("members")).select("members"))


def count_links(members: DataFrame, least_cosine: float = LEAST_COSINE, block: int = BLOCK_VECTORS) -> DataFrame:
    """``row`` and ``n_links``: how many others of its component each vector is linked with.

    ``members`` has ``row``, ``root`` (the component) and ``unit``. Vectors within half
    the linking angle of a large component's centre are core: linked with each other
    for certain. All others are compared with every member, block by block, so a task
    holds two blocks at most.
    """
    large = (members.groupBy("root").agg(F.count("*").alias("size")).where(F.col("size") > block))
    centres = (_with_facts(members, large).where("size is not null").groupBy("root", "size")
               .agg(vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("centre")))
    # A margin well above rounding: a pair at the very edge is compared, not assumed.
    within = math.acos(least_cosine) / 2 - 1e-6
    placed = stage(_with_facts(members, centres).select(
        "row", "root", "unit", F.coalesce("size", F.lit(1)).alias("size"),
        (F.col("centre").isNotNull() & (_angle(F.col("unit"), F.col("centre")) <= within)).alias("core")), "members")
    counts = (placed.where(F.col("size") > block).groupBy("root")
              .agg(F.count_if("core").alias("cores"), F.count_if(~F.col("core")).alias("others")))
    sized = _with_facts(placed, counts).withColumn("others", F.coalesce("others", F.lit(1)))

    tiles = _tiles(sized.where("others > 0"), ["root"], ["row", "core", "unit"], block)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, links = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for i in range(batch.num_rows):
                tile = batch.column(0).slice(i, 1).flatten()
                at_home, row, core = (tile.field(c).to_numpy(zero_copy_only=False) for c in range(3))
                units = _matrix(tile.field(3))
                near = units[at_home] @ units[~at_home].T >= least_cosine
                near &= row[at_home][:, None] != row[~at_home]
                # Guests count their links with members at home; core members those with guests.
                rows += [row[~at_home], row[at_home][core[at_home]]]
                links += [near.sum(axis=0), near[core[at_home]].sum(axis=1)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(rows)), pa.array(np.concatenate(links))], names=["row", "links"])
    sure = sized.where("core").select("row", (F.col("cores") - 1).alias("links"))
    return (tiles.mapInArrow(compare, "row long, links long").unionByName(sure)
            .groupBy("row").agg(F.sum("links").alias("n_links")))


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, recall: float = RECALL,
                           block: int = BLOCK_VECTORS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Vectors are compared if their labels are equal and not null. Null, empty and zero
    vectors and those with a null or non-finite component are linked with nothing. Of
    vectors of different lengths the shorter has zeros at its end. Rows count one by
    one: a repeated row is another vector, linked with the first. ``component_id`` is
    the smallest id of the group and ``kept`` marks the rows that have it; a null id is
    kept only if its group has no other. Other columns are not read.
    """
    rows = stage(vectors.select(F.monotonically_increasing_id().alias("row"), "vec_id", "embedding", "label"), "vectors")
    units = stage(_usable(rows), "units")
    roots = linked_groups(units, least_cosine, recall, block)
    members = stage(units.join(roots.withColumnRenamed("node", "row"), "row").select("row", "root", "unit"), "grouped")
    links = count_links(members, least_cosine, block)
    grouped = rows.select("row", "vec_id").join(members.select("row", "root"), "row")
    named = grouped.join(grouped.groupBy("root").agg(F.min("vec_id").alias("component_id")), "root").select("row", "component_id")
    return (rows.select("row", "vec_id").join(named.withColumn("grouped", F.lit(True)), "row", "left").join(links, "row", "left")
            .withColumn("component_id", F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("vec_id")))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))


def embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and group of every vector."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))
