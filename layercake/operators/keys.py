"""Gap-free surrogate keys without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the ordering (Spark samples the
bounds), sorted within each partition and stamped with their position, then
materialised with a reliable checkpoint so positions never change on a retry.
A tiny table of row counts per (partition, group) gives every partition its
offset; the key is offset + position. Work and memory per task stay bounded by
the partition size, whatever the table size.

A random tie-breaker is appended to the ordering, so a huge run of identical
rows (which may take consecutive keys in any order) is spread over many range
partitions instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.session import reliable_checkpoint

_POS = "__lc_pos"
_SALT = "__lc_salt"
_PART = "__lc_part"
_FIRST = "__lc_first"
_CNT = "__lc_cnt"
_OFFSET = "__lc_offset"

# monotonically_increasing_id() puts the partition index in the upper 31 bits
# and the row position within the partition in the lower 33 bits.
_POSITION_BITS = 33

#: Offset rows that are broadcast at most; each takes some tens of bytes.
BROADCAST_OFFSETS = 200_000


#: Dimension versions that are broadcast at most, some 110 bytes each.
BROADCAST_VERSIONS = 1_000_000


def looked_up(versions: DataFrame) -> DataFrame:
    """Dimension versions as the side of a join that orders are looked up in.

    The join keeps them in hash tables, so the orders need no sorting, however many
    belong to one key. Few versions are broadcast, unless the session has switched
    broadcast joins off; many are shuffled.
    """
    allowed = not versions.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return versions.hint("broadcast" if allowed and versions.count() <= BROADCAST_VERSIONS else "shuffle_hash")


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tie_breaker(seed: int) -> Column:
    """A random number from 0 to 65,535 that spreads equal rows over range partitions.

    Every row carries it through a shuffle, where random bytes cannot be compressed.
    """
    return F.floor(F.rand(seed=seed) * 65_536).cast("int")


def surrogate_key(df: DataFrame, order_by: Sequence[Column | str], name: str, *,
                  group_by: Sequence[str] = (), start: int | Column = 0,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 64-bit keys ``start + 1 .. start + n`` in ``order_by`` order.

    ``order_by`` items sort ascending with NULLs first unless given as sort
    columns. With ``group_by`` numbering restarts at ``start + 1`` in every
    group. ``start`` may be a one-row scalar column expression (for example a
    previous maximum key) or an int.
    """
    group_cols = [F.col(g).asc_nulls_first() for g in group_by]
    sort_cols = []
    for c in order_by:
        col = _as_column(c)
        sort_cols.append(col if _is_sort_order(col) else col.asc_nulls_first())
    ordering = [*group_cols, *sort_cols, F.col(_SALT).asc()]

    salted = df.withColumn(_SALT, tie_breaker(7))
    ranged = (
        salted.repartitionByRange(num_partitions, *ordering)
        if num_partitions
        else salted.repartitionByRange(*ordering)
    )
    stamped = reliable_checkpoint(
        ranged.sortWithinPartitions(*ordering).withColumn(_POS, F.monotonically_increasing_id()).drop(_SALT)
    )

    part = F.shiftright(F.col(_POS), _POSITION_BITS)
    counts = stamped.groupBy(part.alias(_PART), *group_by).agg(
        F.min(_POS).alias(_FIRST), F.count(F.lit(1)).alias(_CNT)
    )
    earlier = Window.partitionBy(*group_by).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(_OFFSET, F.coalesce(F.sum(_CNT).over(earlier), F.lit(0))).drop(_CNT)

    # One row per (range partition, group) that has rows: at most the number of
    # partitions plus that of groups. Few are broadcast; many small groups are
    # left to an ordinary join.
    offsets = reliable_checkpoint(offsets.withColumnsRenamed({c: f"__lc_of_{c}" for c in (_PART, *group_by)}))
    if offsets.count() <= BROADCAST_OFFSETS:
        offsets = F.broadcast(offsets)
    same_group = [F.col(c).eqNullSafe(F.col(f"__lc_of_{c}")) for c in (_PART, *group_by)]
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    keyed = stamped.withColumn(_PART, part).join(offsets, same_group)
    key = (start_col + F.col(_OFFSET) + (F.col(_POS) - F.col(_FIRST)) + F.lit(1)).cast("bigint")
    return keyed.select(key.alias(name), *[F.col(c) for c in df.columns])


def _is_sort_order(col: Column) -> bool:
    text = str(col)
    return " ASC" in text or " DESC" in text
