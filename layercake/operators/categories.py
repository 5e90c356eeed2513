"""Category hierarchy: the Type 1 category dimension, parent lookups and ancestry.

Categories form a two-level adjacency list (``parent_id = 0`` is a root) that is
delivered as full dated snapshots. Every lookup stays within one snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.schemas import NO_PARENT_NAME, ROOT_PARENT_ID
from layercake.session import reliable_checkpoint


def with_parent_name(categories: DataFrame) -> DataFrame:
    """Each category row with its parent's name from the same snapshot.

    One output row per matching parent row (a parent listed twice gives two
    rows), or one row with ``parent_name`` NULL when nothing matches. A NULL
    ``parent_id`` matches nothing; snapshots never match each other.
    """
    parents = categories.select(
        F.col("dt").alias("p_dt"),
        F.col("category_id").alias("p_id"),
        F.col("category_name").alias("parent_name"),
    )
    cond = (F.col("dt") == F.col("p_dt")) & (F.col("parent_id") == F.col("p_id"))
    return categories.join(parents, cond, "left").drop("p_dt", "p_id")


def dim_category(categories: DataFrame, dt: str) -> DataFrame:
    """Type 1 category dimension of snapshot ``dt``, without cleaning.

    ``category_sk`` is the business key; ``parent_name`` falls back to '无'
    ("none") when the parent is missing or unnamed; ``level`` is 1 for roots
    and 2 for everything else, whatever the parent.
    """
    snapshot = categories.where(F.col("dt") == F.lit(dt))
    joined = with_parent_name(snapshot)
    return joined.select(
        F.col("category_id").alias("category_sk"),
        "category_id",
        "category_name",
        "parent_id",
        F.coalesce(F.col("parent_name"), F.lit(NO_PARENT_NAME)).alias("parent_name"),
        F.when(F.col("parent_id") == ROOT_PARENT_ID, F.lit(1)).otherwise(F.lit(2))
        .cast("tinyint").alias("level"),
    )


def snapshot_as_of(snapshot_days: DataFrame, days: DataFrame, day_col: str,
                   out_col: str = "snap_dt") -> DataFrame:
    """For each distinct day of ``days[day_col]``, the latest snapshot day on or before it.

    Both day lists are unioned and sorted; a running maximum of the snapshot
    days seen so far gives each day its snapshot (a snapshot on the same day
    counts). The list holds one row per calendar day, so the single ordered
    window stays small at any table size; no pairs of days are formed.
    """
    d = days.select(F.col(day_col).alias("__day"), F.lit(False).alias("__is_snap")).distinct()
    s = snapshot_days.select(F.col("dt").alias("__day"), F.lit(True).alias("__is_snap")).distinct()
    upto = Window.orderBy(F.col("__day"), F.col("__is_snap").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    latest = F.max(F.when(F.col("__is_snap"), F.col("__day"))).over(upto)
    return (
        d.unionByName(s).withColumn(out_col, latest)
        .where(~F.col("__is_snap") & F.col(out_col).isNotNull())
        .select(F.col("__day").alias(day_col), out_col)
    )


def category_names_by_snapshot(categories: DataFrame) -> DataFrame:
    """One name per (snapshot, category_id): the least name when listed several times."""
    return (
        categories.where(F.col("category_id").isNotNull())
        .groupBy("dt", "category_id")
        .agg(F.min("category_name").alias("category_name"))
    )


def category_name_as_of(rows: DataFrame, categories: DataFrame, day_col: str,
                        out_col: str = "category_name") -> DataFrame:
    """Attach the name of ``category_id`` in the latest snapshot on or before ``day_col``.

    NULL when that snapshot lacks the id or names it NULL.
    """
    snap = snapshot_as_of(categories, rows, day_col, out_col="__snap_dt")
    names = category_names_by_snapshot(categories).select(
        F.col("dt").alias("__name_dt"), F.col("category_id").alias("__cid"),
        F.col("category_name").alias(out_col),
    )
    cond = (F.col("__snap_dt") == F.col("__name_dt")) & (F.col("category_id") == F.col("__cid"))
    return (
        rows.join(snap, day_col, "left")
        .join(names, cond, "left")
        .drop("__snap_dt", "__name_dt", "__cid")
    )


def with_category_as_of(rows: DataFrame, categories: DataFrame, day_col: str = "dt") -> DataFrame:
    """Attach ``category_name`` from the latest snapshot on or before each row's day.

    One output row per matching category row of that snapshot (a category
    listed twice gives two rows), or one row with NULL when none matches; a
    NULL ``category_id`` matches nothing.
    """
    snap = snapshot_as_of(categories, rows, day_col, out_col="__snap_dt")
    cats = categories.select(
        F.col("dt").alias("__cat_dt"), F.col("category_id").alias("__cid"), "category_name"
    )
    cond = (F.col("__snap_dt") == F.col("__cat_dt")) & (F.col("category_id") == F.col("__cid"))
    return rows.join(snap, day_col, "left").join(cats, cond, "left").drop("__snap_dt", "__cat_dt", "__cid")


def ancestry(categories: DataFrame, dt: str) -> DataFrame:
    """Resolve every category of snapshot ``dt`` to its root, to any depth.

    Walks parent links one level per iteration with a join against the
    snapshot's parent table. A walk ends 'ok' at an id whose parent is 0,
    'ambiguous' at an id listed with differing parents, 'broken' at a NULL or
    unknown parent, and 'cycle' when an id repeats. ``path`` lists the ids from
    root to category joined by '>'.
    """
    snapshot = categories.where((F.col("dt") == F.lit(dt)) & F.col("category_id").isNotNull())
    links = (
        snapshot.select("category_id", "parent_id").distinct()
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("n_parents"),
            F.first("parent_id", ignorenulls=False).alias("parent_id"),
        )
        .select(
            F.col("category_id").alias("node"),
            F.col("parent_id").alias("node_parent"),
            (F.col("n_parents") > 1).alias("node_ambiguous"),
        )
    )
    links = reliable_checkpoint(links)

    active = links.select(
        F.col("node").alias("category_id"),
        F.col("node").alias("cur"),
        F.array(F.col("node")).alias("trail"),
    )
    finished = []
    while True:  # ends by itself: a walk that repeats an id is a cycle
        step_df = active.join(links, F.col("cur") == F.col("node"), "left")
        status = (
            F.when(F.col("node_ambiguous"), F.lit("ambiguous"))
            .when(F.col("node_parent") == ROOT_PARENT_ID, F.lit("ok"))
            .when(F.col("node_parent").isNull(), F.lit("broken"))
        )
        decided = step_df.withColumn("status", status)
        finished.append(decided.where(F.col("status").isNotNull()).select("category_id", "trail", "status"))
        moving = decided.where(F.col("status").isNull()).select(
            "category_id", F.col("node_parent").alias("cur"), "trail"
        )
        # The next id must exist and must not repeat.
        moving = moving.join(links.select(F.col("node").alias("known")), F.col("cur") == F.col("known"), "left")
        nxt = F.when(F.col("known").isNull(), F.lit("broken")).when(
            F.array_contains(F.col("trail"), F.col("cur")), F.lit("cycle")
        )
        moving = moving.withColumn("status", nxt)
        finished.append(moving.where(F.col("status").isNotNull()).select("category_id", "trail", "status"))
        active = reliable_checkpoint(
            moving.where(F.col("status").isNull())
            .select("category_id", "cur", F.concat(F.col("trail"), F.array(F.col("cur"))).alias("trail"))
        )
        if active.isEmpty():
            break

    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    ok = F.col("status") == "ok"
    return result.select(
        F.col("category_id").cast("int"),
        F.when(ok, F.element_at("trail", -1)).cast("int").alias("root_id"),
        F.when(ok, F.size("trail")).cast("int").alias("depth"),
        F.when(ok, F.array_join(F.reverse(F.col("trail").cast("array<string>")), ">")).alias("path"),
        "status",
    )
