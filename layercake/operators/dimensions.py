"""User and product dimensions: first loads and Type 2 history.

A Type 2 dimension keeps one row per version of a business key with
``start_date``, ``end_date`` (both inclusive, open end '9999-12-31') and
``is_current``. Extracts are dated snapshots that may be partial: a key missing
from an extract stays as it is.

Rules shared by the history build, the daily merge and the change log:

* rows with a NULL business key are skipped;
* identical rows of one extract count once;
* a key with differing rows in one extract is skipped in that extract (and
  listed, so the source can be fixed);
* tracked columns are compared exactly and NULL-safely; a change closes the
  open version the day before the extract and opens a new one on its day.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.functions.dates import day_before
from layercake.operators.categories import category_name_as_of
from layercake.operators.keys import surrogate_key
from layercake.schemas import (
    DIM_PRODUCT, DIM_USER, OPEN_END_DATE, PRODUCT_TRACKED, UNKNOWN_CATEGORY_NAME,
    USER_TRACKED,
)


@dataclass(frozen=True)
class DimensionSpec:
    """Names of a Type 2 dimension: business key, surrogate key, tracked columns."""

    key: str
    sk: str
    tracked: tuple[str, ...]
    columns: tuple[str, ...]


USER_DIMENSION = DimensionSpec(
    key="user_id", sk="user_sk", tracked=tuple(USER_TRACKED),
    columns=tuple(f.name for f in DIM_USER.fields),
)
PRODUCT_DIMENSION = DimensionSpec(
    key="product_id", sk="product_sk", tracked=tuple(PRODUCT_TRACKED),
    columns=tuple(f.name for f in DIM_PRODUCT.fields),
)


def _same(tracked: tuple[str, ...], other: dict[str, Column]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(other[c]) for c in tracked])


def open_version(df: DataFrame, dt: str | Column) -> DataFrame:
    """Stamp rows as versions opened on ``dt`` that are still current."""
    start = F.lit(dt) if isinstance(dt, str) else dt
    return df.withColumns({
        "start_date": start,
        "end_date": F.lit(OPEN_END_DATE),
        "is_current": F.lit(1).cast("tinyint"),
    })


def current_versions(dim: DataFrame) -> DataFrame:
    """The open version of every key, as the daily fact load looks keys up."""
    return dim.where(F.col("is_current") == 1)


def versions_as_of(dim: DataFrame, day: str | Column) -> DataFrame:
    """The version of each key valid on ``day`` (ISO text compares as dates)."""
    d = F.lit(day) if isinstance(day, str) else day
    return dim.where((F.col("start_date") <= d) & (d <= F.col("end_date")))


# ---------------------------------------------------------------- first loads

def dim_user_initial(users: DataFrame, dt: str) -> DataFrame:
    """First load of the user dimension from extract ``dt``, rows kept as delivered.

    Every row of the extract, repeats and NULL ids included, becomes an open
    version numbered from 1 in ``user_id`` order (NULL first), ties broken by
    the descriptive columns.
    """
    rows = users.where(F.col("dt") == F.lit(dt)).drop("dt")
    keyed = surrogate_key(rows, ["user_id", *USER_TRACKED], "user_sk")
    return open_version(keyed, dt).select(*USER_DIMENSION.columns)


def dim_product_initial(products: DataFrame, categories: DataFrame, dt: str) -> DataFrame:
    """First load of the product dimension from extract ``dt``, with category names.

    Names come from the same day's raw categories: one row per matching
    category row, or one row named '未知' ("unknown") if none matches.
    """
    rows = products.where(F.col("dt") == F.lit(dt)).drop("dt")
    names = categories.where(F.col("dt") == F.lit(dt)).select(
        F.col("category_id").alias("__cid"), F.col("category_name").alias("__cname")
    )
    joined = rows.join(names, F.col("category_id") == F.col("__cid"), "left").select(
        *rows.columns,
        F.coalesce(F.col("__cname"), F.lit(UNKNOWN_CATEGORY_NAME)).alias("category_name"),
    )
    keyed = surrogate_key(
        joined,
        ["product_id", "product_name", "category_id", "category_name", "brand", "price"],
        "product_sk",
    )
    return open_version(keyed, dt).select(*PRODUCT_DIMENSION.columns)


# ------------------------------------------------------------ extract cleaning

def clean_extracts(extracts: DataFrame, spec: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """Rows usable for versioning, and the (dt, key) pairs skipped for conflicts.

    Identical rows are removed with map-side partial aggregation, so a huge
    run of copies shrinks before it is shuffled. One more partially
    aggregated pass per (dt, key) counts the distinct rows and carries the
    row along: a key with one distinct row in an extract keeps it, a key with
    several is skipped. Per-group state is a count and one row, so a hot key
    never gathers its rows in one task, and the per-key windows that follow
    hold at most one row per key and extract.
    """
    key = spec.key
    rows = extracts.where(F.col(key).isNotNull()).select("dt", key, *spec.tracked).distinct()
    grouped = rows.groupBy("dt", key).agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.first(F.struct(*spec.tracked)).alias("__row"),
    )
    skipped = grouped.where(F.col("distinct_rows") > 1).select("dt", key, "distinct_rows")
    clean = grouped.where(F.col("distinct_rows") == 1).select("dt", key, "__row.*")
    return clean, skipped


def _flag_changes(clean: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Mark rows that open a version: a key's first row, or a row differing from the previous."""
    w = Window.partitionBy(spec.key).orderBy("dt")
    prev = {c: F.lag(c).over(w) for c in spec.tracked}
    return clean.withColumns({
        "__first": F.lag("dt").over(w).isNull(),
        "__same": _same(spec.tracked, prev),
    })


# ---------------------------------------------------------------- full history

def scd2_history(extracts: DataFrame, spec: DimensionSpec,
                 enrich=None) -> tuple[DataFrame, DataFrame]:
    """The whole Type 2 dimension from all dated extracts, and the skipped keys.

    Equals merging the extracts one by one in date order. Surrogate keys number
    all versions from 1 in order of (start_date, business key).
    """
    clean, skipped = clean_extracts(extracts, spec)
    flagged = _flag_changes(clean, spec)
    opened = flagged.where(F.col("__first") | ~F.col("__same")).drop("__first", "__same")
    w = Window.partitionBy(spec.key).orderBy("dt")
    nxt = F.lead("dt").over(w)
    versions = opened.select(
        spec.key, *spec.tracked,
        F.col("dt").alias("start_date"),
        F.coalesce(day_before(nxt), F.lit(OPEN_END_DATE)).alias("end_date"),
        F.when(nxt.isNull(), F.lit(1)).otherwise(F.lit(0)).cast("tinyint").alias("is_current"),
    )
    if enrich is not None:
        versions = enrich(versions)
    keyed = surrogate_key(versions, ["start_date", spec.key], spec.sk)
    return keyed.select(*spec.columns), skipped


def product_category_enricher(categories: DataFrame):
    """Adds ``category_name`` as of each version's start date ('未知' when unknown)."""

    def enrich(versions: DataFrame) -> DataFrame:
        named = category_name_as_of(versions, categories, "start_date")
        return named.withColumn(
            "category_name", F.coalesce(F.col("category_name"), F.lit(UNKNOWN_CATEGORY_NAME))
        )

    return enrich


def scd2_history_user(users: DataFrame) -> tuple[DataFrame, DataFrame]:
    return scd2_history(users, USER_DIMENSION)


def scd2_history_product(products: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    return scd2_history(products, PRODUCT_DIMENSION, enrich=product_category_enricher(categories))


# ------------------------------------------------------------------ daily merge

def scd2_merge(dim: DataFrame, extract: DataFrame, dt: str, spec: DimensionSpec,
               enrich=None) -> tuple[DataFrame, DataFrame]:
    """Merge the extract of day ``dt`` into a stored Type 2 dimension.

    Changed keys close their open version on ``dt - 1`` and open a new one on
    ``dt``; new keys open a version; keys that are absent or unchanged keep
    their version and surrogate key. A correction delivered on the open
    version's own start day updates it in place, so replaying an extract
    changes nothing. New versions take keys after the previous maximum, in
    business-key order. An extract dated before the latest start date is
    refused.
    """
    stats = dim.agg(F.max("start_date").alias("latest"), F.max(spec.sk).alias("max_sk")).first()
    latest, max_sk = stats["latest"], stats["max_sk"] or 0
    if latest is not None and dt < latest:
        raise ValueError(f"extract {dt} is older than the dimension's latest version ({latest})")

    clean, skipped = clean_extracts(extract.where(F.col("dt") == F.lit(dt)), spec)
    cur_cols = {c: F.col(f"__cur_{c}") for c in spec.tracked}
    current = current_versions(dim).select(
        F.col(spec.sk).alias("__cur_sk"), F.col(spec.key).alias("__cur_key"),
        F.col("start_date").alias("__cur_start"),
        *[F.col(c).alias(f"__cur_{c}") for c in spec.tracked],
    )
    joined = clean.join(current, F.col(spec.key) == F.col("__cur_key"), "left")
    action = (
        F.when(F.col("__cur_sk").isNull(), F.lit("new"))
        .when(_same(spec.tracked, cur_cols), F.lit("same"))
        .when(F.col("__cur_start") == F.lit(dt), F.lit("correct"))
        .otherwise(F.lit("changed"))
    )
    decided = joined.withColumn("__action", action)

    touched = decided.where(F.col("__action").isin("changed", "correct")).select(
        F.col("__cur_sk").alias(spec.sk), "__action"
    )
    untouched = dim.join(touched, spec.sk, "left_anti")
    closed = dim.join(touched.where(F.col("__action") == "changed"), spec.sk, "left_semi").withColumns({
        "end_date": day_before(F.lit(dt)),
        "is_current": F.lit(0).cast("tinyint"),
    })
    corrected = decided.where(F.col("__action") == "correct").select(
        F.col("__cur_sk").alias(spec.sk), spec.key, *spec.tracked,
        F.col("__cur_start").alias("start_date"),
        F.lit(OPEN_END_DATE).alias("end_date"),
        F.lit(1).cast("tinyint").alias("is_current"),
    )
    fresh = open_version(
        decided.where(F.col("__action").isin("new", "changed")).select(spec.key, *spec.tracked), dt
    )
    fresh = surrogate_key(fresh, [spec.key], spec.sk, start=int(max_sk))
    if enrich is not None:
        corrected = enrich(corrected)
        fresh = enrich(fresh)
    cols = list(spec.columns)
    merged = (
        untouched.select(*cols)
        .unionByName(closed.select(*cols))
        .unionByName(corrected.select(*cols))
        .unionByName(fresh.select(*cols))
    )
    return merged, skipped


def scd2_merge_user(dim: DataFrame, users: DataFrame, dt: str) -> tuple[DataFrame, DataFrame]:
    return scd2_merge(dim, users, dt, USER_DIMENSION)


def scd2_merge_product(dim: DataFrame, products: DataFrame, categories: DataFrame,
                       dt: str) -> tuple[DataFrame, DataFrame]:
    return scd2_merge(dim, products, dt, PRODUCT_DIMENSION,
                      enrich=product_category_enricher(categories))


# ------------------------------------------------------------------ change log

def snapshot_change_log(extracts: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Classify each key of each extract against the dimension before that extract.

    'conflict' (differing rows in the extract), 'new' (no version before),
    'changed' (differs from the open version) or 'unchanged'.
    """
    clean, skipped = clean_extracts(extracts, spec)
    flagged = _flag_changes(clean, spec)
    change = (
        F.when(F.col("__first"), F.lit("new"))
        .when(F.col("__same"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    classified = flagged.select("dt", spec.key, change.alias("change"))
    conflicts = skipped.select("dt", spec.key, F.lit("conflict").alias("change"))
    return classified.unionByName(conflicts)
