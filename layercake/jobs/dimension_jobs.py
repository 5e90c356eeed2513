"""Dimension jobs: category, user and product dimensions over raw extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators import categories as cats
from layercake.operators import dimensions as dims
from layercake.plans.model import LayeredModel


def dim_category(spark: SparkSession, source_dir: str, dt: str = "2025-03-01") -> DataFrame:
    """Type 1 category dimension of one snapshot, parent names and levels attached."""
    return cats.dim_category(LayeredModel(spark, source_dir).categories, dt)


def category_parent_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every category row of every snapshot with its parent's name from the same snapshot."""
    c = LayeredModel(spark, source_dir).categories
    return cats.with_parent_name(c).select(
        "dt", "category_id", "category_name", "parent_id", "parent_name"
    )


def category_ancestry(spark: SparkSession, source_dir: str, dt: str = "2025-03-01") -> DataFrame:
    """Each category of a snapshot resolved to its root, with broken links and cycles flagged."""
    return cats.ancestry(LayeredModel(spark, source_dir).categories, dt)


def product_category_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product extract row with its category name from the latest snapshot on or before its day."""
    m = LayeredModel(spark, source_dir)
    named = cats.with_category_as_of(m.products, m.categories, "dt")
    return named.select("product_id", "product_name", "category_id", "price", "brand", "dt",
                        "category_name")


def dim_user_initial(spark: SparkSession, source_dir: str, dt: str = "2025-01-01") -> DataFrame:
    """First load of the user dimension from one extract, every row numbered and opened."""
    return dims.dim_user_initial(LayeredModel(spark, source_dir).users, dt)


def dim_product_initial(spark: SparkSession, source_dir: str, dt: str = "2025-01-01") -> DataFrame:
    """First load of the product dimension with same-day category names."""
    m = LayeredModel(spark, source_dir)
    return dims.dim_product_initial(m.products, m.categories, dt)


def scd2_history_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full Type 2 user dimension from all extracts."""
    return LayeredModel(spark, source_dir).user_dim


def scd2_history_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full Type 2 product dimension from all extracts, with category names."""
    return LayeredModel(spark, source_dir).product_dim


def scd2_skipped_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """(dt, user_id) pairs skipped because one extract held differing rows for the user."""
    return LayeredModel(spark, source_dir).user_history[1]


def scd2_skipped_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """(dt, product_id) pairs skipped because one extract held differing rows for the product."""
    return LayeredModel(spark, source_dir).product_history[1]


def scd2_merge_user(spark: SparkSession, source_dir: str, base_dt: str = "2025-01-01",
                    dt: str = "2025-01-08") -> DataFrame:
    """Merge one day's user extract into the dimension built from an earlier extract."""
    users = LayeredModel(spark, source_dir).users
    base, _ = dims.scd2_history_user(users.where(F.col("dt") <= F.lit(base_dt)))
    merged, _ = dims.scd2_merge_user(base, users, dt)
    return merged


def scd2_merge_product(spark: SparkSession, source_dir: str, base_dt: str = "2025-01-01",
                       dt: str = "2025-01-08") -> DataFrame:
    """Merge one day's product extract into the dimension built from an earlier extract."""
    m = LayeredModel(spark, source_dir)
    base, _ = dims.scd2_history_product(m.products.where(F.col("dt") <= F.lit(base_dt)), m.categories)
    merged, _ = dims.scd2_merge_product(base, m.products, m.categories, dt)
    return merged


def current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of every user."""
    return dims.current_versions(LayeredModel(spark, source_dir).user_dim)


def dimension_as_of(spark: SparkSession, source_dir: str, day: str = "2025-04-01") -> DataFrame:
    """The user dimension as it stood on one day."""
    return dims.versions_as_of(LayeredModel(spark, source_dir).user_dim, day)


def snapshot_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user of each extract classified as new, changed, unchanged or conflicting."""
    users = LayeredModel(spark, source_dir).users
    return dims.snapshot_change_log(users, dims.USER_DIMENSION).select("dt", "user_id", "change")
