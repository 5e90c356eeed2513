"""Fact jobs: cleaning, lookups, quarantine and the order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators import dimensions as dims
from layercake.operators import facts
from layercake.operators.keys import surrogate_key as number_rows
from layercake.plans.model import LayeredModel
from layercake.schemas import RAW_ORDER_COLUMNS


def valid_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows passing the cleaning rules."""
    return facts.valid_orders(LayeredModel(spark, source_dir).orders)


def parse_order_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both order time texts of every raw row with their parsed timestamps."""
    return facts.parse_order_times(LayeredModel(spark, source_dir).orders)


def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows cast to the fact's column types, values that do not fit as NULL."""
    return facts.conform_orders(LayeredModel(spark, source_dir).orders)


def partition_scan(spark: SparkSession, source_dir: str, dt: str = "2025-03-01") -> DataFrame:
    """One load day of the raw order table; the day filter reaches the Parquet scan."""
    return LayeredModel(spark, source_dir).orders.where(F.col("dt") == F.lit(dt))


def surrogate_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free keys over the whole raw order table in business-key order."""
    orders = LayeredModel(spark, source_dir).orders
    return number_rows(orders, [*facts.ORDER_SK_ORDER, "dt"], "order_sk").select(
        "order_sk", *RAW_ORDER_COLUMNS
    )


def user_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders keyed to the current user version; unknown users dropped."""
    m = LayeredModel(spark, source_dir)
    return facts.user_key_lookup(facts.valid_orders(m.orders), m.user_dim)


def product_key_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders keyed to the current product version; unknown products dropped."""
    m = LayeredModel(spark, source_dir)
    return facts.product_key_lookup(facts.valid_orders(m.orders), m.product_dim)


def point_in_time_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid orders with the user version valid on their load day (NULL when none)."""
    m = LayeredModel(spark, source_dir)
    return facts.point_in_time_lookup(facts.valid_orders(m.orders), m.user_dim)


def point_in_time_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order fact of every load day, keyed to the versions valid on that day."""
    return LayeredModel(spark, source_dir).fact


def rejected_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order rows kept out of the fact, with the first rule each breaks."""
    return LayeredModel(spark, source_dir).rejected


def fact_order(spark: SparkSession, source_dir: str, dt: str = "2025-03-01") -> DataFrame:
    """One day's order fact with keys of the versions built from extracts up to that day."""
    m = LayeredModel(spark, source_dir)
    users, _ = dims.scd2_history_user(m.users.where(F.col("dt") <= F.lit(dt)))
    products, _ = dims.scd2_history_product(m.products.where(F.col("dt") <= F.lit(dt)), m.categories)
    day = m.orders.where(F.col("dt") == F.lit(dt))
    return facts.build_fact(day, users, products)
