"""Quality jobs: duplicate and orphan reports, version checks and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators import dimensions as dims
from layercake.operators import facts
from layercake.operators import quality as q
from layercake.operators import summaries as sums
from layercake.plans.model import LayeredModel


def duplicate_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids delivered more than once across the raw extracts."""
    return q.duplicate_order_report(LayeredModel(spark, source_dir).orders)


def orphan_order_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load day, valid orders whose user or product has no version that day."""
    m = LayeredModel(spark, source_dir)
    return q.orphan_order_report(m.orders, m.user_dim, m.product_dim)


def scd2_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Version checks of both Type 2 dimensions: ten (dimension, check) rows."""
    m = LayeredModel(spark, source_dir)
    return q.scd2_integrity(m.user_dim, dims.USER_DIMENSION, "user").unionByName(
        q.scd2_integrity(m.product_dim, dims.PRODUCT_DIMENSION, "product")
    )


def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected order rows and amount per load day and reason, to follow source quality."""
    return q.quarantine_summary(LayeredModel(spark, source_dir).rejected)


def layer_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, raw, rejected and fact rows and every layer's count and amount."""
    m = LayeredModel(spark, source_dir)
    return q.layer_reconciliation(m.resolved, m.lines, m.user_summary, m.product_sales, m.kpi,
                                  m.order_days)


def layer_counts_in_memory(spark: SparkSession, source_dir: str, dt: str = "2025-03-01") -> DataFrame:
    """Row counts of raw orders, fact, user summary and KPI for one day, computed in memory."""
    m = LayeredModel(spark, source_dir)
    day_fact = facts.build_fact(
        m.orders.where(F.col("dt") == F.lit(dt)),
        dims.scd2_history_user(m.users.where(F.col("dt") <= F.lit(dt)))[0],
        dims.scd2_history_product(m.products.where(F.col("dt") <= F.lit(dt)), m.categories)[0],
    )
    summary = sums.user_daily_summary(day_fact)
    return q.labelled_counts([
        ("ods_order", m.orders.where(F.col("dt") == F.lit(dt))),
        ("dwd_fact_order", day_fact),
        ("dws_user_daily_summary", summary),
        ("ads_daily_kpi", sums.kpi_for_day(summary, dt)),
    ])
