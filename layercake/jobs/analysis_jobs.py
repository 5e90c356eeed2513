"""Jobs over many load days: order lifecycles, buyers over time, the sales cube and alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.jobs.warehouse_jobs import new_warehouse
from layercake.operators import analysis, forecast
from layercake.plans.model import LayeredModel


def order_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order, stored: all history at first, then the last load day merged in."""
    m = LayeredModel(spark, source_dir)
    wh = new_warehouse(spark, "lifecycle")
    last = m.orders.agg(F.max("dt")).first()[0]
    wh.replace_table(analysis.order_lifecycle(m.lines.where(F.col("dt") < F.lit(last))), "dwd_order_lifecycle")
    newest = m.lines.where(F.col("dt") == F.lit(last))
    wh.replace_table(analysis.order_lifecycle(newest, wh.table("dwd_order_lifecycle")), "dwd_order_lifecycle")
    return wh.table("dwd_order_lifecycle").select(*analysis.LIFECYCLE_COLUMNS)


def order_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per creation day and how far they came, each counted once."""
    return analysis.order_funnel(analysis.order_lifecycle(LayeredModel(spark, source_dir).lines))


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open orders at the end of every load day, by state."""
    m = LayeredModel(spark, source_dir)
    return analysis.order_backlog(m.lines, m.order_days)


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales before and after every price change."""
    m = LayeredModel(spark, source_dir)
    return analysis.price_change_effect(analysis.order_lifecycle(m.lines), m.product_dim)


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every paying customer."""
    m = LayeredModel(spark, source_dir)
    return analysis.customer_value_scores(analysis.order_lifecycle(m.lines), m.user_dim)


def order_forecast(spark: SparkSession, source_dir: str, last_day: str = "2025-06-08") -> DataFrame:
    """New orders of every category in the two weeks after ``last_day``."""
    m = LayeredModel(spark, source_dir)
    return forecast.category_forecast(m.lines, m.product_dim, last_day)


def rolling_active_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct buyers of the last 1, 7 and 30 days, for every load day."""
    m = LayeredModel(spark, source_dir)
    return analysis.rolling_active_buyers(m.lines_with_ids, m.order_days)


def buyer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each month's new buyers who order again in later months."""
    return analysis.buyer_retention(LayeredModel(spark, source_dir).lines_with_ids)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by month, province and category with every subtotal."""
    m = LayeredModel(spark, source_dir)
    return analysis.sales_cube(m.lines_with_ids, m.user_dim, m.product_dim)


def nightly_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skipped keys and unusual volumes of every load day, stored by day."""
    m = LayeredModel(spark, source_dir)
    wh = new_warehouse(spark, "alerts")
    wh.overwrite_partitions(analysis.skipped_keys(m.user_history[1], m.product_history[1]), "dwd_skipped_key")
    wh.overwrite_partitions(analysis.nightly_alerts(m.resolved, m.kpi, wh.table("dwd_skipped_key")), "ads_nightly_alert")
    return wh.table("ads_nightly_alert").select("dt", "measure", "value", "baseline")
