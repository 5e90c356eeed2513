"""Summary and KPI jobs over the point-in-time order fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from layercake.operators import summaries as sums
from layercake.plans.model import LayeredModel


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order count and amount per (dt, user_sk)."""
    return sums.order_totals(LayeredModel(spark, source_dir).lines)


def status_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid count and amount and cancel count per (dt, product_sk)."""
    return sums.status_totals(LayeredModel(spark, source_dir).lines)


def distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct buyers and order count per (dt, product_sk)."""
    return sums.distinct_buyers(LayeredModel(spark, source_dir).lines)


def order_time_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest creation time per (dt, user_sk)."""
    return sums.order_time_span(LayeredModel(spark, source_dir).lines)


def user_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user daily summary of every load day."""
    return LayeredModel(spark, source_dir).user_summary


def product_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product daily sales of every load day."""
    return LayeredModel(spark, source_dir).product_sales


def user_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """User daily summary with first and latest order days over all history."""
    return LayeredModel(spark, source_dir).user_history_summary


def summary_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals over every user daily summary row."""
    return sums.summary_totals(LayeredModel(spark, source_dir).user_summary)


def active_and_new_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, active buyers and first-time buyers."""
    return sums.active_and_new_users(LayeredModel(spark, source_dir).user_history_summary)


def kpi_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, payment rate, average order amount and cancellation rate."""
    return sums.kpi_ratios(LayeredModel(spark, source_dir).user_summary)


def daily_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """One KPI row per day of the order range, new buyers judged on all history."""
    return LayeredModel(spark, source_dir).kpi


def daily_kpi_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI rows from the plain daily summary, whose first-order text never equals the day."""
    return LayeredModel(spark, source_dir).kpi_as_written


def category_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales per category with the parent category's name."""
    m = LayeredModel(spark, source_dir)
    return sums.category_daily_sales(m.lines, m.product_dim, m.categories)


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated daily active buyers (HyperLogLog sketch, under 1% relative error)."""
    return sums.approx_daily_active_users(LayeredModel(spark, source_dir).lines)


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buyers per (dt, product_sk)."""
    return sums.approx_distinct_buyers(LayeredModel(spark, source_dir).lines)
