"""The warehouse layers computed in memory from raw extracts.

``LayeredModel`` builds each layer once, on first use, so a job touching the
fact, both summaries and the KPIs computes the dimensions and the fact once.
Surrogate keys materialise their input in the checkpoint folder, so the
expensive lookups are not recomputed by later layers.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators import dimensions as dims
from layercake.operators import facts
from layercake.operators import summaries as sums
from layercake.sources.tables import read_raw_table


class LayeredModel:
    """Raw tables of one folder and every layer derived from them."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    # ---- raw
    @cached_property
    def orders(self) -> DataFrame:
        return read_raw_table(self.spark, self.source_dir, "ods_order")

    @cached_property
    def users(self) -> DataFrame:
        return read_raw_table(self.spark, self.source_dir, "ods_user")

    @cached_property
    def products(self) -> DataFrame:
        return read_raw_table(self.spark, self.source_dir, "ods_product")

    @cached_property
    def categories(self) -> DataFrame:
        return read_raw_table(self.spark, self.source_dir, "ods_category")

    @cached_property
    def landing(self) -> DataFrame:
        return read_raw_table(self.spark, self.source_dir, "ods_landing")

    # ---- dimensions over all extracts
    @cached_property
    def user_history(self) -> tuple[DataFrame, DataFrame]:
        return dims.scd2_history_user(self.users)

    @cached_property
    def product_history(self) -> tuple[DataFrame, DataFrame]:
        return dims.scd2_history_product(self.products, self.categories)

    @property
    def user_dim(self) -> DataFrame:
        return self.user_history[0]

    @property
    def product_dim(self) -> DataFrame:
        return self.product_history[0]

    # ---- fact over all load days
    @cached_property
    def resolved(self) -> DataFrame:
        return facts.resolve_orders(self.orders, self.user_dim, self.product_dim)

    @cached_property
    def fact_with_ids(self) -> DataFrame:
        """Fact rows plus their business user and product ids."""
        return facts.fact_rows(self.resolved, keep_business_keys=True)

    @property
    def fact(self) -> DataFrame:
        return self.fact_with_ids.select(*facts.FACT_COLUMNS)

    @cached_property
    def lines_with_ids(self) -> DataFrame:
        """Fact rows without ``order_sk`` (summaries do not need it), with business ids."""
        return facts.fact_lines(self.resolved, keep_business_keys=True)

    @property
    def lines(self) -> DataFrame:
        """Fact rows without ``order_sk``."""
        return self.lines_with_ids.drop("user_id", "product_id")

    @cached_property
    def rejected(self) -> DataFrame:
        return facts.rejected_orders(self.resolved)

    # ---- summaries and KPIs
    @cached_property
    def user_summary(self) -> DataFrame:
        return sums.user_daily_summary(self.lines)

    @cached_property
    def product_sales(self) -> DataFrame:
        return sums.product_daily_sales(self.lines)

    @cached_property
    def user_history_summary(self) -> DataFrame:
        return sums.user_order_history(self.lines_with_ids)

    @cached_property
    def order_days(self) -> DataFrame:
        """Every day from the first to the last load day of the orders."""
        return sums.day_spine(F.min("dt"), F.max("dt"), self.orders)

    @cached_property
    def kpi(self) -> DataFrame:
        return sums.daily_kpi(self.user_history_summary, days=self.order_days)

    @cached_property
    def kpi_as_written(self) -> DataFrame:
        return sums.daily_kpi(self.user_summary, days=self.order_days)
