"""Daily summaries (DWS) and KPIs (ADS).

All measures are single-pass grouped aggregates, so Spark aggregates partially
before each shuffle: a hot user or product shrinks to one row per map task
before it moves. KPIs read the per-user summary, never the fact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.functions.ratios import half_up_ratio
from layercake.functions.status import is_cancelled, is_paid
from layercake.functions.times import format_timestamp
from layercake.operators.categories import snapshot_as_of, with_parent_name
from layercake.operators.keys import surrogate_key
from layercake.schemas import KPI_COLUMNS, NO_PARENT_NAME

MONEY = "decimal(18,2)"


# ------------------------------------------------------------ building blocks

def money_sum(amount: Column) -> Column:
    """Exact sum of amounts with two decimals, NULL when there are none.

    Cents are added up as whole numbers: running sums of decimals are wider than a
    number, so every partial result would take more room in memory and shuffles.
    """
    cents = F.sum((amount * 100).cast("bigint"))
    return (cents.cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast(MONEY)


def order_measures() -> list[Column]:
    """Order count and amount, over every status."""
    return [
        F.count(F.lit(1)).alias("order_cnt"),
        money_sum(F.col("order_amount")).alias("order_amount"),
    ]


def status_measures() -> list[Column]:
    """Paid count and amount, cancel count; 0 rather than NULL when nothing qualifies."""
    amount = F.col("order_amount")
    return [
        F.count_if(is_paid()).alias("pay_cnt"),
        F.coalesce(money_sum(F.when(is_paid(), amount)), F.lit(0)).cast(MONEY).alias("pay_amount"),
        F.count_if(is_cancelled()).alias("cancel_cnt"),
    ]


def order_totals(fact: DataFrame, keys=("dt", "user_sk")) -> DataFrame:
    return fact.groupBy(*keys).agg(*order_measures())


def status_totals(fact: DataFrame, keys=("dt", "product_sk")) -> DataFrame:
    return fact.groupBy(*keys).agg(*status_measures())


def distinct_buyers(fact: DataFrame, keys=("dt", "product_sk")) -> DataFrame:
    """Exact distinct buyers per group beside the plain order count."""
    return fact.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("order_cnt"),
        F.count_distinct("user_sk").alias("buyer_cnt"),
    )


def order_time_span(fact: DataFrame, keys=("dt", "user_sk")) -> DataFrame:
    """Earliest and latest creation time per group; NULL times are ignored."""
    return fact.groupBy(*keys).agg(
        F.min("create_time").alias("first_time"), F.max("create_time").alias("last_time")
    )


# ------------------------------------------------------------------ summaries

def user_daily_summary(fact: DataFrame) -> DataFrame:
    """Per (dt, user_sk): order, paid and cancel measures and the first and last order time."""
    return fact.groupBy("dt", "user_sk").agg(
        *order_measures(), *status_measures(),
        format_timestamp(F.min("create_time")).alias("first_order_date"),
        format_timestamp(F.max("create_time")).alias("last_order_date"),
    ).select("dt", "user_sk", "order_cnt", "order_amount", "pay_cnt", "pay_amount",
             "cancel_cnt", "first_order_date", "last_order_date")


def product_daily_sales(fact: DataFrame) -> DataFrame:
    """Per (dt, product_sk): order, paid and cancel measures and exact distinct buyers."""
    return fact.groupBy("dt", "product_sk").agg(
        *order_measures(), *status_measures(),
        F.count_distinct("user_sk").alias("buyer_cnt"),
    ).select("dt", "product_sk", "order_cnt", "order_amount", "pay_cnt", "pay_amount",
             "buyer_cnt", "cancel_cnt")


def summaries_by_day(fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """User summaries and product sales of many load days, in ranges of day and key as they are stored.

    Order lines are moved to these ranges once, and added up and written there. A range
    holds at least the lines of one user or product on one day, so a user with a large
    share of all orders is spread over as many ranges as there are days.
    """
    return (user_daily_summary(fact.repartitionByRange("dt", "user_sk")),
            product_daily_sales(fact.repartitionByRange("dt", "product_sk")))


def user_order_history(fact: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """User daily summary whose first and last order dates span all history.

    ``fact`` must carry ``user_id`` beside ``user_sk``: history is tracked by
    business user, so a user who moved city is not new again. Dates are the
    least and greatest creation day over every fact row of the user with a
    load day up to the row's own. The fact is first reduced to one row per
    (user, day), so a running window per user holds at most one row per day.

    ``prior`` optionally holds (user_id, first_order_date, last_order_date) of
    history stored before the first load day of ``fact``.
    """
    daily = fact.groupBy("dt", "user_sk", "user_id").agg(
        *order_measures(), *status_measures(),
        F.to_date(F.min("create_time")).alias("__first_day"),
        F.to_date(F.max("create_time")).alias("__last_day"),
    )
    upto = Window.partitionBy("user_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    first_day = F.min("__first_day").over(upto)
    last_day = F.max("__last_day").over(upto)
    if prior is not None:
        p = prior.groupBy("user_id").agg(
            F.min(F.to_date("first_order_date")).alias("__p_first"),
            F.max(F.to_date("last_order_date")).alias("__p_last"),
        )
        daily = daily.join(p, "user_id", "left")
        first_day = F.least(first_day, F.col("__p_first"))
        last_day = F.greatest(last_day, F.col("__p_last"))
    return daily.select(
        "dt", "user_sk", "order_cnt", "order_amount", "pay_cnt", "pay_amount", "cancel_cnt",
        F.date_format(first_day, "yyyy-MM-dd").alias("first_order_date"),
        F.date_format(last_day, "yyyy-MM-dd").alias("last_order_date"),
    )


# ------------------------------------------------------------------------ KPIs

def active_and_new_users(summary: DataFrame) -> DataFrame:
    """Per dt: distinct users, and distinct users whose first order day is dt."""
    return summary.groupBy("dt").agg(
        F.count_distinct("user_sk").alias("dau"),
        F.count_distinct(F.when(F.col("first_order_date") == F.col("dt"), F.col("user_sk")))
        .alias("new_user_cnt"),
    )


def summary_totals(summary: DataFrame) -> DataFrame:
    """Ungrouped sums over summaries: always exactly one row (NULL sums when empty)."""
    return summary.agg(
        F.sum("order_cnt").cast("bigint").alias("order_cnt"),
        F.sum("order_amount").cast(MONEY).alias("order_amount"),
        F.sum("pay_cnt").cast("bigint").alias("pay_cnt"),
        F.sum("pay_amount").cast(MONEY).alias("pay_amount"),
        F.sum("cancel_cnt").cast("bigint").alias("cancel_cnt"),
    )


def kpi_ratio_columns(order_cnt: Column, order_amount: Column, pay_cnt: Column,
                      cancel_cnt: Column) -> list[Column]:
    return [
        half_up_ratio(pay_cnt, order_cnt, numerator_scale=0, scale=4, precision=8).alias("pay_rate"),
        half_up_ratio(order_amount, order_cnt, numerator_scale=2, scale=2, precision=10)
        .alias("avg_order_amount"),
        half_up_ratio(cancel_cnt, order_cnt, numerator_scale=0, scale=4, precision=8)
        .alias("cancel_rate"),
    ]


def kpi_ratios(summary: DataFrame) -> DataFrame:
    """Per dt: payment rate, average order amount and cancellation rate, half up."""
    sums = summary.groupBy("dt").agg(
        F.sum("order_cnt").alias("n"), F.sum("order_amount").alias("a"),
        F.sum("pay_cnt").alias("p"), F.sum("cancel_cnt").alias("c"),
    )
    return sums.select("dt", *kpi_ratio_columns(F.col("n"), F.col("a"), F.col("p"), F.col("c")))


def day_spine(first_day: Column, last_day: Column, frame: DataFrame) -> DataFrame:
    """Every day between two one-row aggregates of ``frame``, as ``dt`` text."""
    bounds = frame.agg(first_day.alias("lo"), last_day.alias("hi"))
    return bounds.select(
        F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY"))).alias("d")
    ).select(F.date_format("d", "yyyy-MM-dd").alias("dt"))


def _kpi_aggregates() -> list[Column]:
    """Measures of a day. A summary has one row per user and day, so counting rows counts users."""
    return [
        F.count("user_sk").alias("dau"),
        F.count(F.when(F.col("first_order_date") == F.col("dt"), F.col("user_sk"))).alias("new_user_cnt"),
        F.sum("order_cnt").cast("bigint").alias("order_cnt"),
        F.sum("order_amount").cast(MONEY).alias("order_amount"),
        F.sum("pay_cnt").cast("bigint").alias("pay_cnt"),
        F.sum("pay_amount").cast(MONEY).alias("pay_amount"),
        F.sum("cancel_cnt").cast("bigint").alias("__cancel"),
    ]


def _kpi_row(per_day: DataFrame) -> DataFrame:
    ratios = kpi_ratio_columns(F.col("order_cnt"), F.col("order_amount"), F.col("pay_cnt"),
                               F.col("__cancel"))
    return per_day.select("dt", "dau", "new_user_cnt", "order_cnt", "order_amount", "pay_cnt",
                          "pay_amount", *ratios).select(*KPI_COLUMNS)


def daily_kpi(summary: DataFrame, days: DataFrame | None = None, new_buyers: DataFrame | None = None) -> DataFrame:
    """One KPI row per day from a per-user daily summary.

    With ``days`` (a frame of ``dt``) every listed day gets a row, days
    without summary rows included: 0 users and NULL measures. ``new_buyers``
    gives the new users per day (``dt``, ``new_user_cnt``) where the summary's own
    first dates cover single days only.
    """
    per_day = summary.groupBy("dt").agg(*_kpi_aggregates())
    if new_buyers is not None:
        per_day = per_day.drop("new_user_cnt").join(new_buyers, "dt", "left").withColumn(
            "new_user_cnt", F.coalesce("new_user_cnt", F.lit(0)))
    if days is not None:
        per_day = days.select("dt").distinct().join(per_day, "dt", "left").withColumns({
            "dau": F.coalesce(F.col("dau"), F.lit(0)).cast("bigint"),
            "new_user_cnt": F.coalesce(F.col("new_user_cnt"), F.lit(0)).cast("bigint"),
        })
    return _kpi_row(per_day)


def kpi_for_day(summary: DataFrame, dt: str) -> DataFrame:
    """The KPI row of one day; an ungrouped aggregate, so it exists even without summary rows."""
    per_day = summary.where(F.col("dt") == F.lit(dt)).agg(*_kpi_aggregates())
    return _kpi_row(per_day.withColumn("dt", F.lit(dt)))


# ------------------------------------------------------------------ estimates

def approx_distinct(col: str, lg_config_k: int = 14) -> Column:
    """Distinct count estimated with a HyperLogLog sketch (DataSketches).

    Small groups stay in the sketch's sparse list mode and are counted
    exactly; large ones use at most 2^lg_config_k registers, with a relative
    standard error near 1.04 / sqrt(2^lg_config_k) (0.8% at 14). Sketches
    merge across partitions, so the estimate does not depend on row order.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("double")


def approx_daily_active_users(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per day, in bounded memory per day."""
    return fact.groupBy("dt").agg(approx_distinct("user_sk", lg_config_k).alias("dau_estimate"))


def approx_distinct_buyers(fact: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per (dt, product_sk), in bounded memory per group."""
    return fact.groupBy("dt", "product_sk").agg(
        approx_distinct("user_sk", lg_config_k).alias("buyer_estimate")
    )


# ------------------------------------------------------------- category rollup

def category_daily_sales(fact: DataFrame, product_dim: DataFrame, categories: DataFrame) -> DataFrame:
    """Daily sales per category of the product version, with the parent's name.

    The parent name comes from the Type 1 category dimension of the latest
    snapshot on or before the day ('无' when none).
    """
    # Orders carry the number of a name instead of its text. Without texts to compare they are
    # added up in hash tables, and no task has to sort its orders.
    named = product_dim.select("category_name").where(F.col("category_name").isNotNull()).distinct()
    names = surrogate_key(named, ["category_name"], "name_no")
    versions = product_dim.select("product_sk", "category_id", "category_name").join(
        names, "category_name", "left").drop("category_name")
    rows = fact.join(versions, "product_sk", "left")
    sales = rows.groupBy("dt", "category_id").agg(
        F.min("name_no").alias("name_no"),
        *order_measures(), *status_measures(),
        F.count_distinct("user_sk").alias("buyer_cnt"),
    ).join(names, "name_no", "left")
    parents = (
        with_parent_name(categories)
        .where(F.col("category_id").isNotNull())
        .groupBy(F.col("dt").alias("__snap"), F.col("category_id").alias("__cid"))
        .agg(F.min(F.coalesce("parent_name", F.lit(NO_PARENT_NAME))).alias("__parent"))
    )
    snap = snapshot_as_of(categories, sales, "dt", out_col="__snap_dt")
    joined = (
        sales.join(snap, "dt", "left")
        .join(parents, (F.col("__snap_dt") == F.col("__snap")) & (F.col("category_id") == F.col("__cid")), "left")
    )
    return joined.select(
        "dt", "category_id", "category_name",
        F.coalesce(F.col("__parent"), F.lit(NO_PARENT_NAME)).alias("parent_name"),
        "order_cnt", "order_amount", "pay_cnt", "pay_amount", "cancel_cnt", "buyer_cnt",
    )
