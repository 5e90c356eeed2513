"""Reports over many load days: order lifecycles, buyers over time, sales cubes and alerts.

Rows are reduced to one per order, per user and day, or per user and month
before anything is counted, so neither repeated deliveries nor a user with a
large share of all orders makes a task large.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.functions.ratios import half_up_ratio
from layercake.functions.status import is_paid
from layercake.operators.keys import looked_up, surrogate_key
from layercake.operators.summaries import MONEY, money_sum
from layercake.session import reliable_checkpoint

LATEST = ["last_dt", "last_update_time", "order_status", "order_amount", "user_sk", "product_sk"]
MILESTONES = {"paid_dt": (2, 3, 4), "shipped_dt": (3, 4), "completed_dt": (4,), "cancelled_dt": (5,)}
LIFECYCLE_COLUMNS = ["order_id", "user_sk", "product_sk", "order_amount", "order_status", "create_time",
                     "first_dt", *MILESTONES]


# ----------------------------------------------------------------- lifecycles

def order_lifecycle(lines: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per order across all its deliveries, from fact rows.

    State and keys are those of the latest row (by load day, update time, status,
    amount and keys, NULLs first); each milestone is the first load day on which the
    order had reached it. ``stored`` is an earlier result to bring up to date. All
    measures are least or greatest values, so merging a day twice changes nothing.

    Days are compared as dates, which take a third of the room of their text while the
    rows are sorted and shuffled.
    """
    rows = lines.select("order_id", F.to_date("dt").alias("last_dt"), F.col("update_time").alias("last_update_time"),
                        "order_status", "order_amount", "user_sk", "product_sk", "create_time")
    days = {"first_dt": F.col("last_dt")} | {
        c: F.when(F.col("order_status").isin(*reached), F.col("last_dt")) for c, reached in MILESTONES.items()}
    if stored is not None:
        rows = rows.withColumns(days).unionByName(stored.withColumns({c: F.to_date(c) for c in ("last_dt", *days)}))
        days = {c: F.col(c) for c in days}
    merged = rows.repartition("order_id").groupBy("order_id").agg(
        F.max(F.struct(*LATEST)).alias("latest"), F.min("create_time").alias("create_time"),
        *[F.min(day).alias(c) for c, day in days.items()],
    ).select("*", "latest.*")
    return merged.withColumns({c: F.col(c).cast("string") for c in ("last_dt", *days)}).select(
        *LIFECYCLE_COLUMNS, "last_dt", "last_update_time")


def order_funnel(lifecycle: DataFrame) -> DataFrame:
    """Per creation day, how many orders were paid, shipped, completed or cancelled.

    Orders without a creation time share one row without a date.
    """
    n = {name: F.count(f"{name}_dt").alias(f"{name}_cnt") for name in ("paid", "shipped", "completed", "cancelled")}
    days = F.date_diff(F.to_date("shipped_dt"), F.col("create_date"))
    per_day = lifecycle.withColumn("create_date", F.to_date("create_time")).groupBy("create_date").agg(
        F.count(F.lit(1)).alias("order_cnt"), F.sum("order_amount").cast(MONEY).alias("order_amount"),
        *n.values(), F.sum(days).alias("ship_days"), F.count(days).alias("ship_cnt"))

    def rate(part: str) -> Column:
        return half_up_ratio(F.col(part), F.col("order_cnt"), numerator_scale=0, scale=4, precision=8)
    return per_day.select(
        "create_date", "order_cnt", "order_amount", "paid_cnt", "shipped_cnt", "completed_cnt", "cancelled_cnt",
        rate("paid_cnt").alias("pay_rate"), rate("cancelled_cnt").alias("cancel_rate"),
        half_up_ratio(F.col("ship_days"), F.col("ship_cnt"), numerator_scale=0, scale=2, precision=10)
        .alias("avg_ship_days"))


# --------------------------------------------------------------- buyers in time

def rolling_active_buyers(lines: DataFrame, days: DataFrame, spans: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Exact distinct buyers in the last 1, 7 and 30 days, for every day of ``days``.

    An active day counts its user from that day until the span ends or the user's
    next active day takes over. So each active day adds 1 where it starts and takes
    1 away where it ends, and running totals of these changes are the counts.
    """
    active = lines.select("user_id", F.to_date("dt").alias("day")).distinct()
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    active = active.withColumn("following", following)
    names = [f"buyers_{span}d" for span in spans]

    def change(day: Column, values: list[int]) -> Column:
        return F.struct(day.alias("day"), *[F.lit(v).alias(n) for n, v in zip(names, values)])
    starts = change(F.col("day"), [1] * len(spans))
    ends = [change(F.least(F.date_add("day", span), "following"), [-(span == s) for s in spans]) for span in spans]
    changes = active.select(F.inline(F.array(starts, *ends))).groupBy("day").agg(*[F.sum(n).alias(n) for n in names])
    # One row per calendar day from here on.
    upto = Window.orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    return (days.select("dt").join(changes.withColumn("dt", F.date_format("day", "yyyy-MM-dd")), "dt", "left")
            .select("dt", *[F.coalesce(F.sum(n).over(upto), F.lit(0)).alias(n) for n in names]))


def buyer_retention(lines: DataFrame) -> DataFrame:
    """Share of each month's new buyers who have an order created in that and each later month."""
    months = (lines.where(F.col("create_time").isNotNull())
              .select("user_id", F.trunc("create_time", "month").alias("month")).distinct())
    cohort = F.min("month").over(Window.partitionBy("user_id"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = (months.withColumn("cohort", cohort)
              .groupBy(F.date_format("cohort", "yyyy-MM").alias("cohort_month"), since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("buyer_cnt")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyer_cnt"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "buyer_cnt",
        half_up_ratio(F.col("buyer_cnt"), F.col("cohort_size"), numerator_scale=0, scale=4, precision=8)
        .alias("retention_rate"))


# ------------------------------------------------------------------------ cube

def sales_cube(lines: DataFrame, user_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """Sales by month, buyer's province and product category, with all subtotals.

    A column whose ``all_`` flag is 1 covers every value; otherwise NULL is a value
    of its own. Buyers are counted once per cell, whatever their versions.

    All cells of a buyer are made in one task, from one row per month and product, so only finished counts are shuffled for the eight kinds of totals.
    """
    paid = F.when(is_paid(), F.col("order_amount"))
    bought = lines.groupBy(F.substring("dt", 1, 7).alias("month"), "user_id", "user_sk", "product_sk").agg(
        F.count(F.lit(1)).alias("n"), money_sum(F.col("order_amount")).alias("amount"),
        F.count_if(is_paid()).alias("paid_n"), money_sum(paid).alias("paid_amount"))
    measures = ("n", "amount", "paid_n", "paid_amount")
    placed = (bought.join(user_dim.select("user_sk", "province"), "user_sk")
              .join(product_dim.select("product_sk", "category_id"), "product_sk").repartition("user_id"))
    flags = {"month": "all_months", "province": "all_provinces", "category_id": "all_categories"}

    def cell(covered: tuple[int, ...]) -> Column:
        return F.struct(*[F.when(F.lit(every == 0), F.col(c)).alias(c) for c, every in zip(flags, covered)],
                        *[F.lit(every).cast("tinyint").alias(flag) for flag, every in zip(flags.values(), covered)])
    keys = [*flags, *flags.values()]
    totals = placed.select("user_id", *measures, F.inline(F.array(*[cell(c) for c in product((0, 1), repeat=3)])))
    per_buyer = totals.groupBy(*keys, "user_id").agg(*[F.sum(c).alias(c) for c in measures])
    return per_buyer.groupBy(*keys).agg(
        F.sum("n").alias("order_cnt"), F.sum("amount").cast(MONEY).alias("order_amount"),
        F.sum("paid_n").alias("pay_cnt"), F.coalesce(F.sum("paid_amount"), F.lit(0)).cast(MONEY).alias("pay_amount"),
        F.count("user_id").alias("buyer_cnt"),
    )


# ---------------------------------------------------------------------- alerts

def skipped_keys(skipped_users: DataFrame, skipped_products: DataFrame) -> DataFrame:
    """Keys that the dimension builds skipped, with their extract's day and table."""
    return skipped_users.select("dt", F.lit("ods_user").alias("table_name"), F.col("user_id").alias("key")).unionByName(
        skipped_products.select("dt", F.lit("ods_product").alias("table_name"), F.col("product_id").alias("key")))


def nightly_alerts(resolved: DataFrame, kpi: DataFrame, skipped: DataFrame, preceding: int = 7) -> DataFrame:
    """What each night's load should warn about, a row per day and measure.

    Any skipped key alerts. Raw rows, rejected rows, buyers and sales alert when they
    are more than twice or less than half their mean over the preceding days; the
    first day has none. ``kpi`` has a row for every day.
    """
    measure = F.when(F.col("table_name") == "ods_user", "skipped_users").otherwise("skipped_products")
    keys = skipped.groupBy("dt", measure.alias("measure")).agg(F.count(F.lit(1)).cast(MONEY).alias("value"))
    loaded = resolved.groupBy("dt").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"))
    per_day = kpi.select("dt", "dau", "order_amount").join(loaded, "dt", "left")
    before = Window.orderBy("dt").rowsBetween(-preceding, -1)  # one row per calendar day

    def volume(name: str) -> DataFrame:
        value = F.coalesce(F.col(name), F.lit(0)).cast(MONEY)
        return per_day.select("dt", F.lit(name).alias("measure"), value.alias("value")).select(
            "*", F.sum("value").over(before).alias("total"), F.count("value").over(before).alias("n"))
    volumes = reduce(DataFrame.unionByName, map(volume, ("raw_rows", "rejected_rows", "dau", "order_amount")))
    unusual = (F.col("value") * F.col("n") > F.col("total") * 2) | (F.col("value") * F.col("n") * 2 < F.col("total"))
    baseline = half_up_ratio(F.col("total"), F.col("n"), numerator_scale=2, scale=2, precision=18)
    return keys.withColumn("baseline", F.lit(0).cast(MONEY)).unionByName(
        volumes.where(unusual).select("dt", "measure", "value", baseline.alias("baseline")))


# -------------------------------------------------------------------- follow-up

OPEN_STATES = (1, 2, 3)


def order_backlog(lines: DataFrame, days: DataFrame) -> DataFrame:
    """Orders awaiting payment, shipping or delivery at the end of every day, with value and mean age.

    A delivery changes an order's state from its load day until the next one. Only
    these changes are added up, so no order is repeated for the days it stays open.
    """
    latest = F.max(F.struct("update_time", "order_status", "order_amount", "user_sk", "product_sk"))
    states = lines.groupBy("order_id", "dt").agg(latest.alias("row"))
    order = Window.partitionBy("order_id")
    states = states.select("dt", F.lead("dt").over(order.orderBy("dt")).alias("until"), "row.order_status", "row.order_amount",
                           F.unix_date(F.to_date(F.min("dt").over(order))).alias("since")).where(
                               F.col("order_status").isin(*OPEN_STATES))

    def change(day: str, sign: int) -> Column:
        return F.struct(F.col(day).alias("dt"), F.lit(sign).alias("n"), (F.col("order_amount") * sign).alias("amount"),
                        (F.col("since") * sign).alias("since"))
    changes = (states.select("order_status", F.explode(F.array(change("dt", 1), change("until", -1))).alias("c"))
               .where("c.dt is not null").groupBy("order_status", "c.dt")
               .agg(F.sum("c.n").alias("n"), F.sum("c.amount").alias("amount"), F.sum("c.since").alias("since")))
    spine = days.select("dt", F.explode(F.array(*[F.lit(s).cast("tinyint") for s in OPEN_STATES])).alias("order_status"))
    upto = Window.partitionBy("order_status").orderBy("dt")  # one row per calendar day

    def total(name: str) -> Column:
        return F.coalesce(F.sum(name).over(upto), F.lit(0))
    open_orders = spine.join(changes, ["dt", "order_status"], "left").select(
        "dt", "order_status", total("n").alias("order_cnt"), total("amount").cast(MONEY).alias("order_amount"), total("since").alias("since"))
    age = F.unix_date(F.to_date("dt")) * F.col("order_cnt") - F.col("since")
    return open_orders.select("dt", "order_status", "order_cnt", "order_amount", half_up_ratio(
        age, F.col("order_cnt"), numerator_scale=0, scale=2, precision=10).alias("avg_age_days"))


def price_change_effect(lifecycle: DataFrame, product_dim: DataFrame, span: int = 14) -> DataFrame:
    """Orders and sales of a product in the ``span`` days before and from each change of its price."""
    versions = product_dim.withColumns({c: F.lag(v).over(Window.partitionBy("product_id").orderBy("start_date")) for c, v in (
        ("old_price", "price"), ("version_before", "product_sk"))})
    changes = versions.where(F.col("version_before").isNotNull() & ~F.col("price").eqNullSafe(F.col("old_price"))).select(
        "product_id", F.col("start_date").alias("change_dt"), "old_price", F.col("price").alias("new_price"))
    sold = (lifecycle.groupBy("product_sk", "first_dt").agg(F.count(F.lit(1)).alias("n"), F.sum("order_amount").alias("amount"))
            .join(product_dim.select("product_sk", F.col("product_id").alias("sold_id")), "product_sk"))
    away = F.date_diff(F.to_date("first_dt"), F.to_date("change_dt"))
    near = changes.join(sold, (F.col("product_id") == F.col("sold_id")) & away.between(-span, span - 1), "left")

    def part(name: str, when: Column) -> Column:
        return F.coalesce(F.sum(F.when(when, F.col(name))), F.lit(0))
    return near.groupBy("product_id", "change_dt", "old_price", "new_price").agg(
        part("n", away < 0).alias("orders_before"), part("amount", away < 0).cast(MONEY).alias("amount_before"),
        part("n", away >= 0).alias("orders_after"), part("amount", away >= 0).cast(MONEY).alias("amount_after"))


def customer_value_scores(lifecycle: DataFrame, user_dim: DataFrame, classes: int = 5) -> DataFrame:
    """Paying customers scored from 1 to ``classes`` by how recently, how often and for how much they bought.

    A score is the share of customers with a lower value; equal values score alike.
    Days are compared as dates, so that orders are added up without being sorted.
    """
    per_user = reliable_checkpoint(
        lifecycle.where(is_paid()).join(looked_up(user_dim.select("user_sk", "user_id")), "user_sk").groupBy("user_id").agg(
            F.max(F.to_date("paid_dt")).cast("string").alias("last_paid_dt"), F.count(F.lit(1)).alias("order_cnt"),
            money_sum(F.col("order_amount")).alias("order_amount")))
    users, scored = per_user.count(), per_user
    for measure, score in (("last_paid_dt", "recency_score"), ("order_cnt", "frequency_score"), ("order_amount", "amount_score")):
        # The first place of a value among all customers in order tells how many lie below.
        placed = surrogate_key(per_user.select(measure), [measure], "place")
        lower = placed.groupBy(measure).agg((F.min("place") - 1).alias("lower"))
        scored = scored.join(lower, measure).withColumn(score, (1 + F.floor(F.col("lower") * classes / max(users, 1))).cast("int")).drop("lower")
    return scored.select("user_id", "last_paid_dt", "order_cnt", "order_amount", "recency_score", "frequency_score", "amount_score")
