"""First orders per business user, kept as a state that grows by one load day at a time.

A user's *share* of a load day is the first and last calendar day on which the orders
of that day's load were created. The state folds all shares of a user into one row,
so telling new buyers never needs the days before again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from layercake.operators.keys import looked_up
from layercake.session import shuffle_partitions

STATE_COLUMNS = ["user_id", "first_order_date", "last_order_date", "new_buyer_dt"]


def day_shares(summary: DataFrame, user_dim: DataFrame) -> DataFrame:
    """``user_id``, ``dt``, ``first_order_date`` and ``last_order_date`` of daily user summaries.

    The summaries hold one row per user and day already, so the join to the
    dimension moves no order rows.
    """
    return summary.join(looked_up(user_dim.select("user_sk", "user_id")), "user_sk").select(
        "user_id", "dt", F.substring("first_order_date", 1, 10).alias("first_order_date"),
        F.substring("last_order_date", 1, 10).alias("last_order_date"))


def first_orders(shares: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """The state after ``shares``; one row per user, those with unknown times included.

    ``new_buyer_dt`` is the load day on which the earliest order known by then had been
    created that very day. It stays when an older order is delivered later. ``stored``
    is the state before; its days must all be earlier than those of ``shares``.
    """
    known = Window.partitionBy("user_id").orderBy("dt").rowsBetween(Window.unboundedPreceding, 0)
    earlier: Column = F.lit(None).cast("string")
    if stored is not None:
        before = stored.select("user_id", F.col("first_order_date").alias("earlier"))
        shares, earlier = shares.join(before, "user_id", "left"), F.col("earlier")
    first = F.least(F.min("first_order_date").over(known), earlier)
    state = shares.withColumn("known_first", first).groupBy("user_id").agg(
        F.min("first_order_date").alias("first_order_date"), F.max("last_order_date").alias("last_order_date"),
        F.min(F.when(F.col("known_first") == F.col("dt"), F.col("dt"))).alias("new_buyer_dt"))
    if stored is None:
        return state.select(*STATE_COLUMNS)
    return stored.select(*STATE_COLUMNS).unionByName(state).groupBy("user_id").agg(
        F.min("first_order_date").alias("first_order_date"), F.max("last_order_date").alias("last_order_date"),
        F.min("new_buyer_dt").alias("new_buyer_dt"))


def changed_users(before: DataFrame, after: DataFrame) -> DataFrame:
    """``user_id`` of everyone whose share of any load day is not the same in both frames."""
    share = F.struct("first_order_date", "last_order_date")
    old, new = (df.select("user_id", "dt", share.alias(name)) for df, name in ((before, "old"), (after, "new")))
    joined = old.join(new, ["user_id", "dt"], "full")
    return joined.where(~F.col("old").eqNullSafe(F.col("new"))).select("user_id").distinct()


def new_buyers(state: DataFrame) -> DataFrame:
    """Users who became buyers, per load day with any."""
    return (state.where(F.col("new_buyer_dt").isNotNull()).groupBy(F.col("new_buyer_dt").alias("dt"))
            .agg(F.count(F.lit(1)).alias("new_user_cnt")))


def product_buyers(fact: DataFrame, user_dim: DataFrame | None = None, product_dim: DataFrame | None = None) -> DataFrame:
    """Every buyer of every product per load day, with the number of orders.

    One row per pair merges exactly over any period, however many versions a user or
    product has, and stays small for the many products with few buyers a day.

    Lines that still carry ``user_id`` and ``product_id`` need no dimensions. They come
    back in ranges of day and product, as the daily buyers are stored.
    """
    if user_dim is None or product_dim is None:
        return fact.repartitionByRange(shuffle_partitions(fact.sparkSession), "dt", "product_id").groupBy("dt", "product_id", "user_id").agg(
            F.count(F.lit(1)).alias("order_cnt")).select("product_id", "user_id", "order_cnt", "dt")
    pairs = fact.groupBy("dt", "product_sk", "user_sk").agg(F.count(F.lit(1)).alias("order_cnt"))
    return (pairs.join(looked_up(user_dim.select("user_sk", "user_id")), "user_sk")
            .join(looked_up(product_dim.select("product_sk", "product_id")), "product_sk")
            .select("product_id", "user_id", "order_cnt", "dt"))


def period_buyers(daily: DataFrame, first_day: str) -> DataFrame:
    """Orders and exact distinct buyers per product and week, month and the whole time since ``first_day``.

    A buyer counts on the first of the product's days in a period. That is told from
    the buyer's day before, so no pair of buyer and product is repeated for each period.
    """
    day, following = F.to_date("dt"), Window.partitionBy("product_id", "user_id").orderBy("dt")
    days = daily.repartition(shuffle_partitions(daily.sparkSession), "product_id", "user_id").select(
        "product_id", "order_cnt", day.alias("day"), F.lag(day).over(following).alias("before"))
    week, month = F.date_trunc("week", "day").cast("date"), F.trunc("day", "month")
    first = F.col("before").isNull()
    periods = F.array(*[F.struct(F.lit(kind).alias("period_type"), start.alias("period_start"), new.alias("new")) for kind, start, new in (
        ("week", week, first | (F.col("before") < week)), ("month", month, first | (F.col("before") < month)),
        ("all", F.lit(first_day).cast("date"), first))])
    return (days.select("product_id", "order_cnt", F.inline(periods)).groupBy("period_type", "period_start", "product_id")
            .agg(F.sum("order_cnt").alias("order_cnt"), F.count_if("new").alias("buyer_cnt")))
