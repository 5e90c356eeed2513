"""Expected new orders per product category, from the orders of recent weeks.

A category's forecast is its usual number of orders a day times the weight of the
weekday, which is taken from all categories together: single ones have too few orders
to tell weekdays apart from chance. Recent days still lack orders that are delivered
late. How many is known from the delays of earlier orders, and the counts are raised
accordingly.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.operators.analysis import order_lifecycle
from layercake.operators.keys import looked_up


def category_forecast(lines: DataFrame, product_dim: DataFrame, last_day: str, horizon: int = 14, weeks: int = 12) -> DataFrame:
    """Orders that each category can expect per creation day, for ``horizon`` days after ``last_day``.

    ``lines`` are fact rows; those delivered after ``last_day`` are not looked at, and each
    order counts once. The ``weeks`` whole weeks up to ``last_day`` are averaged. A
    category without orders in them gets 0, and NULL is a category of its own.
    Columns: ``category_id``, ``create_date``, ``expected_orders``.
    """
    spark, last = lines.sparkSession, date.fromisoformat(last_day)
    known = lines.where(F.col("dt") <= last_day)
    category = looked_up(product_dim.select("product_sk", "category_id"))
    orders = order_lifecycle(known).select("product_sk", F.to_date("create_time").alias("create_date"),
                                           F.date_diff(F.to_date("first_dt"), F.to_date("create_time")).alias("delay"))
    recent = orders.where(F.date_diff(F.lit(last), F.col("create_date")).between(0, 7 * weeks - 1))
    per_day = recent.join(category, "product_sk").groupBy("category_id", "create_date").agg(F.count(F.lit(1)).alias("n"))

    # From here on: one row per calendar day, delay or weekday.
    settled = orders.where((F.date_diff(F.lit(last), F.col("create_date")) >= 7 * weeks) & (F.col("delay") >= 0))
    delays = settled.groupBy("delay").agg(F.count(F.lit(1)).alias("n"))
    delivered = delays.select("delay", (F.sum("n").over(Window.orderBy("delay")) / F.sum("n").over(Window.partitionBy())).alias("share"))
    days = spark.createDataFrame([(last - timedelta(d), d) for d in range(7 * weeks)], "create_date date, age int")
    share = F.coalesce(F.max(F.when(F.col("delay") <= F.col("age"), F.col("share"))), F.lit(1.0))
    days = days.join(delivered, F.col("delay") <= F.col("age"), "left").groupBy("create_date").agg(share.alias("share"))
    totals = per_day.groupBy("create_date").agg(F.sum("n").alias("n"))
    weekdays = days.join(totals, "create_date", "left").groupBy(F.weekday("create_date").alias("weekday")).agg(
        F.sum("share").alias("share"), (F.coalesce(F.sum("n"), F.lit(0)) / F.sum("share")).alias("rate"))
    everything = Window.partitionBy()
    # The weight of a weekday, and the days' worth of orders that all recent days together have shown.
    weights = weekdays.select("weekday", F.coalesce(F.try_divide("rate", F.avg("rate").over(everything)), F.lit(1.0)).alias("weight"), "share")
    weights = weights.select("weekday", "weight", F.sum(F.col("weight") * F.col("share")).over(everything).alias("exposure"))

    levels = (known.select("product_sk").distinct().join(category, "product_sk").select("category_id", F.lit(0).alias("n"))
              .unionByName(per_day.select("category_id", "n")).groupBy("category_id").agg(F.sum("n").alias("n")))
    coming = F.explode(F.array(*[F.lit(last + timedelta(d)) for d in range(1, horizon + 1)]))
    return levels.select("category_id", "n", coming.alias("create_date")).join(
        weights, F.weekday("create_date") == F.col("weekday")).select(
            "category_id", "create_date", F.coalesce(F.try_divide(F.col("n") * F.col("weight"), "exposure"), F.lit(0.0)).alias("expected_orders"))
