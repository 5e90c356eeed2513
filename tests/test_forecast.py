"""Forecasts of new orders: made-up regular orders, and the given tables against repeating the last week."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import functions as F

from layercake.operators import analysis, forecast
from layercake.plans.model import LayeredModel
from layercake.schemas import DIM_PRODUCT, FACT_ORDER

LAST = date(2025, 6, 8)  # a Sunday


def _products(spark):
    return spark.createDataFrame([(sk, sk, "p", category, None, None, None, "2025-01-01", "9999-12-31", 1)
                                  for sk, category in ((1, 10), (2, None), (3, 30))], DIM_PRODUCT)


def _facts(spark, orders):
    return spark.createDataFrame([(None, n, 1, product, Decimal(1), 2, datetime.combine(day, datetime.min.time()), None, str(dt))
                                  for n, (product, day, dt) in enumerate(orders)], FACT_ORDER)


def _expected(df):
    return {(r.category_id, r.create_date): r.expected_orders for r in df.collect()}


def test_regular_orders_go_on(spark):
    """Two orders on weekdays and four at weekends, one in four delivered two days late; category 30 has an old order only."""
    orders = [(3, date(2025, 1, 2), date(2025, 1, 2))]
    for back in range(150):
        day = LAST - timedelta(back)
        for i in range(4 if day.weekday() >= 5 else 2):
            for product in (1, 2):
                late = (back + i) % 4 == 0
                orders.append((product, day, day + timedelta(2 * late)))
    lines, products = _facts(spark, orders), _products(spark)
    got = _expected(forecast.category_forecast(lines, products, str(LAST)))
    assert set(got) == {(c, LAST + timedelta(d)) for c in (10, None, 30) for d in range(1, 15)}
    for (category, day), value in got.items():
        usual = 0 if category == 30 else 4 if day.weekday() >= 5 else 2
        assert abs(value - usual) < 0.1, (category, day, value)
    # Repeated rows and later deliveries change nothing; without orders there is nothing to tell.
    more = lines.unionByName(lines).unionByName(_facts(spark, [(1, LAST, LAST + timedelta(1))] * 50))
    assert _expected(forecast.category_forecast(more, products, str(LAST))) == got
    assert _expected(forecast.category_forecast(lines.limit(0), products, str(LAST))) == {}


def test_better_than_repeating_the_last_week(spark, medium_dir):
    m = LayeredModel(spark, medium_dir)
    category = m.product_dim.select("product_sk", "category_id")

    def per_day(lines):
        return {(r.category_id, r.day): r.n for r in analysis.order_lifecycle(lines).join(category, "product_sk").groupBy(
            "category_id", F.to_date("create_time").alias("day")).agg(F.count(F.lit(1)).alias("n")).collect()}
    true, known = per_day(m.lines), per_day(m.lines.where(F.col("dt") <= str(LAST)))
    got = _expected(forecast.category_forecast(m.lines, m.product_dim, str(LAST)))

    def last_week(day):
        return day - timedelta(7 if day <= LAST + timedelta(7) else 14)
    error = sum(abs(v - true.get(k, 0)) for k, v in got.items())
    naive = sum(abs(known.get((c, last_week(d)), 0) - true.get((c, d), 0)) for c, d in got)
    assert error < naive
