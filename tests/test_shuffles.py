"""What the plans of summaries and reports sort and shuffle, and that their results are right."""

from __future__ import annotations

import re
from datetime import datetime
from decimal import Decimal

import pytest

from layercake.operators import analysis, buyers, facts, forecast, keys
from layercake.operators import summaries as sums

LINES = [  # order_id, user_id, user_sk, product_id, product_sk, amount, status, created, dt
    (1, 10, 1, 20, 1, "10.10", 2, 1, "2025-01-01"), (2, 10, 1, 20, 1, "0.05", 5, 1, "2025-01-01"),
    (3, 11, 2, 20, 1, "3.00", 1, 1, "2025-01-01"), (1, 10, 3, 21, 2, "10.10", 4, 1, "2025-01-02"),
    (4, 11, 2, 21, 2, "7.00", 3, 2, "2025-01-02"),
]


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(o, u, us, p, ps, Decimal(a), s, datetime(2025, 1, c), datetime(2025, 1, c), dt) for o, u, us, p, ps, a, s, c, dt in LINES]
    return spark.createDataFrame(rows, "order_id long, user_id long, user_sk long, product_id long, product_sk long, "
                                 "order_amount decimal(10,2), order_status tinyint, create_time timestamp_ntz, "
                                 "update_time timestamp_ntz, dt string")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_daily_summaries_are_shuffled_once(lines):
    for summary, expected in zip(sums.summaries_by_day(lines), (sums.user_daily_summary(lines), sums.product_daily_sales(lines))):
        assert plan(summary).count("Exchange ") == 1
        assert sorted(summary.collect()) == sorted(expected.collect())


def test_buyers_of_lines_with_ids_need_no_join(lines):
    found = buyers.product_buyers(lines)
    assert plan(found).count("Exchange ") == 1 and "Join" not in plan(found)
    assert sorted(map(tuple, found.collect())) == [
        (20, 10, 2, "2025-01-01"), (20, 11, 1, "2025-01-01"), (21, 10, 1, "2025-01-02"), (21, 11, 1, "2025-01-02")]


def test_kpis_count_summary_rows_without_repeating_them(lines):
    kpi = sums.daily_kpi(sums.user_order_history(lines))
    assert "Expand" not in plan(kpi)
    assert sorted((r.dt, r.dau, r.new_user_cnt) for r in kpi.collect()) == [("2025-01-01", 2, 2), ("2025-01-02", 2, 0)]


def test_category_sales_do_not_sort_orders(spark, lines):
    products = spark.createDataFrame([(1, 5, "tea"), (2, 5, "green tea")], "product_sk long, category_id int, category_name string")
    categories = spark.createDataFrame([(5, "tea", 0, "2025-01-01")], "category_id int, category_name string, parent_id int, dt string")
    sales = sums.category_daily_sales(lines, products, categories)
    assert not [step for step in plan(sales).splitlines() if "SortAggregate" in step and "order_amount" in step]
    assert sorted((r.dt, r.category_name, r.order_cnt, r.order_amount, r.buyer_cnt) for r in sales.collect()) == [
        ("2025-01-01", "tea", 3, Decimal("13.15"), 2), ("2025-01-02", "green tea", 2, Decimal("17.10"), 2)]


def test_lifecycles_compare_days_as_dates(lines):
    lifecycle = analysis.order_lifecycle(lines)
    assert re.search(r"cast\(dt#\d+ as date\)", plan(lifecycle))
    first = {r.order_id: r for r in lifecycle.collect()}[1]
    assert (first.first_dt, first.paid_dt, first.completed_dt, first.last_dt, first.user_sk) == (
        "2025-01-01", "2025-01-01", "2025-01-02", "2025-01-02", 3)


def test_lifecycles_sort_orders_only_after_the_shuffle(lines):
    steps = [s for s in plan(analysis.order_lifecycle(lines)).splitlines() if re.search("SortAggregate|Exchange ", s)]
    assert ["Exchange" in s for s in steps] == [False, False, True]


def test_cube_counts_a_buyer_once_per_cell_without_shuffling_all_totals(spark, lines):
    users = spark.createDataFrame([(1, "A"), (2, None), (3, "B")], "user_sk long, province string")
    products = spark.createDataFrame([(1, 5), (2, 6)], "product_sk long, category_id int")
    cube = analysis.sales_cube(lines, users, products)
    assert "Expand" not in plan(cube)
    cells = {tuple(r)[:6]: (r.order_cnt, r.order_amount, r.buyer_cnt) for r in cube.collect()}
    assert cells[None, None, None, 1, 1, 1] == (5, Decimal("30.25"), 2)
    assert cells[None, None, None, 1, 0, 1] == (2, Decimal("10.00"), 1)
    assert cells["2025-01", "A", 5, 0, 0, 0] == (2, Decimal("10.15"), 1)


def versions(spark, name):
    ids = {"user": [(1, 10), (2, 11), (3, 10)], "product": [(1, 20), (2, 21)]}[name]
    return spark.createDataFrame([(sk, key, "2025-01-01", "9999-12-31", 5) for sk, key in ids],
                                 f"{name}_sk long, {name}_id long, start_date string, end_date string, category_id int")


@pytest.fixture()
def many_versions(monkeypatch):
    """As if the dimensions were too large to broadcast."""
    monkeypatch.setattr(keys, "BROADCAST_VERSIONS", 0)


def test_orders_are_not_sorted_for_key_lookups(spark, lines, many_versions):
    found = facts.lookup_key(lines.drop("user_sk"), versions(spark, "user").where("user_sk < 3"), "user_id", "user_sk", how="left", as_of="dt")
    assert "ShuffledHashJoin" in plan(found) and "Sort" not in plan(found)
    assert sorted((r.order_id, r.user_sk) for r in found.collect()) == [(1, 1), (1, 1), (2, 1), (3, 2), (4, 2)]


def test_customers_are_scored_without_sorting_orders(spark, lines, many_versions, monkeypatch):
    stored = []
    monkeypatch.setattr(analysis, "reliable_checkpoint", lambda df: stored.append(df) or df)
    lifecycle = analysis.order_lifecycle(lines).localCheckpoint()
    scores = analysis.customer_value_scores(lifecycle, versions(spark, "user"))
    assert "Sort" not in plan(stored[0])
    assert sorted((r.user_id, r.last_paid_dt, r.order_cnt, r.order_amount) for r in scores.collect()) == [
        (10, "2025-01-01", 1, Decimal("10.10")), (11, "2025-01-02", 1, Decimal("7.00"))]


def test_forecast_looks_categories_up_without_sorting_orders(spark, lines, many_versions):
    expected = forecast.category_forecast(lines, versions(spark, "product"), "2025-01-02", horizon=7, weeks=1)
    assert "ShuffledHashJoin [product_sk" in plan(expected) and "SortMergeJoin [product_sk" not in plan(expected)
    assert {r.category_id for r in expected.collect()} == {5}


def test_buyers_of_periods_are_not_repeated_before_the_shuffle(spark):
    daily = spark.createDataFrame([  # weeks begin on 30 December, 27 January and 3 February
        (20, 10, 2, "2025-01-01"), (20, 10, 1, "2025-01-05"), (20, 10, 1, "2025-01-31"), (20, 10, 1, "2025-02-01"),
        (20, 11, 1, "2025-02-03"), (20, None, 1, "2025-02-03")], "product_id long, user_id long, order_cnt long, dt string")
    found = buyers.period_buyers(daily, "2025-01-01")
    steps = re.findall("Generate|Window |Exchange hashpartitioning.product_id", plan(found))
    assert steps == ["Generate", "Window ", "Exchange hashpartitioning(product_id"]
    assert "REPARTITION_BY_NUM" in plan(found) and "REPARTITION_BY_NUM" in plan(buyers.product_buyers(daily.withColumn("order_id", daily.user_id)))
    assert sorted((r.period_type, str(r.period_start), r.order_cnt, r.buyer_cnt) for r in found.collect()) == [
        ("all", "2025-01-01", 7, 3), ("month", "2025-01-01", 4, 1), ("month", "2025-02-01", 3, 3),
        ("week", "2024-12-30", 3, 1), ("week", "2025-01-27", 2, 1), ("week", "2025-02-03", 2, 2)]
