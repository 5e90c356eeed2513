"""Small hand-worked cases: categories, keys, cleaning, summaries, KPIs, a Type 2 change.

All rows are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from layercake import schemas as S
from layercake.operators import categories as cats
from layercake.operators import dimensions as dims
from layercake.operators import facts
from layercake.operators import quality as q
from layercake.operators import summaries as sums

DAY1, DAY2, DAY3 = "2024-03-01", "2024-03-02", "2024-03-03"


@pytest.fixture(scope="module")
def categories(spark):
    rows = [(1, "Home", 0), (2, "Lamps", 1), (3, "Cups", 1), (4, "Lost", 99), (5, "Loose", None)]
    return spark.createDataFrame([(*r, DAY1) for r in rows], S.ODS_CATEGORY)


@pytest.fixture(scope="module")
def users(spark):
    rows = [(30, "u30", 1, "Xian", "Shaanxi", "2023-01-01"), (10, "u10", 2, "Wuhan", "Hubei", "2023-01-01"),
            (20, "u20", 0, "Hefei", "Anhui", "2023-01-01")]
    return spark.createDataFrame([(*r, DAY1) for r in rows], S.ODS_USER)


@pytest.fixture(scope="module")
def products(spark):
    rows = [(200, "cup", 3, D("5.00"), "b"), (100, "lamp", 2, D("20.00"), "b"), (300, "odd", 77, D("1.00"), None)]
    return spark.createDataFrame([(*r, DAY1) for r in rows], S.ODS_PRODUCT)


@pytest.fixture(scope="module")
def orders(spark):
    t = "2024-03-01 "
    rows = [
        (1, 10, 100, D("20.00"), 4, t + "09:00:00", None, DAY1),
        (2, 10, 200, D("5.01"), 1, t + "10:00:00", None, DAY1),
        (3, 10, 100, D("0.00"), 2, t + "10:30:00", None, DAY1),
        (4, 20, 100, D("19.99"), 5, t + "11:00:00", None, DAY1),
        (5, 20, 300, D("1.02"), 2, "bad", None, DAY1),
        (6, 10, 100, D("9.00"), 9, t + "12:00:00", None, DAY1),
        (None, 10, 100, D("9.00"), 2, t + "12:00:00", None, DAY1),
        (8, 99, 100, D("9.00"), 2, t + "12:00:00", None, DAY1),
        (9, 10, 999, D("9.00"), 2, t + "12:00:00", None, DAY1),
        (2, 10, 200, D("5.01"), 2, t + "10:00:00", None, DAY2),
        (10, 30, 200, D("10.00"), 3, "2024-03-02 12:00:00", None, DAY2),
        (11, 20, 200, D("5.00"), 1, "2024-03-02 13:00:00", None, DAY2),
    ]
    return spark.createDataFrame(rows, S.ODS_ORDER)


@pytest.fixture(scope="module")
def layers(spark, categories, users, products, orders):
    user_dim, _ = dims.scd2_history_user(users)
    product_dim, _ = dims.scd2_history_product(products, categories)
    resolved = facts.resolve_orders(orders, user_dim, product_dim)
    fact = facts.fact_rows(resolved, keep_business_keys=True)
    days = spark.createDataFrame([(DAY1,), (DAY2,), (DAY3,)], "dt string")
    history = sums.user_order_history(fact)
    return {
        "user_dim": user_dim, "product_dim": product_dim, "resolved": resolved, "fact": fact,
        "summary": sums.user_daily_summary(fact), "sales": sums.product_daily_sales(fact),
        "kpi": sums.daily_kpi(history, days=days),
        "kpi_as_written": sums.daily_kpi(sums.user_daily_summary(fact), days=days),
    }


def test_category_dimension(spark, categories):
    got = {(r.category_id, r.parent_name, r.level) for r in cats.dim_category(categories, DAY1).collect()}
    assert got == {(1, "无", 1), (2, "Home", 2), (3, "Home", 2), (4, "无", 2), (5, "无", 2)}
    twice = categories.unionByName(categories.withColumn("dt", F.lit("2024-03-02")))
    assert cats.dim_category(twice, DAY1).count() == 5


def test_first_loads_number_by_business_key(users, products, categories):
    u = {r.user_id: r.user_sk for r in dims.dim_user_initial(users, DAY1).collect()}
    assert u == {10: 1, 20: 2, 30: 3}
    p = {r.product_id: (r.product_sk, r.category_name)
         for r in dims.dim_product_initial(products, categories, DAY1).collect()}
    assert p == {100: (1, "Lamps"), 200: (2, "Cups"), 300: (3, "未知")}


def test_fact_keys_and_rejections(layers):
    fact = {(r.dt, r.order_id): (r.order_sk, r.create_time is None) for r in layers["fact"].collect()}
    assert fact == {
        (DAY1, 1): (1, False), (DAY1, 2): (2, False), (DAY1, 4): (3, False), (DAY1, 5): (4, True),
        (DAY2, 2): (1, False), (DAY2, 10): (2, False), (DAY2, 11): (3, False),
    }
    reasons = {(r.order_id, r.reason) for r in facts.rejected_orders(layers["resolved"]).collect()}
    assert reasons == {(3, "bad_amount"), (6, "bad_status"), (None, "null_order_id"),
                       (8, "orphan_user"), (9, "orphan_product")}


def test_daily_summaries(layers):
    s = {r.user_sk: tuple(r)[2:] for r in layers["summary"].where(F.col("dt") == DAY1).collect()}
    assert s == {
        1: (2, D("25.01"), 1, D("20.00"), 0, "2024-03-01 09:00:00", "2024-03-01 10:00:00"),
        2: (2, D("21.01"), 1, D("1.02"), 1, "2024-03-01 11:00:00", "2024-03-01 11:00:00"),
    }
    p = {r.product_sk: (r.order_cnt, r.order_amount, r.pay_cnt, r.pay_amount, r.cancel_cnt, r.buyer_cnt)
         for r in layers["sales"].where(F.col("dt") == DAY1).collect()}
    assert p == {1: (2, D("39.99"), 1, D("20.00"), 1, 2), 2: (1, D("5.01"), 0, D("0.00"), 0, 1),
                 3: (1, D("1.02"), 1, D("1.02"), 0, 1)}


def test_kpis_with_history_and_as_written(layers):
    kpi = {r.dt: tuple(r)[1:] for r in layers["kpi"].collect()}
    assert kpi[DAY1] == (2, 2, 4, D("46.02"), 2, D("21.02"), D("0.5000"), D("11.51"), D("0.2500"))
    assert kpi[DAY2] == (3, 1, 3, D("20.01"), 2, D("15.01"), D("0.6667"), D("6.67"), D("0.0000"))
    assert kpi[DAY3] == (0, 0, None, None, None, None, None, None, None)
    written = {r.dt: r.new_user_cnt for r in layers["kpi_as_written"].collect()}
    assert written == {DAY1: 0, DAY2: 0, DAY3: 0}


def test_layer_counts(layers, orders):
    day = F.col("dt") == DAY1
    counts = q.labelled_counts([
        ("ods_order", orders.where(day)), ("dwd_fact_order", layers["fact"].where(day)),
        ("dws_user_daily_summary", layers["summary"].where(day)), ("ads_daily_kpi", layers["kpi"].where(day)),
    ])
    assert {r.layer: r.row_cnt for r in counts.collect()} == {
        "ods_order": 9, "dwd_fact_order": 4, "dws_user_daily_summary": 2, "ads_daily_kpi": 1}


def test_type2_change_and_replay(spark, users):
    base, _ = dims.scd2_history_user(users)
    snap = spark.createDataFrame([
        (10, "u10", 2, "Suzhou", "Hubei", "2023-01-01", "2024-03-05"),
        (20, "u20", 0, "Hefei", "Anhui", "2023-01-01", "2024-03-05"),
        (40, "u40", 1, "Xiamen", "Fujian", "2024-03-05", "2024-03-05"),
    ], S.ODS_USER)
    merged, _ = dims.scd2_merge_user(base, snap, "2024-03-05")
    got = sorted((r.user_sk, r.user_id, r.city, r.start_date, r.end_date, r.is_current) for r in merged.collect())
    assert got == [
        (1, 10, "Wuhan", DAY1, "2024-03-04", 0),
        (2, 20, "Hefei", DAY1, "9999-12-31", 1),
        (3, 30, "Xian", DAY1, "9999-12-31", 1),
        (4, 10, "Suzhou", "2024-03-05", "9999-12-31", 1),
        (5, 40, "Xiamen", "2024-03-05", "9999-12-31", 1),
    ]
    again, _ = dims.scd2_merge_user(merged, snap, "2024-03-05")
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())
    history, _ = dims.scd2_history_user(users.unionByName(snap))
    assert sorted(tuple(r) for r in history.collect()) == sorted(tuple(r) for r in merged.collect())
    with pytest.raises(ValueError):
        dims.scd2_merge_user(merged, users, DAY1)

    lookups = spark.createDataFrame([(10, d) for d in ["2024-03-04", "2024-03-05", "2024-02-29"]],
                                    "user_id long, dt string")
    found = {r.dt: r.user_sk for r in facts.point_in_time_lookup(lookups, merged).collect()}
    assert found == {"2024-03-04": 1, "2024-03-05": 4, "2024-02-29": None}


def test_conflicting_rows_are_skipped_and_listed(spark, users):
    clash = spark.createDataFrame([
        (10, "u10", 2, "Suzhou", "Hubei", "2023-01-01", "2024-03-05"),
        (10, "u10", 2, "Nanjing", "Jiangsu", "2023-01-01", "2024-03-05"),
        (20, "u20", 0, "Hefei", "Anhui", "2023-01-01", "2024-03-05"),
        (20, "u20", 0, "Hefei", "Anhui", "2023-01-01", "2024-03-05"),
        (None, "header", None, None, None, None, "2024-03-05"),
    ], S.ODS_USER)
    history, skipped = dims.scd2_history_user(users.unionByName(clash))
    assert [(r.dt, r.user_id) for r in skipped.collect()] == [("2024-03-05", 10)]
    assert history.count() == 3
    log = {(r.dt, r.user_id): r.change for r in
           dims.snapshot_change_log(users.unionByName(clash), dims.USER_DIMENSION).collect()}
    assert log[("2024-03-05", 10)] == "conflict"
    assert log[("2024-03-05", 20)] == "unchanged"
    assert log[(DAY1, 30)] == "new"
