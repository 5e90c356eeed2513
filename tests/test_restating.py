"""Withdrawn extracts and recovered orders leave the warehouse as a full load would. Rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from layercake.jobs import warehouse_jobs as wj
from layercake.plans import nightly, restating
from layercake.schemas import RAW_SCHEMAS
from tests.support import spark_rows
from tests.test_first_orders import DAYS, landed, orders

TABLES = ["dwd_fact_order", "dwd_rejected_order", "dws_user_daily_summary", "dws_product_daily_sales", "ads_daily_kpi",
          "dws_user_order_state", "dwd_order_lifecycle"]


def content(wh):
    return {t: sorted(spark_rows(wh.table(t), sorted(wh.table(t).columns)), key=repr) for t in TABLES}


def test_withdrawing_an_extract_equals_never_loading_it(spark, landed):
    wh, rows = landed
    nightly.backfill(wh)
    before = {(t, r.dt): r["count"] for t in TABLES[:5] for r in wh.table(t).groupBy("dt").count().collect()}
    changes = restating.withdraw_orders(wh, DAYS[1]).collect()
    got = content(wh)
    assert restating.withdraw_orders(wh, DAYS[1]).count() == 0
    assert content(wh) == got
    nightly.backfill(wh, DAYS[0], DAYS[-1])
    assert content(wh) == got
    after = {(t, r.dt): r["count"] for t in TABLES[:5] for r in wh.table(t).groupBy("dt").count().collect()}
    assert ("dwd_fact_order", DAYS[1]) in {(c.table_name, c.dt) for c in changes}
    for c in changes:
        assert (c.rows_before, c.rows_after) == (before.get((c.table_name, c.dt), 0), after.get((c.table_name, c.dt), 0))


def test_orders_of_late_users_and_products_are_recovered(spark):
    wh = wj.new_warehouse(spark, "testorphans")
    late = orders(spark, [(1, DAYS[0], DAYS[0]), (2, DAYS[0], DAYS[0]), (2, DAYS[3], DAYS[3]), (9, DAYS[0], DAYS[0])])
    late = late.unionByName(late.where("user_id = 2")).withColumn(
        "product_id", F.when((F.col("user_id") == 1), F.lit(6)).otherwise(F.col("product_id")))
    users = [(1, "a", 1, "c", "p", None, DAYS[0]), (2, "b", 1, "c", "p", None, DAYS[1]), (2, "c", 1, "c", "p", None, DAYS[2])]
    products = [(5, "p", 1, None, "b", DAYS[0]), (6, "q", 1, None, "b", DAYS[4])]
    nightly.land_raw(wh, {"ods_order": late, "ods_user": spark.createDataFrame(users, RAW_SCHEMAS["ods_user"]),
                          "ods_product": spark.createDataFrame(products, RAW_SCHEMAS["ods_product"])})
    nightly.backfill(wh, DAYS[0], DAYS[4])
    assert wh.table("dwd_fact_order").count() == 2
    names = {r.user_sk: r.user_name for r in wh.table("dwd_dim_user").collect()}
    got = sorted((r.order_id, names[r.user_sk], r.dt, r.recovered_dt) for r in restating.recover_orphans(wh).collect())
    assert got == [(1, "a", DAYS[0], DAYS[4]), (2, "b", DAYS[0], DAYS[1]), (2, "b", DAYS[0], DAYS[1])]
    assert wh.table("dwd_fact_order").count() == 5
    assert [r.user_id for r in wh.table("dwd_rejected_order").collect()] == [9]
    assert {r.dt: (r.dau, r.new_user_cnt, r.order_cnt) for r in wh.table("ads_daily_kpi").collect() if r.dau} == {
        DAYS[0]: (2, 2, 3), DAYS[3]: (1, 0, 2)}
    assert restating.recover_orphans(wh).count() == 0
