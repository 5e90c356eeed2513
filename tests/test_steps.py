"""What a load stores, shuffles and looks up between its layers. All rows are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from layercake.jobs import warehouse_jobs as wj
from layercake.operators import facts
from layercake.plans import nightly
from layercake.schemas import RAW_SCHEMAS
from layercake.session import reliable_checkpoint
from tests.test_shuffles import plan

DAY = "2025-03-01"
TIME = f"{DAY} 10:00:00"
ORDERS = [(1, 1, 5, 3, 2), (2, 1, 5, -1, 2), (3, 9, 8, 3, 2), (4, 1, 8, 3, 2), (5, None, 5, 3, 2), (6, 1, 5, 4, 7), (7, 1, 5, 4, 1)]


@pytest.fixture(scope="module")
def loaded(spark):
    rows = spark.createDataFrame([(*o, TIME, TIME, DAY) for o in ORDERS], "a long, b long, c long, d int, e int, f string, g string, h string")
    schema = RAW_SCHEMAS["ods_order"]
    wh = wj.new_warehouse(spark, "teststeps")
    nightly.land_raw(wh, {
        "ods_order": rows.toDF(*schema.names).select(*(F.col(f.name).cast(f.dataType) for f in schema)),
        "ods_user": spark.createDataFrame([(1, "u", 1, "c", "p", None, DAY)], RAW_SCHEMAS["ods_user"]),
        "ods_product": spark.createDataFrame([(5, "p", 1, None, "b", DAY)], RAW_SCHEMAS["ods_product"])})
    nightly.backfill(wh)
    return wh


def test_orders_are_numbered_and_stored_once_for_fact_and_quarantine(loaded):
    resolved = facts.resolve_orders(loaded.table("ods_order"), loaded.table("dwd_dim_user"), loaded.table("dwd_dim_product"))
    numbered = facts.number_orders(resolved)
    fact, rejected = facts.fact_rows(numbered), facts.rejected_orders(numbered)
    for rows in (fact, rejected):
        assert "ods_order" not in plan(rows) and "SortMergeJoin" not in plan(rows)
    assert sorted((r.order_sk, r.order_id) for r in fact.collect()) == [(1, 1), (2, 7)]
    assert sorted((r.order_id, r.reason) for r in rejected.collect()) == [
        (2, "bad_amount"), (3, "orphan_user"), (4, "orphan_product"), (5, "orphan_user"), (6, "bad_status")]


def test_few_reading_tasks_land_their_rows_without_a_shuffle(spark):
    days = spark.range(0, 8, 1, 2).select(F.col("id").cast("int").alias("category_id"), F.lit("c").alias("category_name"),
                                          F.lit(0).alias("parent_id"), F.lit(DAY).alias("dt"))
    wh = wj.new_warehouse(spark, "testlanding")
    nightly.land_raw(wh, {"ods_category": days})
    files = wh.table("ods_category").groupBy(F.input_file_name()).agg(F.sort_array(F.collect_list("category_id")).alias("ids"))
    assert sorted(r.ids for r in files.collect()) == [[0, 1, 2, 3], [4, 5, 6, 7]]


def test_steps_are_read_back_by_column(spark):
    step = reliable_checkpoint(spark.range(3).selectExpr("id", "id * 2 as twice", "cast(null as string) as nothing"))
    assert "ReadSchema: struct<twice:bigint>" in plan(step.select("twice"))
    assert sorted(map(tuple, step.collect())) == [(0, 0, None), (1, 2, None), (2, 4, None)]


def test_rerun_shuffles_no_orders_of_other_days(loaded, monkeypatch):
    written = {}
    monkeypatch.setattr(loaded, "replace_table", lambda df, name: written.update({name: plan(df)}))
    nightly.refresh_lifecycles(loaded, {DAY}, loaded.table("dwd_fact_order", DAY).select("order_id"))
    joins = re.findall(r"(\w+Join) .*(LeftSemi|LeftAnti)", written["dwd_order_lifecycle"])
    assert [j for j, _ in joins] == ["BroadcastHashJoin"] * 2
