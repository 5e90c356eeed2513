"""Past days delivered anew, and delivered files that arrive in parts. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from layercake.jobs import warehouse_jobs as wj
from layercake.operators.categories import ancestry
from layercake.plans import nightly
from layercake.schemas import RAW_SCHEMAS
from layercake.session import fallback_checkpoint_dir

DAYS = ["2025-03-01", "2025-03-02", "2025-03-03"]


def _orders(spark, day, amount):
    row = (int(day.replace("-", "")), 1, 5, amount, 2, f"{day} 10:00:00", f"{day} 10:00:00", day)
    return spark.createDataFrame([row], "a long, b long, c long, d int, e int, f string, g string, h string").toDF(
        *RAW_SCHEMAS["ods_order"].names).select(*(F.col(f.name).cast(f.dataType) for f in RAW_SCHEMAS["ods_order"]))


def test_backfill_clears_days_that_lost_all_rows_and_keeps_dimensions(spark):
    wh = wj.new_warehouse(spark, "testredelivery")
    schema = RAW_SCHEMAS
    extracts = {
        "ods_category": spark.createDataFrame([(1, "old", 0, DAYS[0]), (1, "new", 0, DAYS[2])], schema["ods_category"]),
        "ods_user": spark.createDataFrame([(1, "u", 1, "c", "p", None, DAYS[0])], schema["ods_user"]),
        "ods_product": spark.createDataFrame([(5, "p", 1, None, "b", DAYS[0])], schema["ods_product"]),
        "ods_order": _orders(spark, DAYS[0], 3).union(_orders(spark, DAYS[1], 4)).union(_orders(spark, DAYS[2], 5)),
    }
    nightly.land_raw(wh, extracts)
    nightly.backfill(wh)
    nightly.land_raw(wh, {"ods_order": _orders(spark, DAYS[1], -1)})
    kpi = {r.dt: r for r in nightly.backfill(wh, DAYS[0], DAYS[1]).collect()}
    assert (kpi[DAYS[0]].dau, kpi[DAYS[1]].dau) == (1, 0)
    assert wh.table("dwd_fact_order", DAYS[1]).count() == 0
    assert wh.table("dws_user_daily_summary", DAYS[1]).count() == 0
    assert wh.table("dwd_rejected_order", DAYS[1]).count() == 1
    assert [r.category_name for r in wh.table("dwd_dim_category").collect()] == ["new"]


def test_deep_category_chains_are_followed_to_the_root(spark):
    chain = [(i, f"c{i}", i - 1, DAYS[0]) for i in range(1, 14)]
    rows = ancestry(spark.createDataFrame(chain, RAW_SCHEMAS["ods_category"]), DAYS[0]).collect()
    assert {r.category_id: (r.status, r.depth) for r in rows} == {i: ("ok", i) for i in range(1, 14)}


def test_clusters_must_name_a_shared_checkpoint_folder():
    assert fallback_checkpoint_dir("local[4]", "/w/") == "/w/_checkpoints"
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        try:
            fallback_checkpoint_dir(master, "/w")
        except ValueError:
            continue
        raise AssertionError(master)
