"""The nightly load, backfill and rerun agree with the in-memory layers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from layercake.jobs import warehouse_jobs as wj
from layercake.plans import nightly
from layercake.plans.model import LayeredModel
from layercake.schemas import KPI_COLUMNS

from .support import spark_rows

DAY = "2025-03-01"


def _rows(df, cols=None):
    cols = cols or sorted(df.columns)
    return sorted(spark_rows(df, cols), key=repr)


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return LayeredModel(spark, small_dir)


@pytest.fixture(scope="module")
def backfilled(spark, small_dir):
    wh = wj.landed_warehouse(spark, small_dir, "testbackfill")
    kpi = nightly.backfill(wh)
    return wh, kpi


def test_run_day_rejects_bad_dates(spark, small_dir):
    wh = wj.new_warehouse(spark, "testbad")
    for bad in ["2025-02-30", "20250301", "all", "2025-3-1"]:
        with pytest.raises(ValueError):
            nightly.run_day(wh, bad)


def test_run_day_kpi_and_rerun_is_stable(spark, small_dir, model):
    wh = wj.landed_warehouse(spark, small_dir, "testday")
    first = _rows(nightly.run_day(wh, DAY), KPI_COLUMNS)
    expected = _rows(model.kpi.where(F.col("dt") == DAY), KPI_COLUMNS)
    assert first == expected
    tables = ["dwd_dim_user", "dwd_dim_product", "dwd_dim_category", "dwd_fact_order",
              "dws_user_daily_summary", "dws_product_daily_sales", "ads_daily_kpi", "ads_quality_report"]
    before = {t: _rows(wh.table(t)) for t in tables}
    again = _rows(nightly.run_day(wh, DAY), KPI_COLUMNS)
    assert again == first
    assert {t: _rows(wh.table(t)) for t in tables} == before
    # the stored dimensions are the history of the extracts up to the day
    users = LayeredModel(spark, small_dir).users.where(F.col("dt") <= DAY)
    from layercake.operators.dimensions import scd2_history_user
    assert _rows(wh.table("dwd_dim_user")) == _rows(scd2_history_user(users)[0])


def test_backfill_equals_in_memory_layers(backfilled, model):
    wh, kpi = backfilled
    assert _rows(kpi, KPI_COLUMNS) == _rows(model.kpi, KPI_COLUMNS)
    assert _rows(wh.table("dwd_dim_user")) == _rows(model.user_dim)
    assert _rows(wh.table("dwd_dim_product")) == _rows(model.product_dim)
    fact_cols = ["order_sk", "order_id", "user_sk", "product_sk", "order_amount", "order_status",
                 "create_time", "update_time", "dt"]
    assert _rows(wh.table("dwd_fact_order"), fact_cols) == _rows(model.fact, fact_cols)
    assert _rows(wh.table("dws_product_daily_sales")) == _rows(model.product_sales)


def test_backfill_rerun_changes_nothing(backfilled):
    wh, kpi = backfilled
    before = _rows(wh.table("ads_daily_kpi"))
    nightly.backfill(wh)
    assert _rows(wh.table("ads_daily_kpi")) == before


def test_past_date_rerun_keeps_other_partitions(spark, small_dir, backfilled, model):
    wh, _ = backfilled
    dims_before = {t: _rows(wh.table(t)) for t in ["dwd_dim_user", "dwd_dim_product"]}
    other = _rows(wh.table("dwd_fact_order").where(F.col("dt") != DAY))
    kpi_before = _rows(wh.table("ads_daily_kpi", DAY))
    nightly.rerun_day(wh, DAY)
    assert {t: _rows(wh.table(t)) for t in dims_before} == dims_before
    assert _rows(wh.table("dwd_fact_order").where(F.col("dt") != DAY)) == other
    assert _rows(wh.table("ads_daily_kpi", DAY)) == kpi_before
    fact_cols = ["order_sk", "order_id", "user_sk", "product_sk", "order_amount", "order_status",
                 "create_time", "update_time", "dt"]
    assert _rows(wh.table("dwd_fact_order", DAY), fact_cols) == _rows(
        model.fact.where(F.col("dt") == DAY), fact_cols)


def test_consecutive_nights_merge_extracts_like_the_history(spark, small_dir, model):
    """Nights after the first merge the new weekly extracts into the stored dimensions."""
    wh = wj.landed_warehouse(spark, small_dir, "testnights")
    nights = ["2025-01-01", "2025-01-10", "2025-01-16"]
    for night in nights:
        row = _rows(nightly.run_day(wh, night), KPI_COLUMNS)
        assert row == _rows(model.kpi.where(F.col("dt") == night), KPI_COLUMNS)
    from layercake.operators.dimensions import scd2_history_product, scd2_history_user
    users = model.users.where(F.col("dt") <= nights[-1])
    products = model.products.where(F.col("dt") <= nights[-1])
    assert _rows(wh.table("dwd_dim_user")) == _rows(scd2_history_user(users)[0])
    assert _rows(wh.table("dwd_dim_product")) == _rows(scd2_history_product(products, model.categories)[0])


def test_backfill_resumes_after_a_stop(spark, small_dir, model, monkeypatch):
    """A backfill stopped part-way is completed by running it again: nothing lost or doubled."""
    from layercake.sources.storage import Warehouse

    wh = wj.landed_warehouse(spark, small_dir, "testresume")
    original = Warehouse.overwrite_partitions

    def failing(self, df, name, clustered=False):
        if name == "dws_product_daily_sales":
            raise RuntimeError("stopped for the test")
        return original(self, df, name, clustered=clustered)

    monkeypatch.setattr(Warehouse, "overwrite_partitions", failing)
    with pytest.raises(RuntimeError):
        nightly.backfill(wh)
    monkeypatch.setattr(Warehouse, "overwrite_partitions", original)
    kpi = nightly.backfill(wh)
    assert _rows(kpi, KPI_COLUMNS) == _rows(model.kpi, KPI_COLUMNS)
    assert _rows(wh.table("dws_product_daily_sales")) == _rows(model.product_sales)
    assert _rows(wh.table("dws_user_daily_summary")) == _rows(model.user_summary)
    assert wh.table("dwd_fact_order").count() == model.fact.count()
