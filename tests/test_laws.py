"""Invariants between layers, and integrity of the built dimensions, on the given tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from layercake.jobs import quality_jobs as qj
from layercake.jobs import warehouse_jobs as wj


def test_layers_reconcile_every_day(spark, small_dir):
    rows = qj.layer_reconciliation(spark, small_dir).collect()
    assert len(rows) == 180
    for r in rows:
        assert r.raw_rows == r.fact_rows + r.rejected_rows
        assert r.fact_rows == r.user_cnt == r.product_cnt
        assert r.fact_amount == r.user_amount == r.product_amount
        if r.fact_rows:
            assert (r.kpi_cnt, r.kpi_amount) == (r.fact_rows, r.fact_amount)
        else:
            assert (r.kpi_cnt, r.kpi_amount) == (None, None)


def test_built_histories_pass_every_integrity_check(spark, odd_dir):
    got = {(r.dimension, r.check): r.violations for r in qj.scd2_integrity_check(spark, odd_dir).collect()}
    assert len(got) == 10 and set(got.values()) == {0}


def test_quality_report_lists_every_check(spark, small_dir):
    report = {r.check: r.violations for r in wj.daily_quality_report(spark, small_dir).collect()}
    assert set(report) == {
        "null_order_id", "bad_amount", "bad_status", "orphan_user", "orphan_product",
        "bad_create_time", "duplicate_order_id", "user_not_one_current", "product_not_one_current",
        "user_overlap", "product_overlap", "layer_gap"}
    assert report["layer_gap"] == 0
    assert report["user_not_one_current"] == report["product_not_one_current"] == 0
    assert all(v >= 0 for v in report.values())


def test_rejected_reasons_partition_the_raw_rows(spark, odd_dir):
    from layercake.plans.model import LayeredModel
    m = LayeredModel(spark, odd_dir)
    reasons = {r.reason for r in m.rejected.select("reason").distinct().collect()}
    assert reasons <= {"null_order_id", "bad_amount", "bad_status", "orphan_user", "orphan_product"}
    assert m.rejected.count() + m.lines.count() == m.orders.count()
    assert m.rejected.where(F.col("reason").isNull()).count() == 0
