"""Every job with a reference SQL statement returns exactly its rows (as a multiset)."""

from __future__ import annotations

import pytest

from layercake.jobs import dimension_jobs as dj
from layercake.jobs import fact_jobs as fj
from layercake.jobs import quality_jobs as qj
from layercake.jobs import summary_jobs as sj
from layercake.jobs import warehouse_jobs as wj
from layercake.jobs.reference_sql import REFERENCE_SQL

from .support import assert_same_rows, duckdb_rows

JOBS = {
    "valid_orders": fj.valid_orders,
    "partition_scan": fj.partition_scan,
    "parse_order_times": fj.parse_order_times,
    "conform_schema": fj.conform_schema,
    "surrogate_key": fj.surrogate_key,
    "duplicate_order_report": qj.duplicate_order_report,
    "dim_category": dj.dim_category,
    "category_parent_join": dj.category_parent_join,
    "product_category_join": dj.product_category_join,
    "category_ancestry": dj.category_ancestry,
    "dim_user_initial": dj.dim_user_initial,
    "dim_product_initial": dj.dim_product_initial,
    "scd2_history_user": dj.scd2_history_user,
    "scd2_history_product": dj.scd2_history_product,
    "scd2_merge_user": dj.scd2_merge_user,
    "scd2_merge_product": dj.scd2_merge_product,
    "current_versions": dj.current_versions,
    "dimension_as_of": dj.dimension_as_of,
    "snapshot_change_log": dj.snapshot_change_log,
    "user_key_lookup": fj.user_key_lookup,
    "product_key_lookup": fj.product_key_lookup,
    "point_in_time_lookup": fj.point_in_time_lookup,
    "point_in_time_fact": fj.point_in_time_fact,
    "fact_order": fj.fact_order,
    "rejected_orders": fj.rejected_orders,
    "orphan_order_report": qj.orphan_order_report,
    "order_totals": sj.order_totals,
    "status_totals": sj.status_totals,
    "distinct_buyers": sj.distinct_buyers,
    "order_time_span": sj.order_time_span,
    "user_daily_summary": sj.user_daily_summary,
    "product_daily_sales": sj.product_daily_sales,
    "user_order_history": sj.user_order_history,
    "summary_totals": sj.summary_totals,
    "active_and_new_users": sj.active_and_new_users,
    "kpi_ratios": sj.kpi_ratios,
    "daily_kpi": sj.daily_kpi,
    "daily_kpi_as_written": sj.daily_kpi_as_written,
    "category_daily_sales": sj.category_daily_sales,
    "layer_reconciliation": qj.layer_reconciliation,
    "scd2_integrity_check": qj.scd2_integrity_check,
    "quarantine_summary": qj.quarantine_summary,
}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference(spark, small_dir, name):
    cols, rows = duckdb_rows(small_dir, REFERENCE_SQL[name])
    assert_same_rows(JOBS[name](spark, small_dir), cols, rows)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_on_odd_rows(spark, odd_dir, name):
    """The same over tables seeded with NULLs, repeated rows and repeated keys."""
    cols, rows = duckdb_rows(odd_dir, REFERENCE_SQL[name])
    assert_same_rows(JOBS[name](spark, odd_dir), cols, rows)


STORED = {
    "dim_category": wj.dim_category,
    "dim_user_initial": wj.dim_user_initial,
    "dim_product_initial": wj.dim_product_initial,
    "scd2_merge_user": wj.scd2_merge_user,
    "scd2_merge_product": wj.scd2_merge_product,
    "fact_order": wj.fact_order,
    "point_in_time_fact": wj.point_in_time_fact,
    "rejected_orders": wj.rejected_orders,
    "user_daily_summary": wj.user_daily_summary,
    "product_daily_sales": wj.product_daily_sales,
    "daily_kpi": wj.daily_kpi,
}


@pytest.mark.parametrize("name", sorted(STORED))
def test_stored_job_reads_back_the_reference_rows(spark, small_dir, name):
    """Jobs that store their result read back exactly the reference rows."""
    cols, rows = duckdb_rows(small_dir, REFERENCE_SQL[name])
    assert_same_rows(STORED[name](spark, small_dir), cols, rows)
