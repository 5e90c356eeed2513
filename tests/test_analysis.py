"""Reports over many load days return exactly the rows of their reference SQL."""

from __future__ import annotations

import pytest

from layercake.jobs import analysis_jobs as jobs
from layercake.jobs import analysis_sql as sql
from layercake.jobs import warehouse_jobs
from layercake.operators import analysis

from .support import assert_same_rows, duckdb_rows

CASES = [
    (jobs.order_lifecycle, sql.ORDER_LIFECYCLE),
    (jobs.order_funnel, sql.ORDER_FUNNEL),
    (jobs.rolling_active_buyers, sql.ROLLING_ACTIVE_BUYERS),
    (jobs.buyer_retention, sql.BUYER_RETENTION),
    (jobs.sales_cube, sql.SALES_CUBE),
    (jobs.nightly_alerts, sql.NIGHTLY_ALERTS),
    (jobs.order_backlog, sql.ORDER_BACKLOG),
    (jobs.price_change_effect, sql.PRICE_CHANGE_EFFECT),
    (jobs.customer_value_scores, sql.CUSTOMER_VALUE_SCORES),
    (warehouse_jobs.period_buyers, sql.PERIOD_BUYERS),
    (warehouse_jobs.user_first_order_state, sql.USER_FIRST_ORDER_STATE),
]


@pytest.mark.parametrize("job, reference", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_reference(spark, request, folder, job, reference):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source_dir), *duckdb_rows(source_dir, reference))


def test_merging_a_day_again_leaves_lifecycles_unchanged(spark):
    """Made-up deliveries of one order: paid, then shipped, then delivered again as paid."""
    lines = spark.sql("""
        SELECT 1L AS order_id, 5L AS user_sk, 6L AS product_sk, CAST(9.5 AS DECIMAL(10,2)) AS order_amount,
               CAST(s AS TINYINT) AS order_status, TIMESTAMP_NTZ '2025-01-01 10:00:00' AS create_time,
               CAST(NULL AS TIMESTAMP_NTZ) AS update_time, dt
        FROM VALUES (2, '2025-01-01'), (3, '2025-01-02'), (2, '2025-01-03') AS t(s, dt)""")
    once = analysis.order_lifecycle(lines)
    again = analysis.order_lifecycle(lines.where("dt = '2025-01-02'"), once)
    assert once.collect() == again.collect()
    row = once.first()
    assert (row.order_status, row.paid_dt, row.shipped_dt, row.completed_dt) == (2, "2025-01-01", "2025-01-02", None)


def test_dictionary_describes_every_column(spark, small_dir):
    """Comments come from the catalog; counts are exact and distinct values within 5%."""
    rows = warehouse_jobs.data_dictionary(spark, small_dir).collect()
    assert len({r.table_name for r in rows}) == 11 and all(r.comment for r in rows)
    orders = duckdb_rows(small_dir, "SELECT * FROM ods_order")
    for place, name in enumerate(orders[0]):
        values = [row[place] for row in orders[1]]
        row, = [r for r in rows if (r.table_name, r.column_name) == ("ods_order", name)]
        assert (row.row_cnt, row.null_cnt) == (len(values), values.count(None))
        exact = len(set(values) - {None})
        assert abs(row.distinct_estimate - exact) <= 0.05 * exact
