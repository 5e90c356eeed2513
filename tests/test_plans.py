"""Plan properties: pushdown and pruning reach the scans, no Python runs per row,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from layercake.jobs import dimension_jobs as dj
from layercake.jobs import fact_jobs as fj
from layercake.jobs import quality_jobs as qj
from layercake.jobs import summary_jobs as sj
from layercake.jobs import warehouse_jobs as wj
from layercake.operators import facts
from layercake.operators import summaries as sums
from layercake.plans.model import LayeredModel


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().toString()


def test_day_filter_reaches_the_raw_scan(spark, small_dir):
    text = _plan(fj.partition_scan(spark, small_dir))
    assert "PushedFilters: [IsNotNull(dt), EqualTo(dt,2025-03-01)]" in text


def test_day_filter_prunes_stored_partitions(spark, small_dir):
    wh = wj.new_warehouse(spark, "plantest")
    wh.overwrite_partitions(LayeredModel(spark, small_dir).user_summary, "dws_user_daily_summary")
    df = wh.table("dws_user_daily_summary", "2025-03-01")
    text = _plan(df)
    assert "PartitionFilters: [isnotnull(dt" in text and "2025-03-01" in text
    assert df.inputFiles() and all("dt=2025-03-01" in f for f in df.inputFiles())


def test_projection_is_pruned_at_the_scan(spark, small_dir):
    m = LayeredModel(spark, small_dir)
    text = _plan(m.orders.groupBy("dt").count())
    assert "ReadSchema: struct<dt:string>" in text


@pytest.mark.parametrize("job", [
    sj.daily_kpi, sj.product_daily_sales, sj.category_daily_sales, sj.approx_distinct_buyers,
    qj.layer_reconciliation, qj.duplicate_order_report, dj.snapshot_change_log, fj.conform_schema,
])
def test_no_python_evaluation_in_plans(spark, small_dir, job):
    text = _plan(job(spark, small_dir))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
               "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in text


def test_results_do_not_depend_on_input_partitioning(spark, small_dir):
    m = LayeredModel(spark, small_dir)
    base = m.orders
    shuffled = base.repartition(13, F.rand(3)).sortWithinPartitions(F.rand(4))
    cols = ["order_sk", "order_id", "user_sk", "product_sk", "order_amount", "order_status",
            "create_time", "update_time", "dt"]
    a = facts.build_fact(base, m.user_dim, m.product_dim).select(*cols)
    b = facts.build_fact(shuffled, m.user_dim, m.product_dim).select(*cols)
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.collect()))
    ka = sums.product_daily_sales(facts.fact_lines(facts.resolve_orders(base, m.user_dim, m.product_dim)))
    kb = sums.product_daily_sales(facts.fact_lines(facts.resolve_orders(shuffled, m.user_dim, m.product_dim)))
    assert Counter(map(tuple, ka.collect())) == Counter(map(tuple, kb.collect()))


def test_order_lookup_splits_a_hot_user(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        hot = F.when(F.col("id") % 2 == 0, F.lit(7)).otherwise(F.col("id") % 1000)
        orders = spark.range(0, 60_000, 1, 8).select(
            F.col("id").alias("order_id"), hot.alias("user_id"), F.lit("2025-03-01").alias("dt"))
        users = spark.range(1000).select(
            F.col("id").alias("user_id"), (F.col("id") + 1).alias("user_sk"),
            F.lit("2025-01-01").alias("start_date"), F.lit("9999-12-31").alias("end_date"))
        found = facts.point_in_time_lookup(orders, users)
        rows = found.collect()
        assert len(rows) == 60_000 and all(r.user_sk == r.user_id + 1 for r in rows)
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
