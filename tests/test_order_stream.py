"""A micro-batch of orders in every layer."""

from __future__ import annotations

from decimal import Decimal

from layercake.jobs.warehouse_jobs import new_warehouse
from layercake.schemas import ODS_ORDER
from layercake.session import scratch_path
from layercake.streaming.orders import OrderStreamLoad


def test_a_batch_is_read_from_its_source_once(spark):
    wh = new_warehouse(spark, "batchread")
    for name, key in (("dwd_dim_user", "user"), ("dwd_dim_product", "product")):
        version = spark.createDataFrame([(1, 7, "2025-01-01", "9999-12-31")], f"{key}_sk long, {key}_id long, start_date string, end_date string")
        others = [c for c in wh.table(name).columns if c not in version.columns]
        wh.replace_table(version.selectExpr("*", *[f"null as {c}" for c in others]), name)
    names, reads = ODS_ORDER.fieldNames(), spark.sparkContext.accumulator(0)

    def row(number: int) -> tuple:
        reads.add(1)
        time = f"2025-01-0{number} 10:00:00"
        values = {"order_id": number, "user_id": 7, "product_id": 7 if number < 3 else 8, "order_amount": Decimal("5.00"), "order_status": 2,
                "create_time": time, "update_time": time, "dt": time[:10]}
        return tuple(values[c] for c in names)
    rows = spark.sparkContext.parallelize([1, 2, 3], 1).map(row)
    load, batch = OrderStreamLoad(wh, scratch_path(spark, "batchread")), spark.createDataFrame(rows, ODS_ORDER)
    load(batch, 0)
    assert reads.value == 3
    load(batch.where("false"), 1)
    assert sorted((r.dt, r.dau, r.new_user_cnt, r.order_cnt) for r in wh.table("ads_daily_kpi").collect()) == [
        ("2025-01-01", 1, 1, 1), ("2025-01-02", 1, 0, 1), ("2025-01-03", 0, 0, None)]
    assert [r.order_id for r in wh.table("dwd_rejected_order").collect()] == [3]
