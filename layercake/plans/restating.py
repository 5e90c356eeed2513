"""Putting stored days right after the fact, rewriting only partitions whose rows change.

``withdraw_orders`` takes a faulty order extract back. ``recover_orphans`` brings in
quarantined orders whose user or product was delivered only later. Both restate the
affected load days and compare every partition with what is stored before writing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from layercake.functions.dates import require_date
from layercake.functions.times import parse_timestamp
from layercake.operators import buyers, facts
from layercake.operators import summaries as sums
from layercake.plans import monitoring, nightly
from layercake.plans.changes import replace_changed
from layercake.session import reliable_checkpoint
from layercake.sources.storage import Warehouse

CHANGES = "table_name string, dt string, rows_before long, rows_after long"


def restate_days(wh: Warehouse, days: list[str], user_dim: DataFrame | None = None,
                 product_dim: DataFrame | None = None) -> DataFrame:
    """Bring all layers in line with the raw orders of ``days``; returns the partitions rewritten.

    Keys are looked up in the stored dimensions unless others are given. A buyer's
    first order may move to another day, so KPI rows of other days can change as well.
    Columns: ``table_name``, ``dt``, ``rows_before``, ``rows_after``.
    """
    chosen = F.col("dt").isin(*days)
    resolved = facts.number_orders(facts.resolve_orders(
        wh.table("ods_order").where(chosen), user_dim or wh.table("dwd_dim_user"), product_dim or wh.table("dwd_dim_product")))
    before = reliable_checkpoint(wh.table("dwd_fact_order").where(chosen).select("order_id", "dt"))
    changes = replace_changed(wh, facts.fact_rows(resolved), "dwd_fact_order", days)
    replace_changed(wh, facts.rejected_orders(resolved), "dwd_rejected_order", days)
    moved = {dt for _, dt, _, _ in changes}
    if moved:
        nightly.refresh_lifecycles(wh, moved, before.where(F.col("dt").isin(*moved)))
        fact = wh.table("dwd_fact_order").where(F.col("dt").isin(*moved))
        summary = sums.user_daily_summary(fact)
        nightly.count_first_orders(wh, summary, moved)
        changes += replace_changed(wh, summary, "dws_user_daily_summary", sorted(moved))
        changes += replace_changed(wh, sums.product_daily_sales(fact), "dws_product_daily_sales", sorted(moved))
        sold = buyers.product_buyers(fact, wh.table("dwd_dim_user"), wh.table("dwd_dim_product"))
        replace_changed(wh, sold, "dws_product_daily_buyer", sorted(moved))
        kpi_days = sorted({*moved, *nightly.stale_new_buyers(wh)})
        changes += replace_changed(wh, nightly.kpi_rows(wh, kpi_days), "ads_daily_kpi", kpi_days)
        monitoring.record(wh, sorted(moved))
    return wh.spark.createDataFrame(changes, CHANGES)


def withdraw_orders(wh: Warehouse, dt: str) -> DataFrame:
    """Take back the order extract of ``dt`` from every layer; returns the partitions that changed.

    Withdrawing it again changes nothing and returns no row.
    """
    dt = require_date(dt)
    wh.clear_partition("ods_order", dt)
    return restate_days(wh, [dt])


def reaching_back(dim: DataFrame, key: str) -> DataFrame:
    """A dimension whose earliest version of each key also holds for all days before; ``since`` is its true start."""
    first = F.min("start_date").over(Window.partitionBy(key))
    return dim.withColumn("since", first).withColumn(
        "start_date", F.when(F.col("start_date") == F.col("since"), "").otherwise(F.col("start_date")))


def recover_orphans(wh: Warehouse) -> DataFrame:
    """Move quarantined orders into the fact once both their user and their product are known.

    An order delivered before its user or product takes that key's earliest version. The
    summaries, first orders and KPI rows of the affected days follow. Returns the
    recovered rows with their keys and ``recovered_dt``, the day on which the later of
    the two keys arrived. A second run recovers nothing.
    """
    users = reaching_back(wh.table("dwd_dim_user"), "user_id")
    products = reaching_back(wh.table("dwd_dim_product"), "product_id")
    orphans = wh.table("dwd_rejected_order").where(F.col("reason").isin("orphan_user", "orphan_product"))
    found = facts.lookup_key(orphans, users, "user_id", "user_sk", as_of="dt")
    found = facts.lookup_key(found, products, "product_id", "product_sk", as_of="dt")
    recovered = reliable_checkpoint(
        found.join(users.select("user_sk", F.col("since").alias("user_since")), "user_sk")
        .join(products.select("product_sk", F.col("since").alias("product_since")), "product_sk")
        .select("order_id", "user_sk", "product_sk", "order_amount", "order_status",
                parse_timestamp("create_time").alias("create_time"), parse_timestamp("update_time").alias("update_time"),
                "dt", F.greatest("user_since", "product_since").alias("recovered_dt")))
    days = sorted(r.dt for r in recovered.select("dt").distinct().collect())  # one short row per day
    if days:
        restate_days(wh, days, users, products)
    return recovered
