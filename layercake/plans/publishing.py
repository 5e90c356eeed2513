"""Loading dates aside and showing readers only those that pass.

Readers use views of their own, in the namespace ``readers``: the fact, both summaries
and the KPI rows, each limited to the published days. These days are one small table
that is replaced in one step, so all layers of a date appear, or vanish, together, and
nothing is copied. Held dates stay in the warehouse: later dates' new buyers and alerts
count them as history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.plans import nightly
from layercake.schemas import KPI_COLUMNS
from layercake.sources.storage import Warehouse

PUBLISHED = "ads_published_day"
READABLE = ("dwd_fact_order", "dws_user_daily_summary", "dws_product_daily_sales", "ads_daily_kpi")


def readers_table(wh: Warehouse, name: str) -> DataFrame:
    """One of the ``READABLE`` tables as readers see it."""
    return wh.spark.table(f"{wh.namespace('readers')}.{name}")


def create_views(wh: Warehouse) -> None:
    wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.namespace('readers')} COMMENT 'published days only' "
                 f"LOCATION '{wh.root}/readers'")
    for name in READABLE:
        wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.namespace('readers')}.{name} AS SELECT * FROM {wh.qualified(name)} "
                     f"WHERE dt IN (SELECT dt FROM {wh.qualified(PUBLISHED)})")


def published_days(wh: Warehouse) -> set[str]:
    return {r.dt for r in wh.table(PUBLISHED).collect()}  # one short row per day


def _publish_exactly(wh: Warehouse, days: set[str]) -> None:
    if days != published_days(wh):
        wh.replace_table(wh.spark.createDataFrame([(d,) for d in sorted(days)], "dt string"), PUBLISHED)


def load_audited(wh: Warehouse, start: str | None = None, end: str | None = None) -> DataFrame:
    """Load every date of [start, end] (default: all delivered) and publish those without alerts.

    The dates are withdrawn from readers first, so nobody sees one half loaded; a run that
    stops leaves them withdrawn until it is repeated. Returns ``publication_report``.
    """
    wh.create_tables()
    create_views(wh)
    _publish_exactly(wh, {d for d in published_days(wh) if (start and d < start) or (end and d > end)})
    loaded = {r.dt for r in nightly.backfill(wh, start, end).select("dt").collect()}  # one short row per day
    held = {r.dt for r in wh.table("ads_nightly_alert").select("dt").distinct().collect()}
    _publish_exactly(wh, published_days(wh) | (loaded - held))
    wh.remove_superseded()
    return publication_report(wh)


def release(wh: Warehouse, days: list[str] | None = None) -> None:
    """Show held dates (default: all) to readers as they were loaded."""
    loaded = set(wh.partitions("ads_daily_kpi"))
    if unknown := set(days or ()) - loaded:
        raise ValueError(f"not loaded: {', '.join(sorted(unknown))}")
    _publish_exactly(wh, published_days(wh) | (loaded if days is None else set(days)))


def publication_report(wh: Warehouse) -> DataFrame:
    """Every loaded date: whether it is published, its alerts, and the KPI measures readers see (else NULL)."""
    alerts = wh.table("ads_nightly_alert").groupBy("dt").agg(F.count(F.lit(1)).alias("alerts"))
    days = wh.table("ads_daily_kpi").select("dt").join(alerts, "dt", "left")
    seen = readers_table(wh, "ads_daily_kpi").withColumn("published", F.lit(True))
    return days.join(seen, "dt", "left").select(
        "dt", F.coalesce("published", F.lit(False)).alias("published"), F.coalesce("alerts", F.lit(0)).alias("alerts"),
        *[c for c in KPI_COLUMNS if c != "dt"])
