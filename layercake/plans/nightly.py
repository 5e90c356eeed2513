"""The nightly warehouse load, backfills and reruns of past dates.

``run_day`` loads one date from the raw layer into every curated layer:

1. dimensions: an empty dimension gets its whole history from the extracts up
   to the date; otherwise the extracts since the latest version are merged in
   date order (a replayed extract changes nothing). A rerun of a date before
   the latest loaded day leaves every dimension alone;
2. the order fact and the quarantine of the date, keys resolved to the
   versions valid on the date, and the lifecycle of every order delivered;
3. both daily summaries, and every user's first and last order in the stored
   state, which tells the new buyers of the KPI row without reading earlier days;
4. the quality report of the date, the row counts of its layers, skipped
   dimension keys, alerts, and its line in the run log.

Only the date's partitions are overwritten, so a rerun gives identical
tables. ``backfill`` loads a whole range in one plan per layer (not a loop of
daily runs) and gives the same tables as running the days in order. Every
step overwrites whole partitions, so a stopped run is resumed by running it
again: nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.functions.dates import require_date
from layercake.operators import analysis, buyers
from layercake.operators import categories as cats
from layercake.operators import dimensions as dims
from layercake.operators import facts
from layercake.operators import summaries as sums
from layercake.plans import monitoring
from layercake.schemas import KPI_COLUMNS
from layercake.session import reliable_checkpoint
from layercake.sources.landing import load_delivered
from layercake.sources.privacy import without_erased
from layercake.sources.storage import Warehouse


#: Most files that landing leaves in one raw partition without gathering each day's rows first.
FILES_PER_DAY = 100


def land_raw(wh: Warehouse, extracts: dict[str, DataFrame]) -> None:
    """Put raw extracts into the raw layer, replacing the days they carry.

    Each reading task writes a file for every day it meets. Only where these would be too
    many files per day are the rows shuffled by day before they are written.
    """
    for name, df in extracts.items():
        rows = without_erased(wh, df) if name == "ods_user" else df
        wh.overwrite_partitions(rows, name, clustered=df.rdd.getNumPartitions() <= FILES_PER_DAY)


def latest_loaded_day(wh: Warehouse) -> str | None:
    days = wh.partitions("ads_daily_kpi")
    return days[-1] if days else None


def _extract_days(wh: Warehouse, name: str, lo: str | None, hi: str) -> list[str]:
    """Days of the raw extracts of ``name`` within [lo, hi] (a short list of partition names)."""
    return [d for d in wh.partitions(name) if (lo is None or d >= lo) and d <= hi]


def refresh_dimension(wh: Warehouse, table: str, raw: str, spec: dims.DimensionSpec, dt: str,
                      enrich=None) -> None:
    """Bring a stored Type 2 dimension up to ``dt`` (first load, or merges in date order)."""
    stored = wh.table(table)
    latest = stored.agg(F.max("start_date")).first()[0]
    extracts = without_erased(wh, wh.table(raw)) if raw == "ods_user" else wh.table(raw)
    if latest is None:
        built, _ = dims.scd2_history(extracts.where(F.col("dt") <= F.lit(dt)), spec, enrich=enrich)
        wh.replace_table(built, table)
        return
    for day in _extract_days(wh, raw, latest, dt):
        merged, _ = dims.scd2_merge(wh.table(table), extracts, day, spec, enrich=enrich)
        wh.replace_table(merged, table)


def refresh_category(wh: Warehouse, dt: str) -> None:
    days = _extract_days(wh, "ods_category", None, dt)
    if days:
        wh.replace_table(cats.dim_category(wh.table("ods_category"), days[-1]), "dwd_dim_category")


def refresh_dimensions(wh: Warehouse, dt: str) -> None:
    categories = wh.table("ods_category")
    refresh_category(wh, dt)
    refresh_dimension(wh, "dwd_dim_user", "ods_user", dims.USER_DIMENSION, dt)
    refresh_dimension(wh, "dwd_dim_product", "ods_product", dims.PRODUCT_DIMENSION, dt,
                      enrich=dims.product_category_enricher(categories))


def stored_shares(wh: Warehouse, days: set[str]) -> DataFrame:
    """Every user's share of the given load days, from summaries where a day has one, else from raw orders."""
    users = wh.table("dwd_dim_user")
    summarised = days & set(wh.partitions("dws_user_daily_summary"))
    shares = buyers.day_shares(wh.table("dws_user_daily_summary").where(F.col("dt").isin(*summarised)), users)
    unread = days - summarised
    if unread:
        orders = wh.table("ods_order").where(F.col("dt").isin(*unread))
        lines = facts.fact_lines(facts.resolve_orders(orders, users, wh.table("dwd_dim_product")))
        shares = shares.unionByName(buyers.day_shares(sums.user_daily_summary(lines), users))
    return shares


def _loaded_days(wh: Warehouse) -> set[str]:
    return {*wh.partitions("ods_order"), *wh.partitions("dws_user_daily_summary")}


def _count_days(wh: Warehouse, days: set[str]) -> None:
    wh.replace_table(wh.spark.createDataFrame([(d,) for d in sorted(days)], "dt string"), "dws_user_state_day")


def count_first_orders(wh: Warehouse, summary: DataFrame, days: set[str]) -> None:
    """Bring the first-order state up to date with the new ``summary`` of ``days``, before it is stored.

    New days are folded in, along with earlier raw days not counted yet. When days are
    run again, their old shares are taken out and the new ones put in: users whose
    share changed are counted afresh from their own days, and all others stay. Days are
    marked first, so a run stopped in between is put right by the next.
    """
    counted = {r.dt for r in wh.table("dws_user_state_day").collect()}  # one short row per day
    state, users = wh.table("dws_user_order_state"), wh.table("dwd_dim_user")
    shares = buyers.day_shares(summary, users)
    uncounted = {d for d in _loaded_days(wh) - counted - days if d < max(days)}
    if not days <= counted:
        _count_days(wh, counted | days)
    if min(days) > max(counted, default=""):
        new = shares.unionByName(stored_shares(wh, uncounted)) if uncounted else shares
        wh.replace_table(buyers.first_orders(new, state if counted else None), "dws_user_order_state")
    elif uncounted:
        everything = shares.unionByName(stored_shares(wh, (counted | uncounted) - days))
        wh.replace_table(buyers.first_orders(everything), "dws_user_order_state")
    else:
        stored = buyers.day_shares(wh.table("dws_user_daily_summary").where(F.col("dt").isin(*days)), users)
        touched = reliable_checkpoint(buyers.changed_users(stored, shares))
        if touched.isEmpty():
            return
        theirs = shares.unionByName(stored_shares(wh, counted - days)).join(touched, "user_id", "left_semi")
        wh.replace_table(buyers.first_orders(theirs).unionByName(state.join(touched, "user_id", "left_anti")),
                         "dws_user_order_state")
    if uncounted:
        _count_days(wh, counted | uncounted | days)


#: Orders of days run again that are sent to every task, at most 16 bytes each; more are joined by a shuffle.
BROADCAST_ORDERS = 2_000_000


def refresh_lifecycles(wh: Warehouse, days: set[str], before: DataFrame | None = None) -> None:
    """Bring the order lifecycles up to date with the stored facts of ``days``.

    New days are merged into what is stored. For days that held other rows before,
    ``before`` has the ``order_id`` of these; they and the days' present orders are
    followed anew through all their deliveries. Unless they are very many, no other
    order is shuffled.
    """
    fact, stored = wh.table("dwd_fact_order"), wh.table("dwd_order_lifecycle")
    lines = fact.where(F.col("dt").isin(*days))
    if before is None:
        wh.replace_table(analysis.order_lifecycle(lines, stored), "dwd_order_lifecycle")
        return
    touched = reliable_checkpoint(before.select("order_id").unionByName(lines.select("order_id")).distinct())
    if touched.count() <= BROADCAST_ORDERS:
        touched = F.broadcast(touched)
    wh.replace_table(analysis.order_lifecycle(fact.join(touched, "order_id", "left_semi")).unionByName(
        stored.join(touched, "order_id", "left_anti")), "dwd_order_lifecycle")


def stale_new_buyers(wh: Warehouse) -> list[str]:
    """Days whose stored KPI row no longer agrees with the first-order state (one short row per day)."""
    counts = buyers.new_buyers(wh.table("dws_user_order_state")).withColumnRenamed("new_user_cnt", "counted")
    stale = wh.table("ads_daily_kpi").join(counts, "dt", "left").where(
        F.col("new_user_cnt") != F.coalesce("counted", F.lit(0)))
    return [r.dt for r in stale.select("dt").collect()]


def kpi_rows(wh: Warehouse, days: list[str]) -> DataFrame:
    """The KPI rows of ``days``, from the stored summaries and the first-order state."""
    new = buyers.new_buyers(wh.table("dws_user_order_state").where(F.col("new_buyer_dt").isin(*days)))
    return sums.daily_kpi(wh.table("dws_user_daily_summary").where(F.col("dt").isin(*days)),
                          wh.spark.createDataFrame([(d,) for d in days], "dt string"), new)


def run_day(wh: Warehouse, dt: str | None = None) -> DataFrame:
    """Load one date into every layer and return its stored KPI row.

    ``dt`` must be a real ``yyyy-MM-dd`` date; it defaults to yesterday.
    """
    dt = require_date(dt, default_yesterday=True)
    wh.create_tables()
    latest = latest_loaded_day(wh)
    if latest is None or dt >= latest:
        refresh_dimensions(wh, dt)

    user_dim, product_dim = wh.table("dwd_dim_user"), wh.table("dwd_dim_product")
    resolved = facts.number_orders(facts.resolve_orders(wh.table("ods_order", dt), user_dim, product_dim))
    again = dt in wh.partitions("dwd_fact_order")
    before = reliable_checkpoint(wh.table("dwd_fact_order", dt).select("order_id")) if again else None
    wh.overwrite_partition(facts.fact_rows(resolved), "dwd_fact_order", dt, clustered=True)
    wh.overwrite_partition(facts.rejected_orders(resolved), "dwd_rejected_order", dt)
    refresh_lifecycles(wh, {dt}, before)

    fact = wh.table("dwd_fact_order", dt)
    summary = sums.user_daily_summary(fact)
    sales = sums.product_daily_sales(fact)
    count_first_orders(wh, summary, {dt})
    wh.overwrite_partition(summary, "dws_user_daily_summary", dt)
    wh.overwrite_partition(sales, "dws_product_daily_sales", dt)

    wh.overwrite_partition(buyers.product_buyers(fact, user_dim, product_dim), "dws_product_daily_buyer", dt)
    wh.overwrite_partition(kpi_rows(wh, [dt]), "ads_daily_kpi", dt)
    if latest is not None and dt < latest and (stale := stale_new_buyers(wh)):
        wh.overwrite_partitions(kpi_rows(wh, stale), "ads_daily_kpi")

    monitoring.record(wh, [dt])
    return wh.table("ads_daily_kpi", dt)


def _clear_missing(wh: Warehouse, table: str, days: list[str], present: set[str]) -> None:
    """Empty the partitions of ``days`` that the new data does not cover."""
    stored = set(wh.partitions(table))
    for day in days:
        if day not in present and day in stored:
            wh.clear_partition(table, day)


def backfill(wh: Warehouse, start: str | None = None, end: str | None = None) -> DataFrame:
    """Load every date of [start, end] (default: the raw order range) in one run.

    The result equals ``run_day`` applied to each date in order, starting
    from the stored state: dimensions are brought up to ``end`` unless later days
    are loaded already, every fact,
    summary and KPI partition of the range is rewritten (stale ones cleared),
    and the first-order state is built from the summaries of all days.
    """
    wh.create_tables()
    orders = wh.table("ods_order")
    if start is None or end is None:
        lo, hi = orders.agg(F.min("dt"), F.max("dt")).first()
        start, end = start or lo, end or hi
    start, end = require_date(start), require_date(end)
    latest = latest_loaded_day(wh)
    if latest is None or end >= latest:
        refresh_dimensions(wh, end)

    user_dim, product_dim = wh.table("dwd_dim_user"), wh.table("dwd_dim_product")
    in_range = (F.col("dt") >= F.lit(start)) & (F.col("dt") <= F.lit(end))
    resolved = facts.number_orders(facts.resolve_orders(orders.where(in_range), user_dim, product_dim))
    days_df = sums.day_spine(F.lit(start), F.lit(end), wh.spark.range(1))
    days = [r.dt for r in days_df.collect()]  # one short row per day of the range

    wh.overwrite_partitions(facts.fact_rows(resolved), "dwd_fact_order", clustered=True)
    wh.overwrite_partitions(facts.rejected_orders(resolved), "dwd_rejected_order")
    # One short row per day of the range. Only the new rows tell which days have any.
    found = resolved.groupBy("dt").agg(F.count_if(F.col("reason").isNull()).alias("facts"),
                                       F.count_if(F.col("reason").isNotNull()).alias("rejected")).collect()
    present = {r.dt for r in found if r.facts}
    rejected_days = {r.dt for r in found if r.rejected}
    _clear_missing(wh, "dwd_fact_order", days, present)
    _clear_missing(wh, "dwd_rejected_order", days, rejected_days)
    fact = wh.table("dwd_fact_order").where(in_range)

    summary, sales = sums.summaries_by_day(fact)
    wh.overwrite_partitions(summary, "dws_user_daily_summary", clustered=True)
    wh.overwrite_partitions(sales, "dws_product_daily_sales", clustered=True)
    _clear_missing(wh, "dws_user_daily_summary", days, present)
    _clear_missing(wh, "dws_product_daily_sales", days, present)
    sold = buyers.product_buyers(resolved.where(F.col("reason").isNull()))
    wh.overwrite_partitions(sold, "dws_product_daily_buyer", clustered=True)
    _clear_missing(wh, "dws_product_daily_buyer", days, present)

    counted = _loaded_days(wh) | set(days)
    wh.replace_table(buyers.first_orders(stored_shares(wh, counted)), "dws_user_order_state")
    _count_days(wh, counted)
    wh.overwrite_partitions(kpi_rows(wh, sorted({*days, *stale_new_buyers(wh)})), "ads_daily_kpi")
    wh.replace_table(analysis.order_lifecycle(wh.table("dwd_fact_order")), "dwd_order_lifecycle")
    monitoring.record(wh, days)
    return wh.table("ads_daily_kpi").where(in_range)


def rerun_day(wh: Warehouse, dt: str) -> DataFrame:
    """Rerun a past date: dimensions stay, keys resolve as of the date, only its partitions change."""
    return run_day(wh, dt)


def run_delivered(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Land delivered files and load every date of their orders into all layers; the KPI rows.

    ``lines`` are the numbered lines of the files. All files of a table and day form
    one extract. Running the same files again changes nothing.
    """
    wh.create_tables()
    load_delivered(wh, lines)
    bounds = wh.table("ods_order").agg(F.min("dt").alias("lo"), F.max("dt").alias("hi")).first()
    if bounds.lo is None:
        return wh.table("ads_daily_kpi")
    return backfill(wh, bounds.lo, bounds.hi)


def restate(wh: Warehouse) -> DataFrame:
    """Bring every layer in line with raw days that were delivered anew.

    Dimension versions are built afresh, as an earlier extract may have changed, and
    then all days are loaded again. Returns the KPI row of every day, and ``restated``:
    whether it differs from the row before.
    """
    measures = [c for c in KPI_COLUMNS if c != "dt"]
    before = reliable_checkpoint(wh.table("ads_daily_kpi").select("dt", F.struct(*measures).alias("before")))
    days = sorted({*wh.partitions("ads_daily_kpi"), *wh.partitions("ods_order")})
    for name in ("dwd_dim_user", "dwd_dim_product"):
        wh.replace_table(wh.table(name).limit(0), name)
    kpi = backfill(wh, days[0], days[-1])
    return kpi.join(before, "dt", "left").select(
        *KPI_COLUMNS, (~F.struct(*measures).eqNullSafe(F.col("before"))).alias("restated"))
