"""Jobs that store what they compute: curated tables, partitions, exports and nightly runs.

Each job creates a fresh warehouse (its own namespaces under a new folder of
the session's shared checkpoint folder), writes there, and returns what it
reads back from storage.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.operators import buyers
from layercake.operators import categories as cats
from layercake.operators import dimensions as dims
from layercake.operators import facts
from layercake.operators import quality as q
from layercake.operators import summaries as sums
from layercake.plans import nightly, publishing, restating
from layercake.plans.model import LayeredModel
from layercake.schemas import KPI_COLUMNS
from layercake.session import scratch_path
from layercake.sources.storage import TABLES, Warehouse, export_csv
from layercake.sources.tables import read_raw_table

RAW = ("ods_category", "ods_user", "ods_product", "ods_order")


def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """An empty warehouse in a fresh folder, with namespaces of its own."""
    wh = Warehouse(spark, scratch_path(spark, label), prefix=f"{label}_{uuid.uuid4().hex[:8]}_")
    wh.create_tables()
    return wh


def landed_warehouse(spark: SparkSession, source_dir: str, label: str) -> Warehouse:
    """A fresh warehouse whose raw layer holds every extract of ``source_dir``."""
    wh = new_warehouse(spark, label)
    nightly.land_raw(wh, {name: read_raw_table(spark, source_dir, name) for name in RAW})
    return wh


def _ordered(df: DataFrame, name: str) -> DataFrame:
    cols = [f.name for f in TABLES[name].schema.fields]
    return df.select("dt", *[c for c in cols if c != "dt"]) if "dt" in cols else df.select(*cols)


# --------------------------------------------------------- stored dimensions

def dim_category(spark: SparkSession, source_dir: str, dt: str = "2025-03-01") -> DataFrame:
    """Type 1 category dimension of one snapshot, stored over the previous content."""
    wh = new_warehouse(spark, "dimcat")
    wh.replace_table(cats.dim_category(read_raw_table(spark, source_dir, "ods_category"), dt),
                     "dwd_dim_category")
    return wh.table("dwd_dim_category")


def orc_overwrite(spark: SparkSession, source_dir: str, first: str = "2025-01-01",
                  second: str = "2025-03-01") -> DataFrame:
    """Replace an unpartitioned ORC (Snappy) table holding one snapshot with another."""
    categories = read_raw_table(spark, source_dir, "ods_category")
    wh = new_warehouse(spark, "orc")
    wh.replace_table(cats.dim_category(categories, first), "dwd_dim_category")
    wh.replace_table(cats.dim_category(categories, second), "dwd_dim_category")
    return wh.table("dwd_dim_category")


def dim_user_initial(spark: SparkSession, source_dir: str, dt: str = "2025-01-01") -> DataFrame:
    """First load of the user dimension, stored as the whole dimension table."""
    wh = new_warehouse(spark, "dimuser")
    wh.replace_table(dims.dim_user_initial(read_raw_table(spark, source_dir, "ods_user"), dt),
                     "dwd_dim_user")
    return wh.table("dwd_dim_user")


def dim_product_initial(spark: SparkSession, source_dir: str, dt: str = "2025-01-01") -> DataFrame:
    """First load of the product dimension, stored as the whole dimension table."""
    m = LayeredModel(spark, source_dir)
    wh = new_warehouse(spark, "dimprod")
    wh.replace_table(dims.dim_product_initial(m.products, m.categories, dt), "dwd_dim_product")
    return wh.table("dwd_dim_product")


def scd2_merge_user(spark: SparkSession, source_dir: str, base_dt: str = "2025-01-01",
                    dt: str = "2025-01-08") -> DataFrame:
    """Merge one user extract into the stored dimension and store the result."""
    users = read_raw_table(spark, source_dir, "ods_user")
    wh = new_warehouse(spark, "mergeuser")
    base, _ = dims.scd2_history_user(users.where(F.col("dt") <= F.lit(base_dt)))
    wh.replace_table(base, "dwd_dim_user")
    merged, _ = dims.scd2_merge_user(wh.table("dwd_dim_user"), users, dt)
    wh.replace_table(merged, "dwd_dim_user")
    return wh.table("dwd_dim_user")


def scd2_merge_product(spark: SparkSession, source_dir: str, base_dt: str = "2025-01-01",
                       dt: str = "2025-01-08") -> DataFrame:
    """Merge one product extract into the stored dimension and store the result."""
    m = LayeredModel(spark, source_dir)
    wh = new_warehouse(spark, "mergeprod")
    base, _ = dims.scd2_history_product(m.products.where(F.col("dt") <= F.lit(base_dt)), m.categories)
    wh.replace_table(base, "dwd_dim_product")
    merged, _ = dims.scd2_merge_product(wh.table("dwd_dim_product"), m.products, m.categories, dt)
    wh.replace_table(merged, "dwd_dim_product")
    return wh.table("dwd_dim_product")


# ------------------------------------------------------------ stored facts

def fact_order(spark: SparkSession, source_dir: str, dt: str = "2025-03-01") -> DataFrame:
    """One day's fact, stored in its partition with the day's quarantine beside it."""
    m = LayeredModel(spark, source_dir)
    users, _ = dims.scd2_history_user(m.users.where(F.col("dt") <= F.lit(dt)))
    products, _ = dims.scd2_history_product(m.products.where(F.col("dt") <= F.lit(dt)), m.categories)
    resolved = facts.number_orders(facts.resolve_orders(m.orders.where(F.col("dt") == F.lit(dt)), users, products))
    wh = new_warehouse(spark, "fact")
    wh.overwrite_partition(facts.fact_rows(resolved), "dwd_fact_order", dt, clustered=True)
    wh.overwrite_partition(facts.rejected_orders(resolved), "dwd_rejected_order", dt)
    return _ordered(wh.table("dwd_fact_order", dt), "dwd_fact_order")


def point_in_time_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact of every load day, stored one partition per day."""
    m = LayeredModel(spark, source_dir)
    wh = new_warehouse(spark, "pitfact")
    wh.overwrite_partitions(m.fact, "dwd_fact_order", clustered=True)
    return _ordered(wh.table("dwd_fact_order"), "dwd_fact_order")


def rejected_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarantine of every load day, stored partitioned by day."""
    m = LayeredModel(spark, source_dir)
    wh = new_warehouse(spark, "rejected")
    wh.overwrite_partitions(m.rejected, "dwd_rejected_order")
    return wh.table("dwd_rejected_order")


def user_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-user daily summaries, stored one partition per day."""
    wh = new_warehouse(spark, "usersum")
    wh.overwrite_partitions(LayeredModel(spark, source_dir).user_summary, "dws_user_daily_summary")
    return _ordered(wh.table("dws_user_daily_summary"), "dws_user_daily_summary")


def product_daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product daily sales, stored one partition per day."""
    wh = new_warehouse(spark, "prodsales")
    wh.overwrite_partitions(LayeredModel(spark, source_dir).product_sales, "dws_product_daily_sales")
    return _ordered(wh.table("dws_product_daily_sales"), "dws_product_daily_sales")


def daily_kpi(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPI rows of every day of the order range, stored one partition per day."""
    wh = new_warehouse(spark, "kpi")
    wh.overwrite_partitions(LayeredModel(spark, source_dir).kpi, "ads_daily_kpi")
    return wh.table("ads_daily_kpi").select(*KPI_COLUMNS)


def csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the daily KPI table as CSV with one header line; return the lines read back."""
    wh = new_warehouse(spark, "csv")
    wh.overwrite_partitions(LayeredModel(spark, source_dir).kpi, "ads_daily_kpi")
    path = f"{wh.root}/export/ads_daily_kpi"
    export_csv(wh.table("ads_daily_kpi"), path, KPI_COLUMNS)
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def create_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare every namespace and table, land the raw extracts, and list the tables."""
    wh = landed_warehouse(spark, source_dir, "ddl")
    wh.create_tables()  # a second call creates nothing and drops nothing
    parts = [wh.table(name).agg(F.count(F.lit(1)).alias("row_cnt")).select(
        F.lit(wh.namespace(t.layer)).alias("namespace"), F.lit(name).alias("table_name"),
        F.lit(t.partitioned).alias("partitioned"), F.lit(len(t.schema.fields)).alias("column_cnt"),
        "row_cnt") for name, t in TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- nightly runs

def daily_warehouse_run(spark: SparkSession, source_dir: str, dt: str = "2025-03-01") -> DataFrame:
    """The nightly load of one date into an empty warehouse; its KPI row."""
    wh = landed_warehouse(spark, source_dir, "nightly")
    return nightly.run_day(wh, dt).select(*KPI_COLUMNS)


def history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every date of the order range loaded in one run; the KPI rows."""
    wh = landed_warehouse(spark, source_dir, "backfill")
    return nightly.backfill(wh).select(*KPI_COLUMNS)


def nightly_run_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the load of every date read, stored, skipped and warned about."""
    wh = landed_warehouse(spark, source_dir, "runlog")
    nightly.backfill(wh)
    return _ordered(wh.table("ads_run_log"), "ads_run_log")


def audited_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every date loaded aside, those without alerts published; what readers see of each."""
    return publishing.load_audited(landed_warehouse(spark, source_dir, "publish"))


def past_date_rerun(spark: SparkSession, source_dir: str, dt: str = "2025-03-01") -> DataFrame:
    """Backfill everything, then rerun a past date; its stored fact partition."""
    wh = landed_warehouse(spark, source_dir, "rerun")
    nightly.backfill(wh)
    nightly.rerun_day(wh, dt)
    return _ordered(wh.table("dwd_fact_order", dt), "dwd_fact_order")


def user_first_order_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order of every user, as stored once every load day has been run."""
    wh = landed_warehouse(spark, source_dir, "state")
    nightly.backfill(wh)
    return wh.table("dws_user_order_state")


def extract_rollback(spark: SparkSession, source_dir: str, dt: str = "2025-01-02") -> DataFrame:
    """Withdraw one faulty order extract from a loaded warehouse; the partitions that changed."""
    wh = landed_warehouse(spark, source_dir, "rollback")
    nightly.backfill(wh)
    return restating.withdraw_orders(wh, dt)


def period_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers per product and week, month and in all, from the stored daily buyers."""
    m = LayeredModel(spark, source_dir)
    wh = new_warehouse(spark, "buyers")
    wh.overwrite_partitions(buyers.product_buyers(m.lines_with_ids), "dws_product_daily_buyer", clustered=True)
    first = m.orders.agg(F.min("dt")).first()[0]
    return buyers.period_buyers(wh.table("dws_product_daily_buyer"), first)


#: Tables that make up the warehouse's published model.
MODEL_TABLES = (*RAW, "dwd_dim_category", "dwd_dim_user", "dwd_dim_product", "dwd_fact_order",
                "dws_user_daily_summary", "dws_product_daily_sales", "ads_daily_kpi")


def data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the loaded warehouse: type, comment, and how filled and varied it is."""
    wh = landed_warehouse(spark, source_dir, "dictionary")
    nightly.backfill(wh)
    return reduce(DataFrame.unionByName, [q.describe_columns(wh.table(name), name) for name in MODEL_TABLES])


def layer_counts(spark: SparkSession, source_dir: str, dt: str = "2025-03-01") -> DataFrame:
    """Row counts of four layers for one nightly run, exported as CSV with a header."""
    wh = landed_warehouse(spark, source_dir, "counts")
    nightly.run_day(wh, dt)
    counts = q.labelled_counts([
        ("ods_order", wh.table("ods_order", dt)),
        ("dwd_fact_order", wh.table("dwd_fact_order", dt)),
        ("dws_user_daily_summary", wh.table("dws_user_daily_summary", dt)),
        ("ads_daily_kpi", wh.table("ads_daily_kpi", dt)),
    ])
    export_csv(counts, f"{wh.root}/export/layer_counts_{dt}", ["layer", "row_cnt"])
    return counts


def daily_quality_report(spark: SparkSession, source_dir: str, dt: str = "2025-03-01") -> DataFrame:
    """The nightly run of one date and its stored quality report."""
    wh = landed_warehouse(spark, source_dir, "quality")
    nightly.run_day(wh, dt)
    return wh.table("ads_quality_report", dt).select("check", "violations")


def summary_totals_stored(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals over the stored user summaries of every day."""
    wh = new_warehouse(spark, "totals")
    wh.overwrite_partitions(LayeredModel(spark, source_dir).user_summary, "dws_user_daily_summary")
    return sums.summary_totals(wh.table("dws_user_daily_summary"))
