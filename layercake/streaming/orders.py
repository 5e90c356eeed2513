"""Streaming order loads: raw order rows arrive as files; the warehouse keeps up.

A Structured Streaming file source feeds ``foreachBatch``. Every micro-batch

1. lands its raw rows in the stream's own raw store, in a folder named after
   the batch id (overwritten, so a replayed batch changes nothing);
2. rebuilds the fact and quarantine partitions of the load days it touched
   from every raw row landed so far for those days;
3. rebuilds the user summary and product sales partitions of those days from
   the stored fact (distinct buyers stay exact);
4. rebuilds the KPI rows from the earliest touched day onwards, judging new
   buyers on the stored summaries of earlier days.

Each step overwrites whole partitions, so after a stop the query restarts
from its checkpoint and reprocesses at most the unfinished batch, with no
lost or doubled rows. Dimensions are the stored Type 2 dimensions.

``OrdersByCreateDay`` counts orders by creation day, accepting deliveries up
to two days late and keeping later ones in a side table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layercake.functions.status import rejection_reason
from layercake.functions.times import parse_timestamp
from layercake.operators import buyers, facts
from layercake.operators import summaries as sums
from layercake.plans import nightly
from layercake.schemas import ODS_ORDER, RAW_ORDER_COLUMNS
from layercake.sources.storage import Warehouse


def order_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Raw order rows from Parquet files arriving under ``path`` (declared schema)."""
    return (spark.readStream.schema(ODS_ORDER).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def land_batch(batch: DataFrame, store: str, batch_id: int) -> None:
    """Write a micro-batch's raw rows to ``store/batch_id=N`` (replacing a replayed batch)."""
    (batch.select(*RAW_ORDER_COLUMNS).write.mode("overwrite").partitionBy("dt")
     .parquet(f"{store}/batch_id={batch_id}"))


def _landed(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(ODS_ORDER).option("basePath", store).parquet(store).select(*RAW_ORDER_COLUMNS)


def _days(df: DataFrame) -> list[str]:
    """Distinct load days of a frame: one short row per day."""
    return sorted(r.dt for r in df.select("dt").distinct().collect())


class OrderStreamLoad:
    """``foreachBatch`` handler keeping fact, summaries and KPIs of a warehouse current."""

    def __init__(self, wh: Warehouse, store: str):
        self.wh = wh
        self.store = store

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        wh = self.wh
        land_batch(batch, self.store, batch_id)  # the only read of the source's files
        days = _days(wh.spark.read.schema(ODS_ORDER).parquet(f"{self.store}/batch_id={batch_id}"))
        if not days:
            return
        raw = _landed(wh.spark, self.store).where(F.col("dt").isin(*days))
        resolved = facts.number_orders(facts.resolve_orders(raw, wh.table("dwd_dim_user"), wh.table("dwd_dim_product")))
        # one short row per touched day: which days get fact rows, which get rejected rows
        per_day = resolved.groupBy("dt").agg(
            F.count_if(F.col("reason").isNull()).alias("kept"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        ).collect()
        fact_days = {r.dt for r in per_day if r.kept}
        rejected_days = {r.dt for r in per_day if r.rejected}
        self._replace_days(facts.fact_rows(resolved), "dwd_fact_order", days, fact_days, clustered=True)
        self._replace_days(facts.rejected_orders(resolved), "dwd_rejected_order", days, rejected_days)

        fact = wh.table("dwd_fact_order").where(F.col("dt").isin(*days))
        summary, sales = sums.summaries_by_day(fact)
        self._replace_days(summary, "dws_user_daily_summary", days, fact_days, clustered=True)
        self._replace_days(sales, "dws_product_daily_sales", days, fact_days, clustered=True)

        first = days[0]
        summarised = set(wh.partitions("dws_user_daily_summary"))
        shares = nightly.stored_shares(wh, summarised | {d for d in wh.partitions("ods_order") if d < first})
        later = wh.table("dws_user_daily_summary").where(F.col("dt") >= F.lit(first))
        kpi_days = sorted(set(days) | {d for d in wh.partitions("dwd_fact_order") if d >= first})
        days_df = wh.spark.createDataFrame([(d,) for d in kpi_days], "dt string")
        wh.overwrite_partitions(sums.daily_kpi(later, days_df, buyers.new_buyers(buyers.first_orders(shares))), "ads_daily_kpi")

    def _replace_days(self, df: DataFrame, table: str, days: list[str], written: set[str],
                      clustered: bool = False) -> None:
        """Overwrite the partitions of ``days``; touched days without rows are emptied."""
        wh = self.wh
        wh.overwrite_partitions(df, table, clustered=clustered)
        stored = set(wh.partitions(table))
        for day in days:
            if day in stored and day not in written:
                wh.clear_partition(table, day)


def start_order_load(wh: Warehouse, source: str, checkpoint: str, store: str,
                     files_per_batch: int = 1) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the streaming order load until the source is drained."""
    stream = order_stream(wh.spark, source, files_per_batch)
    return (stream.writeStream.foreachBatch(OrderStreamLoad(wh, store))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


# ------------------------------------------------------------ by creation day

LATENESS_DAYS = 2


def classify_lateness(orders: DataFrame) -> DataFrame:
    """Valid rows with a parsable creation time: creation day and on-time flag.

    A row is on time when its load day is at most two days after its
    creation day.
    """
    created = parse_timestamp("create_time")
    rows = orders.where(rejection_reason().isNull()).withColumn("__ts", created).where(F.col("__ts").isNotNull())
    day = F.to_date("__ts")
    return rows.select(
        "order_id", "dt", day.alias("create_date"),
        (F.to_date("dt") <= F.date_add(day, LATENESS_DAYS)).alias("on_time"),
    )


def create_day_counts(classified: DataFrame) -> DataFrame:
    """Per creation day: on-time rows, their distinct orders, and late rows."""
    return classified.groupBy("create_date").agg(
        F.count_if(F.col("on_time")).alias("on_time_rows"),
        F.count_distinct(F.when(F.col("on_time"), F.col("order_id"))).alias("on_time_orders"),
        F.count_if(~F.col("on_time")).alias("late_rows"),
    )


class OrdersByCreateDay:
    """``foreachBatch`` handler: classified rows land per batch; touched days are recounted.

    ``counts`` holds one row per creation day, with ``final`` set once the
    lateness allowance of the day has passed (a load day more than two days
    after it has been seen); late rows are kept in ``late_rows``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.rows = f"{root}/classified"
        self.counts = f"{root}/counts"
        self.late = f"{root}/late_rows"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify_lateness(batch)
        (classified.write.mode("overwrite").partitionBy("create_date")
         .parquet(f"{self.rows}/batch_id={batch_id}"))
        (classified.where(~F.col("on_time")).select("order_id", "dt", "create_date")
         .write.mode("overwrite").parquet(f"{self.late}/batch_id={batch_id}"))
        spark = self.spark
        touched = [r.create_date for r in classified.select("create_date").distinct().collect()]
        if not touched:
            return
        all_rows = spark.read.option("basePath", self.rows).parquet(self.rows)
        horizon, earlier = all_rows.agg(
            F.max("dt"), F.max(F.when(F.col("batch_id") != batch_id, F.col("dt")))).first()
        # Days that were still open before this batch may be final after it.
        due = F.col("create_date").isin(*touched)
        if earlier:
            due = due | (F.col("create_date") >= F.date_sub(F.to_date(F.lit(earlier)), LATENESS_DAYS))
        counts = create_day_counts(all_rows.where(due)).withColumn(
            "final", F.date_add(F.col("create_date"), LATENESS_DAYS) < F.to_date(F.lit(horizon))
        )
        conf = spark.conf
        before = conf.get("spark.sql.sources.partitionOverwriteMode")
        conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            counts.withColumn("day", F.col("create_date").cast("string")).write.mode("overwrite") \
                .partitionBy("day").parquet(self.counts)
        finally:
            conf.set("spark.sql.sources.partitionOverwriteMode", before)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.counts).select(
            "create_date", "on_time_rows", "on_time_orders", "late_rows")


def start_create_day_counts(spark: SparkSession, source: str, checkpoint: str, root: str,
                            files_per_batch: int = 1) -> tuple[StreamingQuery, OrdersByCreateDay]:
    handler = OrdersByCreateDay(spark, root)
    query = (order_stream(spark, source, files_per_batch).writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return query, handler
