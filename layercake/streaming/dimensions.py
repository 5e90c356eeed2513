"""Streaming Type 2 merge: dimension extracts arrive as files, one extract per load day.

Each micro-batch holds one or more complete extracts; they are merged into the
stored dimension in date order, exactly as the nightly merge does, and the
stored dimension is replaced after each. A replayed extract changes nothing,
so a restart from the checkpoint neither loses nor doubles a version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layercake.operators import dimensions as dims
from layercake.schemas import ODS_USER
from layercake.sources.privacy import without_erased
from layercake.sources.storage import Warehouse


class DimensionStreamMerge:
    """``foreachBatch`` handler merging each arriving extract into a stored dimension."""

    def __init__(self, wh: Warehouse, table: str, spec: dims.DimensionSpec, enrich=None):
        self.wh, self.table, self.spec, self.enrich = wh, table, spec, enrich

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table == "dwd_dim_user":
            batch = without_erased(self.wh, batch)
        days = sorted(r.dt for r in batch.select("dt").distinct().collect())  # extracts in the batch
        for day in days:
            stored = self.wh.table(self.table)
            if stored.isEmpty():
                built, _ = dims.scd2_history(batch.where(batch.dt == day), self.spec, enrich=self.enrich)
                self.wh.replace_table(built, self.table)
                continue
            if day < stored.agg(F.max("start_date")).first()[0]:
                continue  # merged before the stream stopped
            merged, _ = dims.scd2_merge(stored, batch, day, self.spec, enrich=self.enrich)
            self.wh.replace_table(merged, self.table)


def start_user_merge(wh: Warehouse, source: str, checkpoint: str) -> StreamingQuery:
    """Merge user extracts arriving under ``source`` into ``dwd_dim_user``, one file per batch."""
    spark: SparkSession = wh.spark
    stream = spark.readStream.schema(ODS_USER).option("maxFilesPerTrigger", 1).parquet(source)
    handler = DimensionStreamMerge(wh, "dwd_dim_user", dims.USER_DIMENSION)
    return (stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
