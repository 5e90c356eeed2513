"""Streaming landing: delivered order files are parsed as they arrive in a folder.

The text source picks up each new file once (tracked in the checkpoint). Every
micro-batch numbers its lines, applies the delivered-file rules with the
declared raw schema, and writes the rows to the raw store in a folder named
after the batch id, partitioned by load day, so a replayed batch replaces its
own output and nothing is lost or doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from layercake.schemas import ODS_ORDER
from layercake.sources import landing as L


class LandingStreamParse:
    def __init__(self, store: str, table: str = "ods_order"):
        self.store, self.table = store, table

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = L.parse_delivered(L.number_lines(batch), self.table)
        rows.write.mode("overwrite").partitionBy("dt").parquet(f"{self.store}/batch_id={batch_id}")


def start_landing_parse(spark: SparkSession, folder: str, checkpoint: str, store: str,
                        files_per_batch: int = 1) -> StreamingQuery:
    stream = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", True).option("maxFilesPerTrigger", files_per_batch)
              .load(folder).select("value", "_metadata"))
    return (stream.writeStream.foreachBatch(LandingStreamParse(store))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def parsed_rows(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(ODS_ORDER).option("basePath", store).parquet(store).select(
        *[F.col(f.name) for f in ODS_ORDER.fields])
