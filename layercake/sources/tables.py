"""Raw tables stored as Parquet files, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from layercake.schemas import RAW_SCHEMAS

LANDING_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("line", T.StringType(), True),
])

TABLE_SCHEMAS = {**RAW_SCHEMAS, "ods_landing": LANDING_SCHEMA}


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """``{source_dir}/{name}.parquet`` with the table's declared schema (never inferred)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
