"""Extracts from the shop's relational database into dated raw partitions.

``extract_full`` imports a whole business table, read in parallel ranges of a
numeric split column; ``extract_incremental`` imports only the rows whose
update time falls in a window, with the window pushed to the database as a
``WHERE`` clause. Both stamp the load day and can land the rows as one raw
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layercake.functions.dates import require_date
from layercake.functions.times import parse_timestamp
from layercake.schemas import RAW_SCHEMAS, without_dt


def _bounds(spark: SparkSession, url: str, table: str, column: str, props: dict) -> tuple[int, int]:
    """Smallest and largest split value, computed by the database."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=props).first()
    return (row["lo"] or 0), (row["hi"] or 0)


def extract_full(spark: SparkSession, url: str, table: str, split_by: str, load_day: str,
                 num_partitions: int = 8, properties: dict | None = None,
                 raw_table: str | None = None) -> DataFrame:
    """Every row of ``table`` once, read in ``num_partitions`` ranges of ``split_by``.

    Spark's range reads leave NULL split values to the first range, so rows
    with a NULL key are included; the result does not depend on the number
    of ranges.
    """
    load_day = require_date(load_day)
    props = dict(properties or {})
    lo, hi = _bounds(spark, url, table, split_by, props)
    df = spark.read.jdbc(url, table, column=split_by, lowerBound=int(lo), upperBound=int(hi) + 1,
                         numPartitions=num_partitions, properties=props)
    if raw_table:
        schema = without_dt(RAW_SCHEMAS[raw_table])
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df.withColumn("dt", F.lit(load_day))


def extract_incremental(spark: SparkSession, url: str, table: str, column: str, since: str,
                        until: str, load_day: str, properties: dict | None = None,
                        predicates: list[str] | None = None) -> DataFrame:
    """Rows whose time text in ``column`` parses to ``since <= t < until``.

    The database filters on the trimmed text first (valid times sort as text
    in time order, so this keeps every qualifying row); the exact test on the
    parsed time then drops unparsable or NULL times. ``predicates`` may split
    the read into parallel slices (one query each).
    """
    load_day = require_date(load_day)
    window = (f"(SELECT * FROM {table} WHERE TRIM({column}) >= '{since}' "
              f"AND TRIM({column}) < '{until}') w")
    props = dict(properties or {})
    if predicates:
        df = spark.read.jdbc(url, window, predicates=predicates, properties=props)
    else:
        df = spark.read.jdbc(url, window, properties=props)
    t = parse_timestamp(F.col(column))
    exact = (t >= F.lit(since).cast("timestamp_ntz")) & (t < F.lit(until).cast("timestamp_ntz"))
    return df.where(exact).withColumn("dt", F.lit(load_day))
