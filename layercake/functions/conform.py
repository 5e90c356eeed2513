"""Conforming rows to a target schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from layercake.functions.dates import require_date


def conform(df: DataFrame, schema: T.StructType, renames: dict[str, str] | None = None) -> DataFrame:
    """Select, rename, order and cast ``df`` to ``schema``; values that do not fit become NULL.

    ``renames`` maps target names to source names. Casting never fails the job
    (``try_cast``), and no row is dropped. Missing source columns become NULL.
    """
    renames = renames or {}
    cols = []
    for f in schema.fields:
        source = renames.get(f.name, f.name)
        value = F.col(source).try_cast(f.dataType) if source in df.columns else F.lit(None).cast(f.dataType)
        cols.append(value.alias(f.name))
    return df.select(*cols)


def for_date(df: DataFrame, dt: str | None = None) -> DataFrame:
    """Rows of one load day; ``dt`` must be a real date and defaults to yesterday."""
    day = require_date(dt, default_yesterday=True)
    return df.where(F.col("dt") == F.lit(day))
