"""Keeping erased users' personal data out of the warehouse.

Requests for erasure are stored as user numbers. Every way into the raw user extracts
and the user dimension passes through ``without_erased``, so that later deliveries of
such a user arrive without personal data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.schemas import USER_TRACKED

ERASED = "dwd_erased_user"


def blank_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """``rows`` with NULL in every personal column of the users listed in ``users``; no row is lost."""
    listed = users.select(F.col("user_id").alias("__erased")).where(F.col("__erased").isNotNull()).distinct()
    keep = F.col("__erased").isNull()
    return rows.join(listed, F.col("user_id") == F.col("__erased"), "left").withColumns(
        {c: F.when(keep, F.col(c)) for c in USER_TRACKED}).select(*rows.columns)


def without_erased(wh, rows: DataFrame) -> DataFrame:
    """User rows as they may be stored: those of erased users without personal data."""
    erased = wh.table(ERASED)
    return rows if erased.isEmpty() else blank_users(rows, erased)
