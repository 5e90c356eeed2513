"""Erasing the personal data of users who ask for it.

Names, genders, addresses and sign-up times live in the raw user extracts and in the
user dimension only. Both keep all their rows and keys, so facts, summaries and KPIs
stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.plans.changes import replace_changed
from layercake.schemas import USER_TRACKED
from layercake.sources.privacy import ERASED, blank_users
from layercake.sources.storage import Warehouse


def _personal(rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows of ``users`` that still hold personal data."""
    return rows.join(users, "user_id", "left_semi").where(F.coalesce(*[F.col(c).cast("string") for c in USER_TRACKED]).isNotNull())


def erase_users(wh: Warehouse, requests: DataFrame) -> DataFrame:
    """Blank the personal data of the users in ``requests`` (``user_id``); returns the stored user dimension.

    The requests are stored first: later deliveries are blanked on arrival, and an
    erasure that was stopped is completed by the next. Raw extracts are rewritten only
    where they hold such data. Versions that come to look alike stay separate, because
    facts refer to them. Unknown, repeated and NULL ids do no harm, and erasing again
    changes nothing.

    Replaced files of this run are removed. Two places are left to the operator: folders
    named by ``Warehouse.superseded``, which earlier runs wrote, and delivered files
    outside the warehouse.
    """
    asked = requests.select(F.col("user_id").cast("bigint").alias("user_id")).where(F.col("user_id").isNotNull())
    wh.replace_table(wh.table(ERASED).unionByName(asked).distinct(), ERASED)
    erased, raw = wh.table(ERASED), wh.table("ods_user")
    days = [r.dt for r in _personal(raw, erased).select("dt").distinct().collect()]  # one short row per extract
    if days:
        replace_changed(wh, blank_users(raw.where(F.col("dt").isin(*days)), erased), "ods_user", days)
    if not _personal(wh.table("dwd_dim_user"), erased).isEmpty():
        wh.replace_table(blank_users(wh.table("dwd_dim_user"), erased), "dwd_dim_user")
    wh.remove_superseded("dwd_dim_user")
    return wh.table("dwd_dim_user")
