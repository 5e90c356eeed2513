"""Order-status predicates and the cleaning rules of the fact load."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layercake.schemas import PAID_STATUSES, STATUS_CANCELLED, VALID_STATUSES


def is_paid(status: Column | str = "order_status") -> Column:
    """Paid means paid, shipped or completed (2, 3, 4)."""
    col = F.col(status) if isinstance(status, str) else status
    return col.isin(*PAID_STATUSES)


def is_cancelled(status: Column | str = "order_status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col == STATUS_CANCELLED


def rejection_reason() -> Column:
    """First cleaning rule a raw order row breaks, NULL when it passes all.

    A row needs an id, an amount above zero and a status from 1 to 5; a NULL
    amount or status fails its rule.
    """
    amount = F.col("order_amount")
    status = F.col("order_status")
    return (
        F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
        .when(amount.isNull() | (amount <= 0), F.lit("bad_amount"))
        .when(status.isNull() | ~status.isin(*VALID_STATUSES), F.lit("bad_status"))
    )


def is_valid_order() -> Column:
    return rejection_reason().isNull()
