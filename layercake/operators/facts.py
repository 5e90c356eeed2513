"""The order fact: cleaning, key lookups, quarantine and numbering.

A raw order row becomes a fact row when it passes the cleaning rules (an id,
an amount above 0, a status 1-5) and both its user and its product have a
dimension version; the business keys are swapped for surrogate keys and the
time texts parsed. Rows that fail are quarantined with the first rule they
break. ``order_sk`` numbers the surviving rows of each load day from 1.

Lookups are equi-joins on the business key with the validity range as an extra
join condition. Orders pass by tables of the versions and are never sorted: the wholesale
account can hold a large share of all orders, and sorting them would fill one
task's memory. Few versions are broadcast; many are shuffled along with the orders,
where adaptive execution splits a partition that is still too large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layercake.functions.conform import conform
from layercake.functions.status import rejection_reason
from layercake.functions.times import parse_timestamp
from layercake.operators.dimensions import current_versions
from layercake.operators.keys import looked_up, surrogate_key
from layercake.schemas import ODS_ORDER, RAW_ORDER_COLUMNS

# Tie-break order of order_sk after order_id: the remaining raw columns.
ORDER_SK_ORDER = ["order_id", "user_id", "product_id", "order_amount", "order_status",
                  "create_time", "update_time"]

FACT_COLUMNS = ["order_sk", "order_id", "user_sk", "product_sk", "order_amount",
                "order_status", "create_time", "update_time", "dt"]


def valid_orders(orders: DataFrame) -> DataFrame:
    """Raw rows passing the cleaning rules, unchanged and once per occurrence."""
    return orders.where(rejection_reason().isNull())


def parse_order_times(orders: DataFrame) -> DataFrame:
    """Both time texts with their parsed ``TIMESTAMP_NTZ`` values (NULL when unparsable)."""
    return orders.select(
        "order_id", "dt", "create_time", "update_time",
        parse_timestamp("create_time").alias("create_ts"),
        parse_timestamp("update_time").alias("update_ts"),
    )


def conform_orders(orders: DataFrame) -> DataFrame:
    """Raw order rows in the fact's column order and types, none dropped.

    Ids, amount, status and day keep their types (values that do not fit
    become NULL); both time texts become timestamps, NULL when unparsable.
    """
    typed = conform(orders, ODS_ORDER)
    return typed.select(
        "order_id", "user_id", "product_id", "order_amount", "order_status",
        parse_timestamp(F.col("create_time")).alias("create_time"),
        parse_timestamp(F.col("update_time")).alias("update_time"),
        "dt",
    )


def lookup_key(orders: DataFrame, versions: DataFrame, key: str, sk: str, *,
               how: str = "inner", as_of: str | None = None) -> DataFrame:
    """Attach the surrogate key of the matching version of ``key``.

    Without ``as_of`` the versions are matched on the key alone (pass the
    current versions). With ``as_of`` the version valid on that column's date
    is taken. ``how='left'`` keeps unmatched rows with a NULL key.
    """
    v = versions.select(
        F.col(key).alias("__vkey"), F.col(sk).alias(sk),
        F.col("start_date").alias("__vstart"), F.col("end_date").alias("__vend"),
    )
    cond = F.col(key) == F.col("__vkey")
    if as_of is not None:
        cond = cond & (F.col("__vstart") <= F.col(as_of)) & (F.col(as_of) <= F.col("__vend"))
    return orders.join(looked_up(v), cond, how).drop("__vkey", "__vstart", "__vend")


def user_key_lookup(orders: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Valid rows with the current user version's key; unknown users dropped."""
    return lookup_key(orders, current_versions(user_dim), "user_id", "user_sk")


def product_key_lookup(orders: DataFrame, product_dim: DataFrame) -> DataFrame:
    return lookup_key(orders, current_versions(product_dim), "product_id", "product_sk")


def point_in_time_lookup(orders: DataFrame, user_dim: DataFrame) -> DataFrame:
    """Every row with the key of the user version valid on its load day (NULL if none)."""
    return lookup_key(orders, user_dim, "user_id", "user_sk", how="left", as_of="dt")


def resolve_orders(orders: DataFrame, user_dim: DataFrame, product_dim: DataFrame) -> DataFrame:
    """All raw rows with their rejection reason and point-in-time surrogate keys.

    ``reason`` is NULL for rows that become fact rows. The fact and the
    quarantine are both filters of this one frame.
    """
    raw = orders.select(*RAW_ORDER_COLUMNS).withColumn("__rule", rejection_reason())
    with_user = lookup_key(raw, user_dim, "user_id", "user_sk", how="left", as_of="dt")
    with_both = lookup_key(with_user, product_dim, "product_id", "product_sk", how="left", as_of="dt")
    reason = (
        F.when(F.col("__rule").isNotNull(), F.col("__rule"))
        .when(F.col("user_sk").isNull(), F.lit("orphan_user"))
        .when(F.col("product_sk").isNull(), F.lit("orphan_product"))
    )
    return with_both.withColumn("reason", reason).drop("__rule")


def rejected_orders(resolved: DataFrame) -> DataFrame:
    """Quarantine: raw rows that do not reach the fact, with the first rule broken."""
    return resolved.where(F.col("reason").isNotNull()).select(*RAW_ORDER_COLUMNS, "reason")


def fact_lines(resolved: DataFrame, *, keep_business_keys: bool = False) -> DataFrame:
    """Fact rows without ``order_sk``: what summaries need, without the numbering pass."""
    extra = ["user_id", "product_id"] if keep_business_keys else []
    return resolved.where(F.col("reason").isNull()).select(
        "order_id", "user_sk", "product_sk", "order_amount", "order_status",
        parse_timestamp("create_time").alias("create_time"),
        parse_timestamp("update_time").alias("update_time"),
        "dt", *extra,
    )


def number_orders(resolved: DataFrame) -> DataFrame:
    """Resolved rows with ``order_sk``, stored once for the fact, the quarantine and daily buyers.

    Fact rows are numbered per load day by order_id then the raw columns. Rejected rows
    are numbered apart, so they leave no gaps.
    """
    marked = resolved.withColumn("__rejected", F.col("reason").isNotNull())
    return surrogate_key(marked, ORDER_SK_ORDER, "order_sk", group_by=["dt", "__rejected"]).drop("__rejected")


def fact_rows(resolved: DataFrame, *, keep_business_keys: bool = False) -> DataFrame:
    """Fact rows of every load day; rows of ``number_orders`` keep their numbers, others are numbered."""
    keyed = resolved.where(F.col("reason").isNull())
    if "order_sk" not in resolved.columns:
        keyed = number_orders(keyed)
    extra = ["user_id", "product_id"] if keep_business_keys else []
    return keyed.select(
        "order_sk", "order_id", "user_sk", "product_sk", "order_amount", "order_status",
        parse_timestamp("create_time").alias("create_time"),
        parse_timestamp("update_time").alias("update_time"),
        "dt", *extra,
    )


def build_fact(orders: DataFrame, user_dim: DataFrame, product_dim: DataFrame, *,
               keep_business_keys: bool = False) -> DataFrame:
    """The order fact for every load day present in ``orders``."""
    return fact_rows(resolve_orders(orders, user_dim, product_dim),
                     keep_business_keys=keep_business_keys)
