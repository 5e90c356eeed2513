"""Schemas, codes and sentinels of the warehouse layers.

Raw (ODS) tables are delivered as extracts partitioned by the load day ``dt``;
curated tables (DWD, DWS, ADS) follow the star schema of the warehouse.
All dates are ``yyyy-MM-dd`` text, so ISO order equals date order.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Order status codes: 1 awaiting payment, 2 paid, 3 shipped, 4 completed, 5 cancelled.
STATUS_AWAITING_PAYMENT = 1
STATUS_PAID = 2
STATUS_SHIPPED = 3
STATUS_COMPLETED = 4
STATUS_CANCELLED = 5
VALID_STATUSES = (1, 2, 3, 4, 5)
PAID_STATUSES = (2, 3, 4)

# Gender codes: 0 unknown, 1 male, 2 female.
GENDERS = (0, 1, 2)

# Sentinels of the dimensions.
OPEN_END_DATE = "9999-12-31"  # end_date of an open Type 2 version
NO_PARENT_NAME = "无"  # parent_name of a category without a parent ("none")
UNKNOWN_CATEGORY_NAME = "未知"  # category_name of a product without a category ("unknown")
ROOT_PARENT_ID = 0  # parent_id of a root category

DATE_FORMAT = "yyyy-MM-dd"


_SIMPLE_TYPES = {
    "TINYINT": T.ByteType(), "INT": T.IntegerType(), "BIGINT": T.LongType(),
    "STRING": T.StringType(), "DOUBLE": T.DoubleType(), "DATE": T.DateType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    name = name.strip().upper()
    if name.startswith("DECIMAL("):
        precision, scale = name[len("DECIMAL("):-1].split(",")
        return T.DecimalType(int(precision), int(scale))
    return _SIMPLE_TYPES[name]


def _struct(spec: str) -> T.StructType:
    """``"a INT, b DECIMAL(10,2)"`` as a nullable ``StructType``, without a session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = part.strip().split(None, 1)
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


# ---- ODS: raw extracts, column order as delivered, plus the load day ----
ODS_CATEGORY = _struct("category_id INT, category_name STRING, parent_id INT, dt STRING")
ODS_USER = _struct(
    "user_id BIGINT, user_name STRING, gender TINYINT, city STRING, province STRING, "
    "register_time STRING, dt STRING"
)
ODS_PRODUCT = _struct(
    "product_id BIGINT, product_name STRING, category_id INT, price DECIMAL(10,2), "
    "brand STRING, dt STRING"
)
ODS_ORDER = _struct(
    "order_id BIGINT, user_id BIGINT, product_id BIGINT, order_amount DECIMAL(10,2), "
    "order_status TINYINT, create_time STRING, update_time STRING, dt STRING"
)

RAW_SCHEMAS = {
    "ods_category": ODS_CATEGORY,
    "ods_user": ODS_USER,
    "ods_product": ODS_PRODUCT,
    "ods_order": ODS_ORDER,
}


def without_dt(schema: T.StructType) -> T.StructType:
    """The delivered columns of a raw table: its schema without the load day."""
    return T.StructType([f for f in schema.fields if f.name != "dt"])


# ---- DWD: star schema ----
DIM_CATEGORY = _struct(
    "category_sk INT, category_id INT, category_name STRING, parent_id INT, "
    "parent_name STRING, level TINYINT"
)
DIM_USER = _struct(
    "user_sk BIGINT, user_id BIGINT, user_name STRING, gender TINYINT, city STRING, "
    "province STRING, register_time STRING, start_date STRING, end_date STRING, "
    "is_current TINYINT"
)
DIM_PRODUCT = _struct(
    "product_sk BIGINT, product_id BIGINT, product_name STRING, category_id INT, "
    "category_name STRING, brand STRING, price DECIMAL(10,2), start_date STRING, "
    "end_date STRING, is_current TINYINT"
)
FACT_ORDER = _struct(
    "order_sk BIGINT, order_id BIGINT, user_sk BIGINT, product_sk BIGINT, "
    "order_amount DECIMAL(10,2), order_status TINYINT, create_time TIMESTAMP_NTZ, "
    "update_time TIMESTAMP_NTZ, dt STRING"
)
REJECTED_ORDER = _struct(
    "order_id BIGINT, user_id BIGINT, product_id BIGINT, order_amount DECIMAL(10,2), "
    "order_status TINYINT, create_time STRING, update_time STRING, dt STRING, reason STRING"
)
ORDER_LIFECYCLE = _struct(
    "order_id BIGINT, user_sk BIGINT, product_sk BIGINT, order_amount DECIMAL(10,2), "
    "order_status TINYINT, create_time TIMESTAMP_NTZ, first_dt STRING, paid_dt STRING, "
    "shipped_dt STRING, completed_dt STRING, cancelled_dt STRING, last_dt STRING, "
    "last_update_time TIMESTAMP_NTZ"
)
ERASED_USER = _struct("user_id BIGINT")
SKIPPED_KEY = _struct("table_name STRING, key BIGINT, dt STRING")

# ---- DWS: daily summaries ----
USER_DAILY_SUMMARY = _struct(
    "user_sk BIGINT, order_cnt BIGINT, order_amount DECIMAL(18,2), pay_cnt BIGINT, "
    "pay_amount DECIMAL(18,2), cancel_cnt BIGINT, first_order_date STRING, "
    "last_order_date STRING, dt STRING"
)
PRODUCT_DAILY_SALES = _struct(
    "product_sk BIGINT, order_cnt BIGINT, order_amount DECIMAL(18,2), pay_cnt BIGINT, "
    "pay_amount DECIMAL(18,2), buyer_cnt BIGINT, cancel_cnt BIGINT, dt STRING"
)

# First and last order per business user, and the load days counted in it.
USER_ORDER_STATE = _struct(
    "user_id BIGINT, first_order_date STRING, last_order_date STRING, new_buyer_dt STRING"
)
STATE_DAY = _struct("dt STRING")
PRODUCT_DAILY_BUYER = _struct("product_id BIGINT, user_id BIGINT, order_cnt BIGINT, dt STRING")

# ---- ADS: one KPI row per day ----
DAILY_KPI = _struct(
    "dau BIGINT, new_user_cnt BIGINT, order_cnt BIGINT, order_amount DECIMAL(18,2), "
    "pay_cnt BIGINT, pay_amount DECIMAL(18,2), pay_rate DECIMAL(8,4), "
    "avg_order_amount DECIMAL(10,2), cancel_rate DECIMAL(8,4), dt STRING"
)

RUN_LOG = _struct(
    "raw_rows BIGINT, rejected_rows BIGINT, fact_rows BIGINT, user_rows BIGINT, product_rows BIGINT, "
    "kpi_rows BIGINT, new_user_versions BIGINT, new_product_versions BIGINT, skipped_users BIGINT, "
    "skipped_products BIGINT, new_orders BIGINT, failed_checks BIGINT, alerts BIGINT, dt STRING"
)
LAYER_COUNT = _struct("layer STRING, row_cnt BIGINT, dt STRING")
NIGHTLY_ALERT = _struct("measure STRING, value DECIMAL(18,2), baseline DECIMAL(18,2), dt STRING")

# Column order of the KPI row as reported (date first).
KPI_COLUMNS = [
    "dt", "dau", "new_user_cnt", "order_cnt", "order_amount", "pay_cnt", "pay_amount",
    "pay_rate", "avg_order_amount", "cancel_rate",
]

# Tracked (descriptive) columns of the Type 2 dimensions.
USER_TRACKED = ["user_name", "gender", "city", "province", "register_time"]
PRODUCT_TRACKED = ["product_name", "category_id", "brand", "price"]

RAW_ORDER_COLUMNS = [f.name for f in ODS_ORDER.fields]
