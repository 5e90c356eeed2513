"""What each column of the warehouse's tables holds, as the catalog tells it."""

from __future__ import annotations

COLUMNS = {
    "alerts": "alerts raised for the day",
    "avg_order_amount": "sales divided by orders, rounded half up",
    "baseline": "mean of the preceding days",
    "brand": "brand as delivered, blanks included",
    "buyer_cnt": "distinct users who ordered",
    "cancel_cnt": "cancelled orders",
    "cancel_rate": "cancelled orders divided by orders",
    "cancelled_dt": "first load day with the order cancelled",
    "category_id": "category number in the shop",
    "category_name": "name of the category",
    "category_sk": "number of the category in this dimension",
    "check": "name of the quality check",
    "city": "city as delivered, spellings not unified",
    "completed_dt": "first load day with the order completed",
    "create_time": "when the order was placed; NULL if the text named no real time",
    "dau": "distinct users who ordered that day",
    "dt": "load day, yyyy-MM-dd",
    "end_date": "last day on which the version holds; 9999-12-31 while it is open",
    "fact_rows": "order rows in the fact",
    "failed_checks": "quality checks with violations",
    "field_cnt": "number of fields in the line",
    "file_name": "file that the line came from",
    "first_dt": "load day of the order's first delivery",
    "first_order_date": "earliest creation of an order",
    "gender": "0 unknown, 1 male, 2 female",
    "is_current": "1 for the open version of a key, else 0",
    "kpi_rows": "KPI rows",
    "key": "user or product number that was skipped",
    "last_dt": "load day of the order's latest delivery",
    "last_order_date": "latest creation of an order",
    "last_update_time": "update time of the order's latest delivery",
    "layer": "table whose rows are counted",
    "level": "1 for a root category, 2 below it",
    "line_no": "number of the line in its file, from 1",
    "measure": "what the alert is about",
    "new_buyer_dt": "load day on which the user counted as a new buyer",
    "new_orders": "orders delivered for the first time",
    "new_product_versions": "versions opened in the product dimension",
    "new_user_cnt": "users whose first order ever was created that day",
    "new_user_versions": "versions opened in the user dimension",
    "order_amount": "amount of the order",
    "order_cnt": "orders of every status",
    "order_id": "order number in the shop; repeats when an order is delivered again",
    "order_sk": "number of the row within its load day",
    "order_status": "1 awaiting payment, 2 paid, 3 shipped, 4 completed, 5 cancelled",
    "paid_dt": "first load day with the order paid",
    "parent_id": "category above this one; 0 for a root",
    "parent_name": "name of the category above",
    "pay_amount": "amount of paid, shipped and completed orders",
    "pay_cnt": "paid, shipped and completed orders",
    "pay_rate": "paid orders divided by orders",
    "price": "list price",
    "problem": "what is wrong with the line",
    "product_id": "product number in the shop",
    "product_name": "name of the product",
    "product_rows": "products with orders",
    "product_sk": "number of the product version",
    "province": "province of the user's address",
    "raw_rows": "order rows delivered",
    "reason": "first rule that the order breaks",
    "register_time": "when the user signed up, as delivered",
    "rejected_rows": "order rows kept out of the fact",
    "row_cnt": "number of rows",
    "shipped_dt": "first load day with the order shipped",
    "skipped_products": "products skipped because their rows differ",
    "skipped_users": "users skipped because their rows differ",
    "start_date": "first day on which the version holds",
    "table_name": "table that the row is about",
    "update_time": "last change of the order; NULL if the text named no real time",
    "user_id": "user number in the shop",
    "user_name": "name of the user as delivered",
    "user_rows": "users with orders",
    "user_sk": "number of the user version",
    "value": "value of the measure that day",
    "violations": "rows or keys that fail the check",
}

#: Columns that mean something else in one table.
SPECIAL = {
    ("ods_order", "create_time"): "when the order was placed, as text",
    ("ods_order", "update_time"): "last change of the order, as text",
    ("dwd_rejected_order", "create_time"): "when the order was placed, as text",
    ("dwd_rejected_order", "update_time"): "last change of the order, as text",
    ("dwd_order_lifecycle", "order_id"): "order number in the shop, once per order",
    ("dws_user_daily_summary", "order_amount"): "amount of the user's orders that day",
    ("dws_product_daily_sales", "order_amount"): "amount of the product's orders that day",
    ("ads_daily_kpi", "order_amount"): "amount of all orders that day",
}


def column_comment(table: str, column: str) -> str:
    return SPECIAL.get((table, column)) or COLUMNS[column]
