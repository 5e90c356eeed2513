"""Reference SQL (DuckDB dialect) of the jobs over many load days."""

from __future__ import annotations

from layercake.jobs.reference_sql import (
    _USER_HISTORY, DAILY_KPI, FACT_CTES, LAYER_RECONCILIATION, ORPHAN_ORDER_REPORT, PRODUCT_DAILY_SALES,
    SCD2_HISTORY_PRODUCT, SCD2_HISTORY_USER, USER_DAILY_SUMMARY, _kpi, _ratio, _with,
)

_RATE = "DECIMAL(8,4)"

_LIFECYCLE = """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY dt DESC, update_time DESC NULLS LAST,
             order_status DESC, order_amount DESC, user_sk DESC, product_sk DESC) AS place FROM fact),
lifecycle AS (
  SELECT order_id, max(user_sk) FILTER (WHERE place = 1) AS user_sk,
    max(product_sk) FILTER (WHERE place = 1) AS product_sk,
    max(order_amount) FILTER (WHERE place = 1) AS order_amount,
    max(order_status) FILTER (WHERE place = 1) AS order_status,
    min(create_time) AS create_time, min(dt) AS first_dt,
    min(dt) FILTER (WHERE order_status IN (2, 3, 4)) AS paid_dt,
    min(dt) FILTER (WHERE order_status IN (3, 4)) AS shipped_dt,
    min(dt) FILTER (WHERE order_status = 4) AS completed_dt,
    min(dt) FILTER (WHERE order_status = 5) AS cancelled_dt
  FROM ranked GROUP BY order_id)"""

ORDER_LIFECYCLE = _with(FACT_CTES + _LIFECYCLE) + "SELECT * FROM lifecycle"

ORDER_FUNNEL = _with(FACT_CTES + _LIFECYCLE) + f""",
f AS (
  SELECT CAST(create_time AS DATE) AS create_date, count(*) AS n, sum(order_amount) AS a, count(paid_dt) AS p,
    count(shipped_dt) AS s, count(completed_dt) AS c, count(cancelled_dt) AS x,
    avg(CAST(shipped_dt AS DATE) - CAST(create_time AS DATE)) AS days
  FROM lifecycle GROUP BY 1)
SELECT create_date, n AS order_cnt, CAST(a AS DECIMAL(18,2)) AS order_amount, p AS paid_cnt, s AS shipped_cnt,
  c AS completed_cnt, x AS cancelled_cnt, {_ratio("p", "n", 10000, "0.0001", _RATE)} AS pay_rate,
  {_ratio("x", "n", 10000, "0.0001", _RATE)} AS cancel_rate,
  CAST(floor(days * 100 + 0.5 + 1e-9) / 100 AS DECIMAL(10,2)) AS avg_ship_days
FROM f"""

ROLLING_ACTIVE_BUYERS = _with(FACT_CTES + _USER_HISTORY + _kpi("user_history")) + """,
a AS (SELECT DISTINCT dt, user_id FROM fact_ids)
SELECT d.dt, count(DISTINCT a.user_id) FILTER (WHERE a.dt = d.dt) AS buyers_1d,
  count(DISTINCT a.user_id) FILTER (WHERE CAST(a.dt AS DATE) > CAST(d.dt AS DATE) - 7) AS buyers_7d,
  count(DISTINCT a.user_id) AS buyers_30d
FROM days d LEFT JOIN a ON a.dt <= d.dt AND CAST(a.dt AS DATE) > CAST(d.dt AS DATE) - 30 GROUP BY d.dt"""

BUYER_RETENTION = _with(FACT_CTES) + f""",
c AS (SELECT user_id, date_trunc('month', min(create_time)) AS cohort FROM fact_ids
      WHERE create_time IS NOT NULL GROUP BY user_id),
s AS (SELECT cohort, count(*) AS size FROM c GROUP BY cohort),
r AS (SELECT cohort, date_diff('month', cohort, date_trunc('month', f.create_time)) AS since,
        count(DISTINCT user_id) AS n
      FROM fact_ids f JOIN c USING (user_id) WHERE f.create_time IS NOT NULL GROUP BY 1, 2)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, CAST(since AS INT) AS months_since, size AS cohort_size,
  n AS buyer_cnt, {_ratio("n", "size", 10000, "0.0001", _RATE)} AS retention_rate
FROM r JOIN s USING (cohort)"""

SALES_CUBE = _with(FACT_CTES) + """,
rows_ AS (SELECT left(f.dt, 7) AS month, u.province, p.category_id, f.* FROM fact_ids f
          JOIN user_dim u ON u.user_sk = f.user_sk JOIN product_dim p ON p.product_sk = f.product_sk)
SELECT month, province, category_id, grouping(month) AS all_months, grouping(province) AS all_provinces,
  grouping(category_id) AS all_categories, count(*) AS order_cnt,
  CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_amount,
  count(*) FILTER (WHERE order_status IN (2, 3, 4)) AS pay_cnt,
  CAST(coalesce(sum(order_amount) FILTER (WHERE order_status IN (2, 3, 4)), 0) AS DECIMAL(18,2)) AS pay_amount,
  count(DISTINCT user_id) AS buyer_cnt
FROM rows_ GROUP BY CUBE (month, province, category_id)"""

NIGHTLY_ALERTS = _with(FACT_CTES + _USER_HISTORY + _kpi("user_history")) + """,
raw AS (SELECT dt, count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows
        FROM resolved GROUP BY dt),
v AS (SELECT dt, unnest(['raw_rows', 'rejected_rows', 'dau', 'order_amount']) AS measure,
        unnest([CAST(coalesce(raw_rows, 0) AS DECIMAL(18,2)), coalesce(rejected_rows, 0), coalesce(dau, 0),
                coalesce(order_amount, 0)]) AS value FROM kpi LEFT JOIN raw USING (dt)),
b AS (SELECT *, sum(value) OVER w AS total, count(*) OVER w AS n FROM v
      WINDOW w AS (PARTITION BY measure ORDER BY dt ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT dt, measure, value, CAST(((2 * CAST(total * 100 AS HUGEINT) + n) // (2 * n)) * 0.01 AS DECIMAL(18,2)) AS baseline
FROM b WHERE n > 0 AND (value * n > 2 * total OR 2 * value * n < total)
UNION ALL SELECT dt, 'skipped_users', count(DISTINCT user_id), 0 FROM ud_c WHERE n > 1 GROUP BY dt
UNION ALL SELECT dt, 'skipped_products', count(DISTINCT product_id), 0 FROM pd_c WHERE n > 1 GROUP BY dt"""

USER_FIRST_ORDER_STATE = _with(FACT_CTES) + """,
h AS (SELECT user_id, dt, CAST(create_time AS DATE) AS day,
        min(CAST(create_time AS DATE)) OVER (PARTITION BY user_id ORDER BY dt) AS known FROM fact_ids)
SELECT user_id, strftime(min(day), '%Y-%m-%d') AS first_order_date, strftime(max(day), '%Y-%m-%d') AS last_order_date,
  min(dt) FILTER (WHERE strftime(known, '%Y-%m-%d') = dt) AS new_buyer_dt
FROM h GROUP BY user_id"""

PERIOD_BUYERS = _with(FACT_CTES) + """,
p AS (SELECT 'week' AS period_type, CAST(date_trunc('week', CAST(dt AS DATE)) AS DATE) AS period_start, * FROM fact_ids
      UNION ALL SELECT 'month', CAST(date_trunc('month', CAST(dt AS DATE)) AS DATE), * FROM fact_ids
      UNION ALL SELECT 'all', (SELECT CAST(min(dt) AS DATE) FROM ods_order), * FROM fact_ids)
SELECT period_type, period_start, product_id, count(*) AS order_cnt, count(DISTINCT user_id) AS buyer_cnt
FROM p GROUP BY ALL"""

ORDER_BACKLOG = _with(FACT_CTES + _USER_HISTORY + _kpi("user_history")) + """,
firsts AS (SELECT order_id, min(dt) AS first_dt FROM fact GROUP BY order_id),
past AS (SELECT d.dt AS day, f.*, row_number() OVER (PARTITION BY d.dt, order_id ORDER BY f.dt DESC,
           update_time DESC NULLS LAST, order_status DESC, order_amount DESC) AS place
         FROM days d JOIN fact f ON f.dt <= d.dt),
held AS (SELECT day, order_status, count(*) AS n, sum(order_amount) AS a,
           sum(CAST(day AS DATE) - CAST(first_dt AS DATE)) AS age
         FROM past JOIN firsts USING (order_id) WHERE place = 1 GROUP BY ALL)
SELECT d.dt, CAST(s AS TINYINT) AS order_status, coalesce(n, 0) AS order_cnt,
  CAST(coalesce(a, 0) AS DECIMAL(18,2)) AS order_amount,
  CAST(((2 * CAST(age * 100 AS HUGEINT) + n) // (2 * n)) * 0.01 AS DECIMAL(10,2)) AS avg_age_days
FROM days d CROSS JOIN (SELECT unnest([1, 2, 3]) AS s) LEFT JOIN held ON day = d.dt AND order_status = s"""

PRICE_CHANGE_EFFECT = _with(FACT_CTES + _LIFECYCLE) + """,
v AS (SELECT product_id, start_date, price, lag(price) OVER w AS old, row_number() OVER w AS n FROM product_dim
      WINDOW w AS (PARTITION BY product_id ORDER BY start_date)),
s AS (SELECT product_id AS pid, CAST(first_dt AS DATE) AS day, l.order_amount FROM lifecycle l JOIN product_dim USING (product_sk)),
j AS (SELECT v.*, s.order_amount AS a, day - CAST(start_date AS DATE) AS away FROM v
      LEFT JOIN s ON pid = product_id AND day - CAST(start_date AS DATE) BETWEEN -14 AND 13
      WHERE n > 1 AND price IS DISTINCT FROM old)
SELECT product_id, start_date AS change_dt, old AS old_price, price AS new_price,
  count(*) FILTER (WHERE away < 0) AS orders_before, CAST(coalesce(sum(a) FILTER (WHERE away < 0), 0) AS DECIMAL(18,2)) AS amount_before,
  count(*) FILTER (WHERE away >= 0) AS orders_after, CAST(coalesce(sum(a) FILTER (WHERE away >= 0), 0) AS DECIMAL(18,2)) AS amount_after
FROM j GROUP BY ALL"""

CUSTOMER_VALUE_SCORES = _with(FACT_CTES + _LIFECYCLE) + """,
u AS (SELECT user_id, max(paid_dt) AS last_paid_dt, count(*) AS order_cnt, CAST(sum(l.order_amount) AS DECIMAL(18,2)) AS order_amount
      FROM lifecycle l JOIN user_dim USING (user_sk) WHERE order_status IN (2, 3, 4) GROUP BY user_id)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_paid_dt) - 1) // count(*) OVER () AS INT) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY order_cnt) - 1) // count(*) OVER () AS INT) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY order_amount) - 1) // count(*) OVER () AS INT) AS amount_score
FROM u"""

#: What readers see of each date: its KPI row unless there is an alert.
AUDITED_PUBLISH = f"""
WITH warned AS (SELECT dt, count(*) AS alerts FROM ({NIGHTLY_ALERTS}) GROUP BY dt),
days AS (SELECT k.*, coalesce(alerts, 0) AS alerts FROM ({DAILY_KPI}) k LEFT JOIN warned USING (dt))
SELECT dt, alerts = 0 AS published, alerts,
  {", ".join(f"CASE WHEN alerts = 0 THEN {c} END AS {c}" for c in (
      "dau", "new_user_cnt", "order_cnt", "order_amount", "pay_cnt", "pay_amount", "pay_rate", "avg_order_amount", "cancel_rate"))}
FROM days"""

#: The dimensions are free of version faults and the layers of gaps, so only checks of the orders can fail.
NIGHTLY_RUN_LOG = f"""
WITH alerts AS (SELECT dt, count(*) AS alerts, max(value) FILTER (WHERE measure = 'skipped_users') AS skipped_users,
    max(value) FILTER (WHERE measure = 'skipped_products') AS skipped_products FROM ({NIGHTLY_ALERTS}) GROUP BY dt),
users AS (SELECT dt, count(*) AS user_rows FROM ({USER_DAILY_SUMMARY}) GROUP BY dt),
products AS (SELECT dt, count(*) AS product_rows FROM ({PRODUCT_DAILY_SALES}) GROUP BY dt),
user_versions AS (SELECT start_date AS dt, count(*) AS new_user_versions FROM ({SCD2_HISTORY_USER}) GROUP BY 1),
product_versions AS (SELECT start_date AS dt, count(*) AS new_product_versions FROM ({SCD2_HISTORY_PRODUCT}) GROUP BY 1),
orders AS (SELECT first_dt AS dt, count(*) AS new_orders FROM ({ORDER_LIFECYCLE}) GROUP BY 1),
times AS (SELECT dt, 1 AS bad_times FROM ({_with(FACT_CTES)} SELECT * FROM fact) WHERE create_time IS NULL GROUP BY dt),
repeats AS (SELECT DISTINCT dt, 1 AS repeated FROM ods_order WHERE order_id IS NOT NULL GROUP BY dt, order_id HAVING count(*) > 1),
orphans AS (SELECT dt, CAST(orphan_user_rows > 0 AS INT) + CAST(orphan_product_rows > 0 AS INT) AS orphaned FROM ({ORPHAN_ORDER_REPORT})),
rules AS (SELECT dt, max(CAST(order_id IS NULL AS INT)) + max(CAST(order_amount IS NULL OR order_amount <= 0 AS INT))
    + max(CAST(order_status IS NULL OR order_status NOT BETWEEN 1 AND 5 AS INT)) AS broken FROM ods_order GROUP BY dt)
SELECT dt, raw_rows, rejected_rows, fact_rows, {", ".join(f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in (
    "user_rows", "product_rows", "new_user_versions", "new_product_versions", "skipped_users", "skipped_products", "new_orders", "alerts"))},
  1 AS kpi_rows, coalesce(bad_times, 0) + coalesce(repeated, 0) + coalesce(orphaned, 0) + coalesce(broken, 0) AS failed_checks
FROM ({LAYER_RECONCILIATION}) {" ".join(f"LEFT JOIN {t} USING (dt)" for t in (
    "alerts", "users", "products", "user_versions", "product_versions", "orders", "times", "repeats", "orphans", "rules"))}"""
