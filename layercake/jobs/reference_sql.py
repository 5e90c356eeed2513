"""Reference SQL (DuckDB dialect) restating what the jobs return.

Each constant is a self-contained query over views named after the raw tables
(``ods_category``, ``ods_user``, ``ods_product``, ``ods_order``). The tests run
them in DuckDB and compare with the Spark jobs. Shared steps are written once
as common table expressions and spliced into the queries that need them.
Money ratios round half up in integers, as DuckDB's decimal division returns
floating point.
"""

from __future__ import annotations

# ---------------------------------------------------------------- shared steps

_PARSE = (
    "CASE WHEN regexp_full_match(trim({c}), "
    "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\\.[0-9]{{1,6}})?') "
    "THEN TRY_CAST(trim({c}) AS TIMESTAMP) END"
)


def _parse(column: str) -> str:
    return _PARSE.format(c=column)


_VALID = (
    "order_id IS NOT NULL AND order_amount IS NOT NULL AND order_amount > 0 "
    "AND order_status IS NOT NULL AND order_status BETWEEN 1 AND 5"
)


def _scd2_ctes(prefix: str, source: str, key: str, tracked: list[str], where: str = "TRUE") -> str:
    cols = ", ".join(tracked)
    lags = ", ".join(f"lag({c}) OVER w AS p_{c}" for c in tracked)
    differs = " OR ".join(f"{c} IS DISTINCT FROM p_{c}" for c in tracked)
    return f"""
{prefix}_r AS (SELECT DISTINCT dt, {key}, {cols} FROM {source} WHERE {key} IS NOT NULL AND {where}),
{prefix}_c AS (SELECT *, count(*) OVER (PARTITION BY {key}, dt) AS n FROM {prefix}_r),
{prefix}_k AS (SELECT dt, {key}, {cols} FROM {prefix}_c WHERE n = 1),
{prefix}_f AS (SELECT *, lag(dt) OVER w AS p_dt, {lags} FROM {prefix}_k
               WINDOW w AS (PARTITION BY {key} ORDER BY dt)),
{prefix}_v AS (SELECT {key}, {cols}, dt AS start_date FROM {prefix}_f WHERE p_dt IS NULL OR {differs}),
{prefix}_e AS (SELECT *, lead(start_date) OVER (PARTITION BY {key} ORDER BY start_date) AS nxt FROM {prefix}_v)"""


_USER_COLS = ["user_name", "gender", "city", "province", "register_time"]
_PRODUCT_COLS = ["product_name", "category_id", "brand", "price"]


def _user_dim(where: str = "TRUE") -> str:
    return _scd2_ctes("ud", "ods_user", "user_id", _USER_COLS, where) + """,
user_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY start_date, user_id) AS BIGINT) AS user_sk, user_id,
         user_name, gender, city, province, register_time, start_date,
         coalesce(strftime(CAST(nxt AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d'), '9999-12-31') AS end_date,
         CAST(CASE WHEN nxt IS NULL THEN 1 ELSE 0 END AS TINYINT) AS is_current
  FROM ud_e)"""


def _product_dim(where: str = "TRUE") -> str:
    return _scd2_ctes("pd", "ods_product", "product_id", _PRODUCT_COLS, where) + """,
pd_snap AS (SELECT s.start_date, max(c.dt) AS snap
            FROM (SELECT DISTINCT start_date FROM pd_e) s JOIN (SELECT DISTINCT dt FROM ods_category) c
            ON c.dt <= s.start_date GROUP BY s.start_date),
pd_names AS (SELECT dt, category_id, min(category_name) AS category_name FROM ods_category
             WHERE category_id IS NOT NULL GROUP BY dt, category_id),
product_dim AS (
  SELECT CAST(row_number() OVER (ORDER BY e.start_date, e.product_id) AS BIGINT) AS product_sk,
         e.product_id, e.product_name, e.category_id,
         coalesce(n.category_name, '未知') AS category_name, e.brand, e.price, e.start_date,
         coalesce(strftime(CAST(e.nxt AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d'), '9999-12-31') AS end_date,
         CAST(CASE WHEN e.nxt IS NULL THEN 1 ELSE 0 END AS TINYINT) AS is_current
  FROM pd_e e LEFT JOIN pd_snap s ON s.start_date = e.start_date
  LEFT JOIN pd_names n ON n.dt = s.snap AND n.category_id = e.category_id)"""


def _resolved(order_where: str = "TRUE") -> str:
    return f""",
resolved AS (
  SELECT o.*, u.user_sk, p.product_sk,
    CASE WHEN o.order_id IS NULL THEN 'null_order_id'
         WHEN o.order_amount IS NULL OR o.order_amount <= 0 THEN 'bad_amount'
         WHEN o.order_status IS NULL OR o.order_status NOT BETWEEN 1 AND 5 THEN 'bad_status'
         WHEN u.user_sk IS NULL THEN 'orphan_user'
         WHEN p.product_sk IS NULL THEN 'orphan_product' END AS reason
  FROM (SELECT * FROM ods_order WHERE {order_where}) o
  LEFT JOIN user_dim u ON u.user_id = o.user_id AND u.start_date <= o.dt AND o.dt <= u.end_date
  LEFT JOIN product_dim p ON p.product_id = o.product_id AND p.start_date <= o.dt AND o.dt <= p.end_date),
fact_ids AS (
  SELECT CAST(row_number() OVER (PARTITION BY dt ORDER BY order_id NULLS FIRST, user_id NULLS FIRST,
           product_id NULLS FIRST, order_amount NULLS FIRST, order_status NULLS FIRST,
           create_time NULLS FIRST, update_time NULLS FIRST) AS BIGINT) AS order_sk,
         order_id, user_sk, product_sk, order_amount, order_status,
         {_parse('create_time')} AS create_time, {_parse('update_time')} AS update_time, dt,
         user_id, product_id
  FROM resolved WHERE reason IS NULL),
fact AS (SELECT order_sk, order_id, user_sk, product_sk, order_amount, order_status,
                create_time, update_time, dt FROM fact_ids)"""


_FRACTION = (
    "CASE WHEN {t} IS NULL THEN NULL ELSE strftime({t}, '%Y-%m-%d %H:%M:%S') || "
    "CASE WHEN epoch_us({t}) % 1000000 = 0 THEN '' ELSE '.' || "
    "rtrim(lpad(CAST(epoch_us({t}) % 1000000 AS VARCHAR), 6, '0'), '0') END END"
)

_MEASURES = """count(*) AS order_cnt, CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_amount,
    count(*) FILTER (WHERE order_status IN (2,3,4)) AS pay_cnt,
    CAST(coalesce(sum(order_amount) FILTER (WHERE order_status IN (2,3,4)), 0) AS DECIMAL(18,2)) AS pay_amount,
    count(*) FILTER (WHERE order_status = 5) AS cancel_cnt"""

_USER_SUMMARY = f""",
user_summary AS (
  SELECT dt, user_sk, {_MEASURES},
    {_FRACTION.format(t='min(create_time)')} AS first_order_date,
    {_FRACTION.format(t='max(create_time)')} AS last_order_date
  FROM fact GROUP BY dt, user_sk)"""

_USER_HISTORY = f""",
uh_daily AS (
  SELECT dt, user_sk, user_id, {_MEASURES},
         CAST(min(create_time) AS DATE) AS fd, CAST(max(create_time) AS DATE) AS ld
  FROM fact_ids GROUP BY dt, user_sk, user_id),
user_history AS (
  SELECT dt, user_sk, order_cnt, order_amount, pay_cnt, pay_amount, cancel_cnt,
    strftime(min(fd) OVER w, '%Y-%m-%d') AS first_order_date,
    strftime(max(ld) OVER w, '%Y-%m-%d') AS last_order_date
  FROM uh_daily WINDOW w AS (PARTITION BY user_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""


def _ratio(num_units: str, den: str, shift: int, scale_lit: str, target: str) -> str:
    return (
        f"CASE WHEN {den} IS NULL OR {den} = 0 THEN NULL ELSE CAST(CAST(("
        f"2 * CAST({num_units} AS HUGEINT) * {shift} + {den}) // (2 * {den}) AS DECIMAL(38,0)) "
        f"* {scale_lit} AS {target}) END"
    )


def _kpi(summary: str) -> str:
    pay_rate = _ratio("p", "n", 10000, "0.0001", "DECIMAL(8,4)")
    cancel = _ratio("c", "n", 10000, "0.0001", "DECIMAL(8,4)")
    avg = _ratio("a * 100", "n", 1, "0.01", "DECIMAL(10,2)")
    return f""",
days AS (SELECT strftime(d, '%Y-%m-%d') AS dt FROM (
  SELECT unnest(generate_series(CAST(min(dt) AS DATE), CAST(max(dt) AS DATE), INTERVAL 1 DAY)) AS d
  FROM ods_order)),
kpi_sums AS (
  SELECT dt, count(DISTINCT user_sk) AS dau,
    count(DISTINCT CASE WHEN first_order_date = dt THEN user_sk END) AS new_user_cnt,
    sum(order_cnt) AS n, sum(order_amount) AS a, sum(pay_cnt) AS p, sum(pay_amount) AS pa,
    sum(cancel_cnt) AS c
  FROM {summary} GROUP BY dt),
kpi_rows AS (
  SELECT dt, dau, new_user_cnt, CAST(n AS BIGINT) AS order_cnt, CAST(a AS DECIMAL(18,2)) AS order_amount,
    CAST(p AS BIGINT) AS pay_cnt, CAST(pa AS DECIMAL(18,2)) AS pay_amount,
    {pay_rate} AS pay_rate, {avg} AS avg_order_amount, {cancel} AS cancel_rate
  FROM kpi_sums),
kpi AS (
  SELECT d.dt, CAST(coalesce(k.dau, 0) AS BIGINT) AS dau,
    CAST(coalesce(k.new_user_cnt, 0) AS BIGINT) AS new_user_cnt, k.order_cnt, k.order_amount,
    k.pay_cnt, k.pay_amount, k.pay_rate, k.avg_order_amount, k.cancel_rate
  FROM days d LEFT JOIN kpi_rows k ON k.dt = d.dt)"""


def _with(*parts: str) -> str:
    body = "".join(parts).lstrip().lstrip(",")
    return "WITH " + body + "\n"


ALL_DIMS = _user_dim() + "," + _product_dim()
FACT_CTES = ALL_DIMS + _resolved()

# ---------------------------------------------------------------- raw orders

VALID_ORDERS = f"SELECT * FROM ods_order WHERE {_VALID}"

PARTITION_SCAN = "SELECT * FROM ods_order WHERE dt = '2025-03-01'"

PARSE_ORDER_TIMES = f"""
SELECT order_id, dt, create_time, update_time,
       {_parse('create_time')} AS create_ts, {_parse('update_time')} AS update_ts
FROM ods_order"""

CONFORM_SCHEMA = f"""
SELECT order_id, user_id, product_id, order_amount, order_status,
       {_parse('create_time')} AS create_time, {_parse('update_time')} AS update_time, dt
FROM ods_order"""

SURROGATE_KEY = """
SELECT CAST(row_number() OVER (ORDER BY order_id NULLS FIRST, user_id NULLS FIRST,
         product_id NULLS FIRST, order_amount NULLS FIRST, order_status NULLS FIRST,
         create_time NULLS FIRST, update_time NULLS FIRST, dt NULLS FIRST) AS BIGINT) AS order_sk, *
FROM ods_order"""

DUPLICATE_ORDER_REPORT = """
WITH g AS (SELECT order_id, user_id, product_id, order_amount, order_status, create_time,
                  update_time, dt, count(*) AS n
           FROM ods_order WHERE order_id IS NOT NULL
           GROUP BY ALL)
SELECT order_id, CAST(sum(n) AS BIGINT) AS row_cnt, count(DISTINCT dt) AS dt_cnt,
       min(dt) AS first_dt, max(dt) AS last_dt, CAST(sum(n) - count(*) AS BIGINT) AS exact_repeat_cnt
FROM g GROUP BY order_id HAVING sum(n) > 1"""

# ------------------------------------------------------------------ categories

DIM_CATEGORY = """
WITH c AS (SELECT * FROM ods_category WHERE dt = '2025-03-01')
SELECT c.category_id AS category_sk, c.category_id, c.category_name, c.parent_id,
       coalesce(p.category_name, '无') AS parent_name,
       CAST(CASE WHEN c.parent_id = 0 THEN 1 ELSE 2 END AS TINYINT) AS level
FROM c LEFT JOIN c p ON p.category_id = c.parent_id"""

CATEGORY_PARENT_JOIN = """
SELECT c.dt, c.category_id, c.category_name, c.parent_id, p.category_name AS parent_name
FROM ods_category c LEFT JOIN ods_category p ON p.dt = c.dt AND p.category_id = c.parent_id"""

PRODUCT_CATEGORY_JOIN = """
WITH snap AS (SELECT p.dt, max(c.dt) AS snap FROM (SELECT DISTINCT dt FROM ods_product) p
              JOIN (SELECT DISTINCT dt FROM ods_category) c ON c.dt <= p.dt GROUP BY p.dt)
SELECT p.product_id, p.product_name, p.category_id, p.price, p.brand, p.dt, c.category_name
FROM ods_product p LEFT JOIN snap s ON s.dt = p.dt
LEFT JOIN ods_category c ON c.dt = s.snap AND c.category_id = p.category_id"""

CATEGORY_ANCESTRY = """
WITH RECURSIVE
nodes AS (SELECT category_id AS node, count(*) AS k, min(parent_id) AS parent_id,
                 count(parent_id) AS nn
          FROM (SELECT DISTINCT category_id, parent_id FROM ods_category
                WHERE dt = '2025-03-01' AND category_id IS NOT NULL) GROUP BY category_id),
walk(category_id, cur, trail, status) AS (
  SELECT node, node, [node], NULL::VARCHAR FROM nodes
  UNION ALL
  SELECT w.category_id, n.parent_id, list_append(w.trail, n.parent_id),
    CASE WHEN n.k > 1 THEN 'ambiguous'
         WHEN n.parent_id = 0 THEN 'ok'
         WHEN n.parent_id IS NULL THEN 'broken'
         WHEN n.parent_id NOT IN (SELECT node FROM nodes) THEN 'broken'
         WHEN list_contains(w.trail, n.parent_id) THEN 'cycle' END
  FROM walk w JOIN nodes n ON n.node = w.cur WHERE w.status IS NULL)
SELECT category_id,
  CASE WHEN status = 'ok' THEN trail[length(trail) - 1] END AS root_id,
  CASE WHEN status = 'ok' THEN length(trail) - 1 END AS depth,
  CASE WHEN status = 'ok' THEN array_to_string(list_reverse(trail[1:length(trail) - 1]), '>') END AS path,
  status
FROM walk WHERE status IS NOT NULL"""

# ------------------------------------------------------------------ dimensions

DIM_USER_INITIAL = """
SELECT CAST(row_number() OVER (ORDER BY user_id NULLS FIRST, user_name NULLS FIRST,
         gender NULLS FIRST, city NULLS FIRST, province NULLS FIRST, register_time NULLS FIRST)
         AS BIGINT) AS user_sk,
       user_id, user_name, gender, city, province, register_time,
       '2025-01-01' AS start_date, '9999-12-31' AS end_date, CAST(1 AS TINYINT) AS is_current
FROM ods_user WHERE dt = '2025-01-01'"""

DIM_PRODUCT_INITIAL = """
WITH j AS (SELECT p.product_id, p.product_name, p.category_id,
                  coalesce(c.category_name, '未知') AS category_name, p.brand, p.price
           FROM (SELECT * FROM ods_product WHERE dt = '2025-01-01') p
           LEFT JOIN (SELECT * FROM ods_category WHERE dt = '2025-01-01') c
           ON c.category_id = p.category_id)
SELECT CAST(row_number() OVER (ORDER BY product_id NULLS FIRST, product_name NULLS FIRST,
         category_id NULLS FIRST, category_name NULLS FIRST, brand NULLS FIRST, price NULLS FIRST)
         AS BIGINT) AS product_sk, *,
       '2025-01-01' AS start_date, '9999-12-31' AS end_date, CAST(1 AS TINYINT) AS is_current
FROM j"""

SCD2_HISTORY_USER = _with(_user_dim()) + "SELECT * FROM user_dim"
SCD2_HISTORY_PRODUCT = _with(_product_dim()) + "SELECT * FROM product_dim"
SCD2_MERGE_USER = _with(_user_dim("dt <= '2025-01-08'")) + "SELECT * FROM user_dim"
SCD2_MERGE_PRODUCT = _with(_product_dim("dt <= '2025-01-08'")) + "SELECT * FROM product_dim"
CURRENT_VERSIONS = _with(_user_dim()) + "SELECT * FROM user_dim WHERE is_current = 1"
DIMENSION_AS_OF = _with(_user_dim()) + (
    "SELECT * FROM user_dim WHERE start_date <= '2025-04-01' AND '2025-04-01' <= end_date"
)

SNAPSHOT_CHANGE_LOG = _with(_scd2_ctes("ud", "ods_user", "user_id", _USER_COLS)) + f"""
SELECT dt, user_id, CASE WHEN p_dt IS NULL THEN 'new'
  WHEN {' OR '.join(f'{c} IS DISTINCT FROM p_{c}' for c in _USER_COLS)} THEN 'changed'
  ELSE 'unchanged' END AS change FROM ud_f
UNION ALL
SELECT DISTINCT dt, user_id, 'conflict' FROM ud_c WHERE n > 1"""

# ------------------------------------------------------------------------ fact

USER_KEY_LOOKUP = _with(_user_dim()) + f"""
SELECT o.*, u.user_sk FROM (SELECT * FROM ods_order WHERE {_VALID}) o
JOIN user_dim u ON u.user_id = o.user_id AND u.is_current = 1"""

PRODUCT_KEY_LOOKUP = _with(_product_dim()) + f"""
SELECT o.*, p.product_sk FROM (SELECT * FROM ods_order WHERE {_VALID}) o
JOIN product_dim p ON p.product_id = o.product_id AND p.is_current = 1"""

POINT_IN_TIME_LOOKUP = _with(_user_dim()) + f"""
SELECT o.*, u.user_sk FROM (SELECT * FROM ods_order WHERE {_VALID}) o
LEFT JOIN user_dim u ON u.user_id = o.user_id AND u.start_date <= o.dt AND o.dt <= u.end_date"""

POINT_IN_TIME_FACT = _with(FACT_CTES) + "SELECT * FROM fact"

FACT_ORDER = _with(
    _user_dim("dt <= '2025-03-01'") + "," + _product_dim("dt <= '2025-03-01'")
    + _resolved("dt = '2025-03-01'")
) + "SELECT * FROM fact"

REJECTED_ORDERS = _with(FACT_CTES) + """
SELECT order_id, user_id, product_id, order_amount, order_status, create_time, update_time, dt, reason
FROM resolved WHERE reason IS NOT NULL"""

ORPHAN_ORDER_REPORT = _with(ALL_DIMS) + f"""
SELECT o.dt, count(*) FILTER (WHERE {_VALID.replace('order_', 'o.order_')}) AS valid_rows,
  count(*) FILTER (WHERE {_VALID.replace('order_', 'o.order_')} AND NOT EXISTS (
    SELECT 1 FROM user_dim u WHERE u.user_id = o.user_id AND u.start_date <= o.dt AND o.dt <= u.end_date))
    AS orphan_user_rows,
  count(*) FILTER (WHERE {_VALID.replace('order_', 'o.order_')} AND NOT EXISTS (
    SELECT 1 FROM product_dim p WHERE p.product_id = o.product_id AND p.start_date <= o.dt AND o.dt <= p.end_date))
    AS orphan_product_rows
FROM ods_order o GROUP BY o.dt"""

# ------------------------------------------------------------------- summaries

ORDER_TOTALS = _with(FACT_CTES) + """
SELECT dt, user_sk, count(*) AS order_cnt, CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_amount
FROM fact GROUP BY dt, user_sk"""

STATUS_TOTALS = _with(FACT_CTES) + """
SELECT dt, product_sk, count(*) FILTER (WHERE order_status IN (2,3,4)) AS pay_cnt,
  CAST(coalesce(sum(order_amount) FILTER (WHERE order_status IN (2,3,4)), 0) AS DECIMAL(18,2)) AS pay_amount,
  count(*) FILTER (WHERE order_status = 5) AS cancel_cnt
FROM fact GROUP BY dt, product_sk"""

DISTINCT_BUYERS = _with(FACT_CTES) + """
SELECT dt, product_sk, count(*) AS order_cnt, count(DISTINCT user_sk) AS buyer_cnt
FROM fact GROUP BY dt, product_sk"""

ORDER_TIME_SPAN = _with(FACT_CTES) + """
SELECT dt, user_sk, min(create_time) AS first_time, max(create_time) AS last_time
FROM fact GROUP BY dt, user_sk"""

USER_DAILY_SUMMARY = _with(FACT_CTES + _USER_SUMMARY) + "SELECT * FROM user_summary"

PRODUCT_DAILY_SALES = _with(FACT_CTES) + f"""
SELECT dt, product_sk, count(*) AS order_cnt, CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_amount,
  count(*) FILTER (WHERE order_status IN (2,3,4)) AS pay_cnt,
  CAST(coalesce(sum(order_amount) FILTER (WHERE order_status IN (2,3,4)), 0) AS DECIMAL(18,2)) AS pay_amount,
  count(DISTINCT user_sk) AS buyer_cnt, count(*) FILTER (WHERE order_status = 5) AS cancel_cnt
FROM fact GROUP BY dt, product_sk"""

USER_ORDER_HISTORY = _with(FACT_CTES + _USER_HISTORY) + "SELECT * FROM user_history"

SUMMARY_TOTALS = _with(FACT_CTES + _USER_SUMMARY) + """
SELECT CAST(sum(order_cnt) AS BIGINT) AS order_cnt, CAST(sum(order_amount) AS DECIMAL(18,2)) AS order_amount,
  CAST(sum(pay_cnt) AS BIGINT) AS pay_cnt, CAST(sum(pay_amount) AS DECIMAL(18,2)) AS pay_amount,
  CAST(sum(cancel_cnt) AS BIGINT) AS cancel_cnt FROM user_summary"""

ACTIVE_AND_NEW_USERS = _with(FACT_CTES + _USER_HISTORY) + """
SELECT dt, count(DISTINCT user_sk) AS dau,
  count(DISTINCT CASE WHEN first_order_date = dt THEN user_sk END) AS new_user_cnt
FROM user_history GROUP BY dt"""

KPI_RATIOS = _with(FACT_CTES + _USER_SUMMARY) + f"""
SELECT dt,
  {_ratio('sum(pay_cnt)', 'sum(order_cnt)', 10000, '0.0001', 'DECIMAL(8,4)')} AS pay_rate,
  {_ratio('sum(order_amount) * 100', 'sum(order_cnt)', 1, '0.01', 'DECIMAL(10,2)')} AS avg_order_amount,
  {_ratio('sum(cancel_cnt)', 'sum(order_cnt)', 10000, '0.0001', 'DECIMAL(8,4)')} AS cancel_rate
FROM user_summary GROUP BY dt"""

DAILY_KPI = _with(FACT_CTES + _USER_HISTORY + _kpi("user_history")) + "SELECT * FROM kpi"
DAILY_KPI_AS_WRITTEN = _with(FACT_CTES + _USER_SUMMARY + _kpi("user_summary")) + "SELECT * FROM kpi"

CATEGORY_DAILY_SALES = _with(FACT_CTES) + """,
sales AS (
  SELECT f.dt, p.category_id, min(p.category_name) AS category_name, count(*) AS order_cnt,
    CAST(sum(f.order_amount) AS DECIMAL(18,2)) AS order_amount,
    count(*) FILTER (WHERE f.order_status IN (2,3,4)) AS pay_cnt,
    CAST(coalesce(sum(f.order_amount) FILTER (WHERE f.order_status IN (2,3,4)), 0) AS DECIMAL(18,2)) AS pay_amount,
    count(*) FILTER (WHERE f.order_status = 5) AS cancel_cnt, count(DISTINCT f.user_sk) AS buyer_cnt
  FROM fact f JOIN product_dim p ON p.product_sk = f.product_sk GROUP BY f.dt, p.category_id),
snap AS (SELECT s.dt, max(c.dt) AS snap FROM (SELECT DISTINCT dt FROM sales) s
         JOIN (SELECT DISTINCT dt FROM ods_category) c ON c.dt <= s.dt GROUP BY s.dt),
parents AS (SELECT c.dt, c.category_id, min(coalesce(p.category_name, '无')) AS parent_name
            FROM ods_category c LEFT JOIN ods_category p ON p.dt = c.dt AND p.category_id = c.parent_id
            WHERE c.category_id IS NOT NULL GROUP BY c.dt, c.category_id)
SELECT s.dt, s.category_id, s.category_name, coalesce(pa.parent_name, '无') AS parent_name,
  s.order_cnt, s.order_amount, s.pay_cnt, s.pay_amount, s.cancel_cnt, s.buyer_cnt
FROM sales s LEFT JOIN snap ON snap.dt = s.dt
LEFT JOIN parents pa ON pa.dt = snap.snap AND pa.category_id = s.category_id"""

LAYER_RECONCILIATION = _with(FACT_CTES + _USER_HISTORY + _USER_SUMMARY + _kpi("user_history")) + """,
raw AS (SELECT dt, count(*) AS raw_rows, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows
        FROM resolved GROUP BY dt),
f AS (SELECT dt, count(*) AS fact_rows, sum(order_amount) AS fact_amount FROM fact GROUP BY dt),
us AS (SELECT dt, sum(order_cnt) AS user_cnt, sum(order_amount) AS user_amount FROM user_summary GROUP BY dt),
ps AS (SELECT dt, count(*) AS product_cnt, sum(order_amount) AS product_amount FROM fact GROUP BY dt)
SELECT d.dt, CAST(coalesce(raw.raw_rows, 0) AS BIGINT) AS raw_rows,
  CAST(coalesce(raw.rejected_rows, 0) AS BIGINT) AS rejected_rows,
  CAST(coalesce(f.fact_rows, 0) AS BIGINT) AS fact_rows,
  CAST(coalesce(f.fact_amount, 0) AS DECIMAL(18,2)) AS fact_amount,
  CAST(coalesce(us.user_cnt, 0) AS BIGINT) AS user_cnt,
  CAST(coalesce(us.user_amount, 0) AS DECIMAL(18,2)) AS user_amount,
  CAST(coalesce(ps.product_cnt, 0) AS BIGINT) AS product_cnt,
  CAST(coalesce(ps.product_amount, 0) AS DECIMAL(18,2)) AS product_amount,
  k.order_cnt AS kpi_cnt, k.order_amount AS kpi_amount
FROM days d LEFT JOIN raw ON raw.dt = d.dt LEFT JOIN f ON f.dt = d.dt
LEFT JOIN us ON us.dt = d.dt LEFT JOIN ps ON ps.dt = d.dt LEFT JOIN kpi k ON k.dt = d.dt"""


def _integrity(dim: str, key: str, sk: str, label: str) -> str:
    return f"""
SELECT '{label}' AS dimension, 'not_one_current' AS "check", count(*) AS violations FROM (
  SELECT {key} FROM {dim} GROUP BY {key} HAVING count(*) FILTER (WHERE is_current = 1) <> 1)
UNION ALL SELECT '{label}', 'overlap', count(DISTINCT {key}) FROM (
  SELECT {key}, start_date, max(end_date) OVER (PARTITION BY {key} ORDER BY start_date, {sk}
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM {dim}) WHERE start_date <= prev_end
UNION ALL SELECT '{label}', 'gap', count(DISTINCT {key}) FROM (
  SELECT {key}, start_date, max(end_date) OVER (PARTITION BY {key} ORDER BY start_date, {sk}
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM {dim})
  WHERE prev_end IS NOT NULL AND start_date > strftime(CAST(prev_end AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d')
UNION ALL SELECT '{label}', 'bad_range', count(*) FROM {dim} WHERE end_date < start_date
UNION ALL SELECT '{label}', 'sk_gap', CASE WHEN count(*) = count(DISTINCT {sk}) AND
  coalesce(min({sk}), 1) = 1 AND coalesce(max({sk}), 0) = count(*) THEN 0 ELSE 1 END FROM {dim}"""


SCD2_INTEGRITY_CHECK = _with(ALL_DIMS) + (
    _integrity("user_dim", "user_id", "user_sk", "user") + "\nUNION ALL"
    + _integrity("product_dim", "product_id", "product_sk", "product")
)

QUARANTINE_SUMMARY = _with(FACT_CTES) + """
SELECT dt, reason, count(*) AS row_cnt, CAST(coalesce(sum(order_amount), 0) AS DECIMAL(18,2)) AS amount
FROM resolved WHERE reason IS NOT NULL GROUP BY dt, reason"""

REFERENCE_SQL = {
    "valid_orders": VALID_ORDERS,
    "partition_scan": PARTITION_SCAN,
    "parse_order_times": PARSE_ORDER_TIMES,
    "conform_schema": CONFORM_SCHEMA,
    "surrogate_key": SURROGATE_KEY,
    "duplicate_order_report": DUPLICATE_ORDER_REPORT,
    "dim_category": DIM_CATEGORY,
    "category_parent_join": CATEGORY_PARENT_JOIN,
    "product_category_join": PRODUCT_CATEGORY_JOIN,
    "category_ancestry": CATEGORY_ANCESTRY,
    "dim_user_initial": DIM_USER_INITIAL,
    "dim_product_initial": DIM_PRODUCT_INITIAL,
    "scd2_history_user": SCD2_HISTORY_USER,
    "scd2_history_product": SCD2_HISTORY_PRODUCT,
    "scd2_merge_user": SCD2_MERGE_USER,
    "scd2_merge_product": SCD2_MERGE_PRODUCT,
    "current_versions": CURRENT_VERSIONS,
    "dimension_as_of": DIMENSION_AS_OF,
    "snapshot_change_log": SNAPSHOT_CHANGE_LOG,
    "user_key_lookup": USER_KEY_LOOKUP,
    "product_key_lookup": PRODUCT_KEY_LOOKUP,
    "point_in_time_lookup": POINT_IN_TIME_LOOKUP,
    "point_in_time_fact": POINT_IN_TIME_FACT,
    "fact_order": FACT_ORDER,
    "rejected_orders": REJECTED_ORDERS,
    "orphan_order_report": ORPHAN_ORDER_REPORT,
    "order_totals": ORDER_TOTALS,
    "status_totals": STATUS_TOTALS,
    "distinct_buyers": DISTINCT_BUYERS,
    "order_time_span": ORDER_TIME_SPAN,
    "user_daily_summary": USER_DAILY_SUMMARY,
    "product_daily_sales": PRODUCT_DAILY_SALES,
    "user_order_history": USER_ORDER_HISTORY,
    "summary_totals": SUMMARY_TOTALS,
    "active_and_new_users": ACTIVE_AND_NEW_USERS,
    "kpi_ratios": KPI_RATIOS,
    "daily_kpi": DAILY_KPI,
    "daily_kpi_as_written": DAILY_KPI_AS_WRITTEN,
    "category_daily_sales": CATEGORY_DAILY_SALES,
    "layer_reconciliation": LAYER_RECONCILIATION,
    "scd2_integrity_check": SCD2_INTEGRITY_CHECK,
    "quarantine_summary": QUARANTINE_SUMMARY,
}
