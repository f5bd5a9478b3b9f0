"""Building blocks of the reference SQL (DuckDB dialect) that the tests compare the Spark jobs
with. They restate the rules independently, in join form, over views named after the raw
tables (``app_users``, ``core_transactions``, ``remittances``)."""

from __future__ import annotations

# Accepted sign-up time texts (same shapes as the Spark rule, restated for DuckDB).
TIME_TEXT_RE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?$"


def parsed_time_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_matches({col}, '{TIME_TEXT_RE}') "
        f"THEN TRY_CAST(regexp_replace({col}, 'Z$', '') AS TIMESTAMP) END"
    )


def amount_ok_sql(col: str) -> str:
    return f"({col} IS NULL OR TRY_CAST({col} AS DECIMAL(38,9)) IS NOT NULL)"


def half_up_ratio_sql(num: str, den: str) -> str:
    """Exact ``num / den`` rounded half-up to nine places, as DECIMAL(38,9), for num >= 0 and
    den > 0; NULL when den is 0. Integer arithmetic only, so no floating-point rounding."""
    q = f"((2 * CAST({num} AS HUGEINT) * 1000000000 + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT)))"
    return (
        f"CASE WHEN {den} <> 0 THEN CAST(CAST({q} // 1000000000 AS VARCHAR) || '.' || "
        f"lpad(CAST({q} % 1000000000 AS VARCHAR), 9, '0') AS DECIMAL(38,9)) END"
    )


VALID_USERS_CTE = f"""
valid_users AS (
  SELECT _id AS id, firstName AS first_name, {parsed_time_sql('createdAt')} AS created_at
  FROM app_users
  WHERE _id IS NOT NULL AND (createdAt IS NULL OR {parsed_time_sql('createdAt')} IS NOT NULL)
)"""

VALID_TX_CTE = f"""
valid_tx AS (
  SELECT * FROM core_transactions
  WHERE id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL
    AND {amount_ok_sql('amount_dst')} AND {amount_ok_sql('amount_dst_usd')}
    AND {amount_ok_sql('amount_src')} AND {amount_ok_sql('amount_src_usd')}
)"""

ROUTE_CASE = """CASE
    WHEN lower(asset_src) = 'cop' AND lower(asset_dst) = 'usdv' THEN 'cash_in'
    WHEN lower(asset_src) = 'usdv' AND lower(asset_dst) = 'ves' THEN 'cash_out'
    WHEN lower(asset_src) = 'usdv' AND lower(asset_dst) = 'usdv' THEN 'p2p'
  END"""

ROUTED_TX_CTE = f"""
routed_tx AS (
  SELECT *, {ROUTE_CASE} AS transaction_type FROM valid_tx
)"""

USER_IDS_CTE = """
user_ids AS (SELECT DISTINCT id FROM valid_users)"""

# One row per valid, routed ledger row: product, owner and activity date.
TX_SERIES_CTE = f"""
tx_series AS (
  SELECT r.transaction_type AS product,
         CASE WHEN u.id IS NOT NULL THEN r.id2 ELSE r.user_id END AS usr,
         CAST(r.created_at AS DATE) AS date
  FROM routed_tx r LEFT JOIN user_ids u ON r.id2 = u.id
  WHERE r.transaction_type IS NOT NULL
)"""

VALID_REM_CTE = """
valid_rem AS (
  SELECT * FROM remittances WHERE id <> 0 AND v IS NOT NULL AND v1 IS NOT NULL
)"""

REM_SERIES_CTE = """
rem_series AS (
  SELECT 'remittances' AS product, created_by_user AS usr, CAST(created_at AS DATE) AS date
  FROM valid_rem WHERE created_at IS NOT NULL
)"""

TX_WITH = "WITH " + ",".join([VALID_USERS_CTE, VALID_TX_CTE, ROUTED_TX_CTE, USER_IDS_CTE, TX_SERIES_CTE])
ALL_WITH = TX_WITH + "," + VALID_REM_CTE + "," + REM_SERIES_CTE + """,
all_series AS (SELECT * FROM tx_series UNION ALL SELECT * FROM rem_series)"""


def retention_sql(series: str, product_filter: str = "TRUE") -> str:
    """CTE text ``…, retention AS (...)`` of the as-coded series of ``series`` rows, in join form:
    first-seen dates, totals and new users joined on date, then the previous active total."""
    return f""",
fs AS (SELECT product, usr, min(date) AS first_date FROM {series} WHERE {product_filter} GROUP BY ALL),
totals AS (SELECT product, date, count(*) AS total_users FROM {series} WHERE {product_filter} GROUP BY ALL),
news AS (SELECT product, first_date AS date, count(*) AS n FROM fs GROUP BY ALL),
daily AS (
  SELECT t.product, t.date, greatest(coalesce(n.n, 0), 1) AS new_users, t.total_users
  FROM totals t LEFT JOIN news n ON t.product = n.product AND t.date = n.date
),
prev AS (
  SELECT *, lag(total_users, 1, 0) OVER (PARTITION BY product ORDER BY date) AS prev_total_users
  FROM daily
),
retention AS (
  SELECT product, date, CAST(new_users AS INTEGER) AS new_users,
         CAST(total_users AS INTEGER) AS total_users,
         CAST(prev_total_users AS INTEGER) AS prev_total_users,
         {half_up_ratio_sql('total_users - new_users', 'prev_total_users')} AS retention_rate
  FROM prev WHERE prev_total_users <> 0
)"""
