"""Daily retention jobs per product, their building blocks, and the results tables.

Products are the three ledger routes (cash_in, cash_out, p2p), computed together in one scan
with the product as a grouping column, and remittances, whose user is the creating user. Each
series is typed by the results schema (32-bit counts, decimal rate, no NULLs; a violation fails
the job) before it is written.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom import payments
from ledgerloom.operators.contracts import enforce
from ledgerloom.operators.incremental import RetentionState
from ledgerloom.operators.retention import (
    AS_CODED,
    DOCUMENTED,
    RETENTION_COLUMNS,
    RETENTION_SCHEMA,
    calendar_users,
    daily_metrics,
    daily_retention,
    first_seen,
    previous_total,
    user_days,
)
from ledgerloom.operators.versions import latest_versions
from ledgerloom.plans import model
from ledgerloom.plans.shared_sql import ALL_WITH, TX_WITH, half_up_ratio_sql, retention_sql
from ledgerloom.session import new_workspace, today_utc
from ledgerloom.sources.warehouse import read_table, replace_partitions

BY_PRODUCT = ("product",)


def results_table(results_dir: str, product: str) -> str:
    """Folder of a product's results table, whose series are partitioned by load date."""
    return os.path.join(results_dir, f"product={product}")


def typed_series(series: DataFrame, by: Sequence[str] = BY_PRODUCT) -> DataFrame:
    """The results schema imposed on a series, keeping the grouping columns in front."""
    schema = T.StructType(
        [T.StructField(b, series.schema[b].dataType, False) for b in by]
        + list(RETENTION_SCHEMA.fields)
    )
    return enforce(series.select(*by, *RETENTION_COLUMNS), schema)


def write_results(series: DataFrame, results_dir: str, products: Sequence[str], load_date: str | None = None) -> dict[str, int]:
    """Write each product's series to its results table in one pass. A series is added to those of other
    load dates and takes the place of that of its own; tables of other products stay untouched."""
    load_date = load_date or today_utc()
    rows = series.where(F.col("product").isin(*products)).withColumn("load_date", F.lit(load_date).cast("date"))
    folders = {f"product={p}/load_date={load_date}": F.col("product") == p for p in products}
    found = replace_partitions(rows.select("product", "load_date", *RETENTION_COLUMNS), results_dir, ("product", "load_date"), folders)
    return dict(zip(products, (found[folder] for folder in folders), strict=True))


def stored_table_retention(
    spark: SparkSession, table: str, product: str, results_dir: str, state: str, load_date: str, user: str = "user_id"
) -> dict[str, int]:
    """Take a load of a stored table into the retention of ``product`` and append the series to its results table.

    ``table`` is the name of a view or table that loads fill, ``user`` its column with the user. Of it, only
    the rows of ``load_date`` are read; what earlier loads held is in the folder ``state``."""
    rows = spark.table(table).where(F.col("load_date") == F.lit(load_date).cast("date")).withColumn("product", F.lit(product))
    kept = RetentionState(spark, os.path.join(state, product))
    kept.add(user_days(rows, user, "created_at", BY_PRODUCT), load_date, counted=True)
    return write_results(typed_series(kept.series()), results_dir, (product,), load_date)


# --- series ----------------------------------------------------------------------------------


def transaction_series(src: model.Sources, mode: str = AS_CODED) -> DataFrame:
    return typed_series(daily_retention(model.transaction_user_days(src), BY_PRODUCT, mode))


def remittance_series(src: model.Sources, mode: str = AS_CODED) -> DataFrame:
    days = model.remittance_user_days(src, include_null_user=(mode == AS_CODED))
    return typed_series(daily_retention(days, BY_PRODUCT, mode))


def all_product_series(src: model.Sources, mode: str = AS_CODED) -> DataFrame:
    return typed_series(daily_retention(model.all_user_days(src), BY_PRODUCT, mode))


def _run_and_store(spark: SparkSession, series: DataFrame, products: Sequence[str], name: str) -> DataFrame:
    """Store the series in new results tables and return the stored rows."""
    results = os.path.join(new_workspace(spark, name), "results")
    write_results(series, results, products)
    return read_table(spark, results).select(*BY_PRODUCT, *RETENTION_COLUMNS)


# --- jobs ------------------------------------------------------------------------------------


def transaction_retention_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily retention of cash_in, cash_out and p2p, appended to their results tables."""
    src = model.Sources(spark, source_dir)
    return _run_and_store(spark, transaction_series(src), payments.TRANSACTION_TYPES, "transaction-retention")


def _one_product(spark: SparkSession, source_dir: str, product: str) -> DataFrame:
    src = model.Sources(spark, source_dir)
    series = transaction_series(src).where(F.col("product") == product)
    out = _run_and_store(spark, series, (product,), f"{product}-retention")
    return out.select(*RETENTION_COLUMNS)


def cash_in_retention_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily retention of cash_in alone, appended to its results table."""
    return _one_product(spark, source_dir, "cash_in")


def cash_out_retention_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily retention of cash_out alone, appended to its results table."""
    return _one_product(spark, source_dir, "cash_out")


def p2p_retention_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily retention of p2p alone, appended to its results table."""
    return _one_product(spark, source_dir, "p2p")


def remittance_retention_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily retention of remittance creators, appended to the remittance results table."""
    src = model.Sources(spark, source_dir)
    out = _run_and_store(spark, remittance_series(src), ("remittances",), "remittance-retention")
    return out.select(*RETENTION_COLUMNS)


def retention_all_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four series in one run, each written to its results table."""
    src = model.Sources(spark, source_dir)
    return _run_and_store(spark, all_product_series(src), payments.PRODUCTS, "retention-all")


def retention_results_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the four-product retention twice into the same results tables, replacing each
    product's rows, and count the stored rows per (product, date)."""
    src = model.Sources(spark, source_dir)
    results = os.path.join(new_workspace(spark, "retention-rerun"), "results")
    for _ in range(2):
        write_results(all_product_series(src), results, payments.PRODUCTS)
    return read_table(spark, results).groupBy("product", "date").agg(F.count(F.lit(1)).alias("stored_rows"))


def retention_daily_documented(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention as documented: distinct users over every calendar day, per ledger product."""
    return transaction_series(model.Sources(spark, source_dir), DOCUMENTED)


def remittance_retention_documented(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documented retention of remittance creators (NULL creators ignored)."""
    return remittance_series(model.Sources(spark, source_dir), DOCUMENTED).select(*RETENTION_COLUMNS)


def retention_on_current_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger retention over the latest version of each transaction instead of every exported
    row version."""
    src = model.Sources(spark, source_dir)
    current = latest_versions(src.transactions.select(*payments.ACTIVITY_COLUMNS), "id", "updated_at")
    days = model.transaction_user_days(src, raw=current)
    return typed_series(daily_retention(days, BY_PRODUCT, AS_CODED))


def enforce_retention_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """The remittance series with the results schema imposed; a NULL or an overflowing count
    fails the job."""
    return remittance_series(model.Sources(spark, source_dir)).select(*RETENTION_COLUMNS)


# --- building blocks -------------------------------------------------------------------------


def user_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each owner's first activity date per ledger product (not the sign-up date)."""
    days = model.transaction_user_days(model.Sources(spark, source_dir))
    return first_seen(days, BY_PRODUCT)


def active_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct activity dates per ledger product."""
    return model.transaction_days(model.Sources(spark, source_dir)).select("product", "date")


def daily_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per ledger product and date (what the retention job calls total_users)."""
    return model.transaction_days(model.Sources(spark, source_dir)).withColumnRenamed("n", "total_users")


def daily_metrics_joined(spark: SparkSession, source_dir: str) -> DataFrame:
    """New (floored at one) and total counts per ledger product and active date."""
    days = model.transaction_user_days(model.Sources(spark, source_dir))
    return daily_metrics(days, BY_PRODUCT, AS_CODED)


def daily_new_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Users first seen per ledger product and active date, floored at one."""
    return daily_metrics_joined(spark, source_dir).select("product", "date", "new_users")


def previous_total_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row total of the previous active date per ledger product, 0 on the first."""
    return previous_total(daily_totals(spark, source_dir), BY_PRODUCT)


def daily_distinct_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct owners per ledger product and active date."""
    days = model.transaction_user_days(model.Sources(spark, source_dir))
    return days.groupBy("product", "date").agg(F.count(F.lit(1)).alias("users"))


def calendar_daily_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct and first-seen owners for every calendar date of each ledger product."""
    days = model.transaction_user_days(model.Sources(spark, source_dir))
    return calendar_users(days, BY_PRODUCT)


def remittance_daily_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Totals, new creators and previous totals per remittance activity date (first included)."""
    days = model.remittance_user_days(model.Sources(spark, source_dir))
    daily = daily_metrics(days, BY_PRODUCT, AS_CODED)
    return previous_total(daily, BY_PRODUCT).select("date", "new_users", "total_users", "prev_total_users")


def first_seen_across_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, the first activity date in each of the four products, side by side."""
    src = model.Sources(spark, source_dir)
    days = model.transaction_user_days(src).unionByName(
        model.remittance_user_days(src, include_null_user=False)
    )
    pivoted = days.groupBy("user").pivot("product", list(payments.PRODUCTS)).agg(F.min("date"))
    return pivoted.select("user", *[F.col(p).alias(f"{p}_first") for p in payments.PRODUCTS])


def approx_daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct active users per product and date (HyperLogLog++, 1% relative
    standard error). Ledger rows are counted per owner and date before the owner is looked up, and
    the sketches merge map-side."""
    src = model.Sources(spark, source_dir)
    tx = model.transaction_activity(src).select("product", "date", "user")
    rem = (
        model.remittances_valid(src.remittances)
        .where(F.col("created_at").isNotNull() & F.col("created_by_user").isNotNull())
        .select(F.lit("remittances").alias("product"), F.to_date("created_at").alias("date"),
                F.col("created_by_user").alias("user"))
    )
    return (
        tx.unionByName(rem)
        .groupBy("product", "date")
        .agg(F.approx_count_distinct("user", 0.01).cast("double").alias("approx_users"))
    )


# --- reference SQL ---------------------------------------------------------------------------

TRANSACTION_RETENTION_SQL = (
    TX_WITH + retention_sql("tx_series") + "\nSELECT * FROM retention"
)

ALL_PRODUCTS_RETENTION_SQL = ALL_WITH + retention_sql("all_series") + "\nSELECT * FROM retention"


def _one_product_sql(product: str) -> str:
    return (
        TX_WITH
        + retention_sql("tx_series", f"product = '{product}'")
        + "\nSELECT date, new_users, total_users, prev_total_users, retention_rate FROM retention"
    )


CASH_IN_RETENTION_SQL = _one_product_sql("cash_in")
CASH_OUT_RETENTION_SQL = _one_product_sql("cash_out")
P2P_RETENTION_SQL = _one_product_sql("p2p")

REMITTANCE_RETENTION_SQL = (
    ALL_WITH
    + retention_sql("rem_series")
    + "\nSELECT date, new_users, total_users, prev_total_users, retention_rate FROM retention"
)

RETENTION_RERUN_SQL = (
    ALL_WITH + retention_sql("all_series") + "\nSELECT product, date, CAST(1 AS BIGINT) AS stored_rows FROM retention"
)

USER_FIRST_SEEN_SQL = TX_WITH + "\nSELECT product, usr AS user, min(date) AS first_date FROM tx_series GROUP BY ALL"

ACTIVE_DATES_SQL = TX_WITH + "\nSELECT DISTINCT product, date FROM tx_series"

DAILY_TOTALS_SQL = TX_WITH + "\nSELECT product, date, count(*) AS total_users FROM tx_series GROUP BY ALL"

DAILY_METRICS_SQL = (
    TX_WITH
    + retention_sql("tx_series")
    + "\nSELECT product, date, CAST(new_users AS BIGINT) AS new_users, total_users FROM daily"
)

DAILY_NEW_USERS_SQL = (
    TX_WITH + retention_sql("tx_series") + "\nSELECT product, date, CAST(new_users AS BIGINT) AS new_users FROM daily"
)

PREVIOUS_TOTAL_SQL = (
    TX_WITH + retention_sql("tx_series") + "\nSELECT product, date, total_users, prev_total_users FROM prev"
)

DAILY_DISTINCT_USERS_SQL = (
    TX_WITH + "\nSELECT product, date, count(DISTINCT usr) AS users FROM tx_series GROUP BY ALL"
)

REMITTANCE_DAILY_METRICS_SQL = (
    ALL_WITH
    + retention_sql("rem_series")
    + "\nSELECT date, CAST(new_users AS BIGINT) AS new_users, total_users, prev_total_users FROM prev"
)

ON_CURRENT_STATE_SQL = TRANSACTION_RETENTION_SQL.replace(
    "SELECT * FROM core_transactions\n",
    "SELECT * FROM (SELECT * FROM core_transactions QUALIFY row_number() OVER "
    "(PARTITION BY id ORDER BY updated_at DESC) = 1) AS latest\n",
)

ENFORCED_REMITTANCE_SERIES_SQL = REMITTANCE_RETENTION_SQL


def _documented_sql(series: str, users_filter: str = "TRUE") -> str:
    return f""",
s AS (SELECT DISTINCT product, usr, date FROM {series} WHERE {users_filter}),
fs AS (SELECT product, usr, min(date) AS first_date FROM s GROUP BY ALL),
bounds AS (SELECT product, min(date) AS lo, max(date) AS hi FROM s GROUP BY ALL),
cal AS (SELECT product, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM bounds),
tot AS (SELECT product, date, count(*) AS users FROM s GROUP BY ALL),
nw AS (SELECT product, first_date AS date, count(*) AS new_users FROM fs GROUP BY ALL),
filled AS (
  SELECT c.product, c.date, coalesce(t.users, 0) AS users, coalesce(n.new_users, 0) AS new_users
  FROM cal c LEFT JOIN tot t ON c.product = t.product AND c.date = t.date
             LEFT JOIN nw n ON c.product = n.product AND c.date = n.date
),
prevd AS (
  SELECT *, lag(users, 1, 0) OVER (PARTITION BY product ORDER BY date) AS prev_users FROM filled
)"""


CALENDAR_DAILY_USERS_SQL = (
    TX_WITH + _documented_sql("tx_series") + "\nSELECT product, date, users, new_users FROM filled"
)

DOCUMENTED_RETENTION_SQL = (
    TX_WITH
    + _documented_sql("tx_series")
    + f"""
SELECT product, date, CAST(new_users AS INTEGER) AS new_users, CAST(users AS INTEGER) AS total_users,
       CAST(prev_users AS INTEGER) AS prev_total_users,
       {half_up_ratio_sql('users - new_users', 'prev_users')} AS retention_rate
FROM prevd WHERE prev_users <> 0"""
)

REMITTANCE_DOCUMENTED_SQL = (
    ALL_WITH
    + _documented_sql("rem_series", "usr IS NOT NULL")
    + f"""
SELECT date, CAST(new_users AS INTEGER) AS new_users, CAST(users AS INTEGER) AS total_users,
       CAST(prev_users AS INTEGER) AS prev_total_users,
       {half_up_ratio_sql('users - new_users', 'prev_users')} AS retention_rate
FROM prevd WHERE prev_users <> 0"""
)

FIRST_SEEN_ACROSS_PRODUCTS_SQL = (
    ALL_WITH
    + """
SELECT usr AS user,
       min(date) FILTER (WHERE product = 'cash_in') AS cash_in_first,
       min(date) FILTER (WHERE product = 'cash_out') AS cash_out_first,
       min(date) FILTER (WHERE product = 'p2p') AS p2p_first,
       min(date) FILTER (WHERE product = 'remittances') AS remittances_first
FROM all_series WHERE usr IS NOT NULL GROUP BY usr"""
)
