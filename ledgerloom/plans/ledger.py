"""Ledger and remittance lookups, routing and export housekeeping.

Row-level lookups use the lookup join; counting outputs pre-aggregate by key
first and match only the aggregated rows against the users.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import payments
from ledgerloom.functions.columns import normalize_currency_code
from ledgerloom.operators.lookup import key_matches, lookup_roles, stacked_keys
from ledgerloom.operators.routing import route_column, with_all_values
from ledgerloom.operators.versions import duplicate_keys, latest_versions, unseen_versions, version_spans
from ledgerloom.plans import model
from ledgerloom.plans.shared_sql import (
    ROUTE_CASE,
    TX_WITH,
    VALID_REM_CTE,
    VALID_TX_CTE,
    VALID_USERS_CTE,
)
from ledgerloom.session import new_workspace
from ledgerloom.sources.warehouse import read_table

ENRICHED_TX_COLUMNS = ("id", "id2", "updated_at", "user_id", "user_first_name", "user_created_at", "matched")


def dedupe_users_first_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """The users lookup side: valid users, one row per id."""
    return model.users_valid(model.Sources(spark, source_dir).users)


def enrich_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid ledger rows with the owner's details attached by a left lookup of ``id2``."""
    src = model.Sources(spark, source_dir)
    tx = model.transactions_valid(src.transactions).select("id", "id2", "updated_at", "user_id")
    out = model.transactions_enriched(tx, model.users_valid(src.users), matched="matched")
    return out.select(*ENRICHED_TX_COLUMNS)


def with_role_details(rem: DataFrame, src: model.Sources) -> DataFrame:
    """Remittances with ``<role>_id``, ``<role>_first_name`` and ``<role>_created_at`` for the four
    users they name. Only ids and roles are shuffled to the users; the payload moves once."""
    return lookup_roles(rem, model.users_valid(src.users), payments.REMITTANCE_ROLES, "id", row_id="id", right_unique=True)


def remittance_roles(src: model.Sources) -> DataFrame:
    """Valid remittance ids with the details of the four users each names."""
    rem = model.remittances_valid(src.remittances).select("id", *payments.REMITTANCE_ROLES)
    return with_role_details(rem, src).drop(*payments.REMITTANCE_ROLES)


def enrich_remittances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Creator, customer, teller and processor details of each valid remittance."""
    return remittance_roles(model.Sources(spark, source_dir))


def remittance_role_match_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per role: valid remittances, those naming a user, and those whose user exists. Rows are
    counted per role and user first, so a busy processor is one row when users are matched."""
    src = model.Sources(spark, source_dir)
    rem = model.remittances_valid(src.remittances).select(*payments.REMITTANCE_ROLES)
    counts = stacked_keys(rem, payments.REMITTANCE_ROLES).groupBy("role", "key").agg(F.count(F.lit(1)).alias("n"))
    flagged = key_matches(counts, model.valid_user_ids(src.users), "key", "id", "matched")
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("long"))
    found = flagged.groupBy("role").agg(
        F.sum("n").alias("rows"),
        total(F.col("key").isNotNull()).alias("non_null"),
        total(F.col("matched")).alias("matched"),
    )
    return with_all_values(found, "role", payments.REMITTANCE_ROLES)


def orphan_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid ledger rows whose owner id is no valid user's id."""
    src = model.Sources(spark, source_dir)
    tx = model.transactions_valid(src.transactions).select("id", "id2", "user_id", "created_at")
    flagged = key_matches(tx, model.valid_user_ids(src.users), "id2", "id", "matched")
    return flagged.where(~F.col("matched")).select("id", "id2", "user_id", "created_at")


def route_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every valid ledger row with its route (NULL when unrouted)."""
    routed = model.transactions_routed(model.Sources(spark, source_dir).transactions)
    return routed.select("id", "updated_at", "asset_src", "asset_dst", "transaction_type")


def route_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rows and distinct ids per route, unrouted included (NULL type)."""
    routed = model.transactions_routed(model.Sources(spark, source_dir).transactions)
    counts = routed.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")
    )
    return with_all_values(counts, "transaction_type", (*payments.TRANSACTION_TYPES, None))


def unrouted_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid rows no route takes, which the load drops, kept for review."""
    routed = model.transactions_routed(model.Sources(spark, source_dir).transactions)
    return routed.where(F.col("transaction_type").isNull()).select("id", "updated_at", "asset_src", "asset_dst")


def transaction_match_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route, valid rows and those whose owner is a valid user. Rows are first counted per
    (route, id2), so only one row per owner and route is matched."""
    src = model.Sources(spark, source_dir)
    per_owner = (
        model.transactions_routed(src.transactions)
        .groupBy("transaction_type", "id2")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    flagged = key_matches(per_owner, model.valid_user_ids(src.users), "id2", "id", "matched")
    found = flagged.groupBy("transaction_type").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("matched"), F.col("n"))), F.lit(0)).cast("bigint").alias("matched"),
    )
    return with_all_values(found, "transaction_type", (*payments.TRANSACTION_TYPES, None))


def currency_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All ledger rows per normalized currency pair, with the route the pair takes."""
    tx = model.Sources(spark, source_dir).transactions
    pairs = tx.groupBy(
        normalize_currency_code("asset_src").alias("asset_src"),
        normalize_currency_code("asset_dst").alias("asset_dst"),
    ).agg(F.count(F.lit(1)).alias("rows"))
    return pairs.withColumn(
        "transaction_type", route_column(F.col("asset_src"), F.col("asset_dst"), payments.ROUTES)
    )


def export_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids exported more than once: row copies and distinct versions."""
    return duplicate_keys(model.Sources(spark, source_dir).transactions, "id", "updated_at")


def late_arriving_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per activity date: rows, rows synced 24 hours or more after they happened, and the
    largest whole-day delay."""
    tx = model.Sources(spark, source_dir).transactions
    timed = tx.where(F.col("created_at").isNotNull() & F.col("sync_date").isNotNull())
    delay_us = F.expr("timestampdiff(MICROSECOND, created_at, sync_date)")
    day_us = 86_400_000_000
    return timed.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us >= F.lit(day_us)).alias("late_rows"),
        F.max(F.floor(delay_us / F.lit(day_us))).cast("int").alias("max_delay_days"),
    )


def add_versions(spark: SparkSession, table: str, incoming: DataFrame, mostly_new: bool = False) -> DataFrame:
    """Append the row versions that the table at ``table`` lacks, and return the table. A load thus
    writes what is new in it, and the same rows again, in any order or split, change nothing.

    A load that is ``mostly_new`` is read once, instead of first looking for the versions that are new."""
    def store(names: DataFrame) -> DataFrame:
        folder = new_workspace(spark, "new-versions")
        names.write.parquet(folder)
        return read_table(spark, folder)

    unseen_versions(read_table(spark, table), incoming, store=None if mostly_new else store).write.mode("append").parquet(table)
    return read_table(spark, table)


def upsert_transactions_latest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the ledger export into a table of row versions (twice, to show that a repeated export
    changes nothing) and return its current state: the latest version of each transaction."""
    tx = model.Sources(spark, source_dir).transactions
    table = os.path.join(new_workspace(spark, "current-state"), "transactions")
    add_versions(spark, table, tx)
    return latest_versions(add_versions(spark, table, tx)).select(*tx.columns)


def transaction_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each ledger transaction with the time span in which it was current.

    Rows that reached the replica late are loaded first, so older versions arrive after newer ones."""
    tx = model.Sources(spark, source_dir).transactions
    table = os.path.join(new_workspace(spark, "history"), "transactions")
    late = F.coalesce(F.col("sync_date") > F.col("updated_at"), F.lit(False))
    add_versions(spark, table, tx.where(late))
    return version_spans(add_versions(spark, table, tx.where(~late), mostly_new=True)).select(*tx.columns, "version", "valid_to", "is_current")


# --- reference SQL ---------------------------------------------------------------------------

_WITH_USERS = "WITH " + VALID_USERS_CTE
_TX_BASE = "WITH " + ",".join([VALID_USERS_CTE, VALID_TX_CTE])

DEDUPE_USERS_SQL = (
    _WITH_USERS
    + """
SELECT id, first_name, created_at FROM valid_users
QUALIFY row_number() OVER (PARTITION BY id ORDER BY first_name ASC NULLS LAST, created_at ASC NULLS LAST) = 1"""
)

ENRICH_TRANSACTIONS_SQL = (
    _TX_BASE
    + """
SELECT t.id, t.id2, t.updated_at,
       CASE WHEN u.id IS NOT NULL THEN u.id ELSE t.user_id END AS user_id,
       u.first_name AS user_first_name, u.created_at AS user_created_at,
       u.id IS NOT NULL AS matched
FROM valid_tx t LEFT JOIN valid_users u ON t.id2 = u.id"""
)

ENRICH_REMITTANCES_SQL = (
    "WITH "
    + VALID_USERS_CTE
    + ","
    + VALID_REM_CTE
    + """
SELECT r.id,
       a.id AS created_by_user_id, a.first_name AS created_by_user_first_name, a.created_at AS created_by_user_created_at,
       b.id AS customer_id, b.first_name AS customer_first_name, b.created_at AS customer_created_at,
       c.id AS teller_id, c.first_name AS teller_first_name, c.created_at AS teller_created_at,
       d.id AS user_processor_id, d.first_name AS user_processor_first_name, d.created_at AS user_processor_created_at
FROM valid_rem r
LEFT JOIN valid_users a ON r.created_by_user = a.id
LEFT JOIN valid_users b ON r.customer = b.id
LEFT JOIN valid_users c ON r.teller = c.id
LEFT JOIN valid_users d ON r.user_processor = d.id"""
)

ROLE_MATCH_COUNTS_SQL = (
    "WITH "
    + VALID_USERS_CTE
    + ","
    + VALID_REM_CTE
    + """,
stacked AS (
  SELECT 'created_by_user' AS role, created_by_user AS k FROM valid_rem UNION ALL
  SELECT 'customer', customer FROM valid_rem UNION ALL
  SELECT 'teller', teller FROM valid_rem UNION ALL
  SELECT 'user_processor', user_processor FROM valid_rem
)
SELECT role, count(*) AS rows, count(k) AS non_null,
       count(*) FILTER (WHERE k IN (SELECT id FROM valid_users)) AS matched
FROM stacked GROUP BY role"""
)

ORPHAN_TRANSACTIONS_SQL = (
    _TX_BASE
    + """
SELECT id, id2, user_id, created_at FROM valid_tx
WHERE id2 NOT IN (SELECT id FROM valid_users)"""
)

ROUTE_TRANSACTIONS_SQL = (
    "WITH " + VALID_TX_CTE + f"\nSELECT id, updated_at, asset_src, asset_dst, {ROUTE_CASE} AS transaction_type FROM valid_tx"
)

ROUTE_COUNTS_SQL = (
    "WITH "
    + VALID_TX_CTE
    + f"""
SELECT {ROUTE_CASE} AS transaction_type, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM valid_tx GROUP BY 1"""
)

UNROUTED_TRANSACTIONS_SQL = (
    "WITH " + VALID_TX_CTE + f"\nSELECT id, updated_at, asset_src, asset_dst FROM valid_tx WHERE ({ROUTE_CASE}) IS NULL"
)

TRANSACTION_MATCH_COUNTS_SQL = (
    TX_WITH
    + """
SELECT transaction_type, count(*) AS rows,
       count(*) FILTER (WHERE id2 IN (SELECT id FROM user_ids)) AS matched
FROM routed_tx GROUP BY transaction_type"""
)

CURRENCY_PAIR_COUNTS_SQL = """
WITH p AS (
  SELECT lower(nullif(asset_src, '')) AS asset_src, lower(nullif(asset_dst, '')) AS asset_dst
  FROM core_transactions
)
SELECT asset_src, asset_dst, count(*) AS rows,
  CASE WHEN asset_src = 'cop' AND asset_dst = 'usdv' THEN 'cash_in'
       WHEN asset_src = 'usdv' AND asset_dst = 'ves' THEN 'cash_out'
       WHEN asset_src = 'usdv' AND asset_dst = 'usdv' THEN 'p2p' END AS transaction_type
FROM p GROUP BY asset_src, asset_dst"""

EXPORT_DUPLICATE_ROWS_SQL = """
SELECT id, count(*) AS copies, count(DISTINCT updated_at) AS versions
FROM core_transactions GROUP BY id HAVING count(*) > 1"""

LATE_ARRIVING_SQL = """
SELECT CAST(created_at AS DATE) AS date, count(*) AS rows,
       count(*) FILTER (WHERE sync_date >= created_at + INTERVAL 24 HOUR) AS late_rows,
       CAST(max(floor(date_diff('microsecond', created_at, sync_date) / 86400000000)) AS INTEGER) AS max_delay_days
FROM core_transactions WHERE created_at IS NOT NULL AND sync_date IS NOT NULL
GROUP BY 1"""

TRANSACTION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT ON (id, updated_at) * FROM core_transactions)
SELECT *, CAST(row_number() OVER w AS INTEGER) AS version, lead(updated_at) OVER w AS valid_to,
       lead(id) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at NULLS FIRST)"""

UPSERT_LATEST_SQL = """
SELECT * FROM core_transactions
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1"""
