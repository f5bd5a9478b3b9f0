"""Data-quality jobs: normalization, coercion, validation splits, error tables, reject counts,
the quarantine table and schema-checked reads.

Every source is validated before it is conformed (a malformed time or amount is rejected, never
raised), and every rule is a plain boolean column, so valid plus rejected is always the input.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import payments
from ledgerloom.functions.columns import format_iso_timestamp, parse_timestamp_text, to_decimal
from ledgerloom.operators.contracts import (
    Contract,
    conform,
    error_fields,
    error_rows,
    field_ok,
    is_valid,
)
from ledgerloom.plans import model
from ledgerloom.plans.shared_sql import (
    VALID_TX_CTE,
    VALID_USERS_CTE,
    amount_ok_sql,
    parsed_time_sql,
)
from ledgerloom.session import new_workspace, today_utc
from ledgerloom.sources import readers, schemas
from ledgerloom.sources.warehouse import read_table, replace_partitions


def normalize_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warehouse names for user document fields, nothing validated or parsed."""
    n = payments.normalize_users(model.Sources(spark, source_dir).users)
    return n.withColumnRenamed("created_at", "created_at_text")


def scan_user_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The id, name and sign-up time of each line of the document store's export; all NULL where the
    line holds no whole document."""
    documents = readers.read_user_document_table(spark, source_dir)
    return documents.withColumn("createdAt", parse_timestamp_text("createdAt"))


def normalize_remittances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remittance integer codes as text, next to the source id."""
    raw = model.Sources(spark, source_dir).remittances
    n = payments.normalize_remittances(raw.withColumn("source_id", F.col("id")))
    return n.select(
        F.col("source_id").alias("id"),
        F.col("id").alias("id_text"),
        F.col("created_via_app_version").alias("created_via_app_version_text"),
        F.col("receipt_times").alias("receipt_times_text"),
    )


def coerce_user_created_at(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sign-up time text parsed to a zone-less timestamp, with whether it parsed."""
    users = model.Sources(spark, source_dir).users
    parsed = parse_timestamp_text(F.col("createdAt"))
    return users.select(
        F.col("_id").alias("id"),
        F.col("createdAt").alias("raw"),
        parsed.alias("created_at"),
        (F.col("createdAt").isNull() | parsed.isNotNull()).alias("parsed"),
    )


def coerce_transaction_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four amount texts as exact decimals, and how many could not convert."""
    tx = model.Sources(spark, source_dir).transactions
    amounts = schemas.TRANSACTION_AMOUNTS
    bad = reduce(
        lambda a, b: a + b,
        [(F.col(c).isNotNull() & to_decimal(c).isNull()).cast("int") for c in amounts],
    )
    return tx.select("id", "updated_at", *[to_decimal(c).alias(c) for c in amounts], bad.alias("bad_amounts"))


def validate_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each user document with whether it passes the users contract."""
    checked = model.users_checked(model.Sources(spark, source_dir).users)
    return checked.select("id", "valid")


def validate_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each ledger row with whether it passes the transaction contract."""
    tx = model.Sources(spark, source_dir).transactions
    return tx.select("id", "updated_at", is_valid(tx, payments.TRANSACTION_CHECKS).alias("valid"))


def validate_remittances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each remittance with its id as text and whether it passes the remittance contract."""
    raw = model.Sources(spark, source_dir).remittances
    checked = model.remittances_checked(raw.withColumn("source_id", F.col("id")))
    return checked.select(F.col("source_id").alias("id"), F.col("id").alias("id_text"), "valid")


def user_validation_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing field and raw value per rejected user document."""
    n = payments.normalize_users(model.Sources(spark, source_dir).users)
    return error_rows(n, payments.USERS, keys=["id"], with_value=True)


def transaction_validation_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per ledger row and failing field, with the raw value."""
    tx = model.Sources(spark, source_dir).transactions
    return error_rows(tx, payments.TRANSACTION_CHECKS, keys=["id", "updated_at"], with_value=True)


def remittance_validation_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per remittance and failing field."""
    raw = model.Sources(spark, source_dir).remittances
    n = payments.normalize_remittances(raw.withColumn("source_id", F.col("id")))
    errs = error_rows(n, payments.REMITTANCE_CHECKS, keys=["source_id"])
    return errs.select(F.col("source_id").alias("id"), "field")


def validate_allowed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Routed ledger rows per transaction type and how many break the allowed-values rule."""
    from ledgerloom.operators.routing import route, with_all_values

    tx = route(model.Sources(spark, source_dir).transactions, payments.ROUTES)
    routed = tx.where(F.col("transaction_type").isNotNull())
    rule = field_ok(routed, payments.TRANSACTIONS.field("transaction_type"))
    counts = routed.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~rule).alias("violations")
    )
    return with_all_values(counts, "transaction_type", payments.TRANSACTION_TYPES)


def conform_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid ledger rows conformed to the 25 declared columns, amounts as decimals."""
    tx = model.transactions_valid(model.Sources(spark, source_dir).transactions)
    ledger = Contract("ledger", tuple(f for f in payments.TRANSACTIONS.fields if f.name in tx.columns))
    return conform(tx, ledger)


def format_timestamps_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valid users' sign-up times as ISO 8601 text."""
    users = model.users_conformed(model.Sources(spark, source_dir).users)
    return users.select("id", format_iso_timestamp("created_at").alias("created_at_iso"))


def rejected_rows(src: model.Sources) -> DataFrame:
    """Every rejected input row of the three sources: source, record id and failing fields."""
    users = payments.normalize_users(src.users)
    u = users.select(
        F.lit("users").alias("source"),
        F.col("id").alias("record_id"),
        error_fields(users, payments.USERS).alias("fields"),
    )
    tx = src.transactions
    t = tx.select(
        F.lit("transactions").alias("source"),
        F.col("id").alias("record_id"),
        error_fields(tx, payments.TRANSACTION_CHECKS).alias("fields"),
    )
    raw = src.remittances.withColumn("source_id", F.col("id"))
    rem = payments.normalize_remittances(raw)
    r = rem.select(
        F.lit("remittances").alias("source"),
        F.col("source_id").cast("string").alias("record_id"),
        error_fields(rem, payments.REMITTANCE_CHECKS).alias("fields"),
    )
    return u.unionByName(t).unionByName(r).where(F.size("fields") > 0)


def quarantine_rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the rejected rows of all three sources to a quarantine table and return them."""
    path = os.path.join(new_workspace(spark, "quarantine"), "quarantine")
    rows = rejected_rows(model.Sources(spark, source_dir)).withColumn("load_date", F.lit(today_utc()).cast("date"))
    replace_partitions(rows, path, ("load_date",), {f"load_date={today_utc()}": F.lit(True)})
    return read_table(spark, path).select("source", "record_id", "fields")


def reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Input, valid and rejected rows per source."""
    src = model.Sources(spark, source_dir)

    def summary(name: str, valid) -> DataFrame:
        return (
            valid.agg(F.count(F.lit(1)).alias("input_rows"), F.count_if(F.col("valid")).alias("valid_rows"))
            .select(F.lit(name).alias("source"), "input_rows", "valid_rows")
            .withColumn("rejected_rows", F.col("input_rows") - F.col("valid_rows"))
        )

    users = model.users_checked(src.users).select("valid")
    tx = src.transactions.select(is_valid(src.transactions, payments.TRANSACTION_CHECKS).alias("valid"))
    rem = model.remittances_checked(src.remittances).select("valid")
    return summary("users", users).unionByName(summary("transactions", tx)).unionByName(
        summary("remittances", rem)
    )


def read_sources_with_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and declared columns read per source; a missing or mistyped column fails the read."""
    src = model.Sources(spark, source_dir)
    parts = []
    for name, df in (("users", src.users), ("transactions", src.transactions), ("remittances", src.remittances)):
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(name).alias("source"), "rows_read", F.lit(len(df.columns)).cast("int").alias("columns_read")
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


# --- reference SQL ---------------------------------------------------------------------------

NORMALIZE_USERS_SQL = "SELECT _id AS id, firstName AS first_name, createdAt AS created_at_text FROM app_users"

SCAN_USER_DOCUMENTS_SQL = """
SELECT line, d ->> '$."_id"."$oid"' AS _id, d ->> '$.firstName' AS firstName,
       coalesce(epoch_ms(TRY_CAST(d ->> '$.createdAt."$date"."$numberLong"' AS BIGINT)),
                TRY_CAST(replace(d ->> '$.createdAt."$date"', 'Z', '') AS TIMESTAMP)) AS createdAt
FROM (SELECT line, CASE WHEN json_type(d) = 'OBJECT' THEN d END AS d
      FROM (SELECT line, TRY_CAST(document AS JSON) AS d FROM user_documents))"""

NORMALIZE_REMITTANCES_SQL = """
SELECT id, CASE WHEN id <> 0 THEN CAST(id AS VARCHAR) END AS id_text,
       CASE WHEN created_via_app_version <> 0 THEN CAST(created_via_app_version AS VARCHAR) END
         AS created_via_app_version_text,
       CAST(receipt_times AS VARCHAR) AS receipt_times_text
FROM remittances"""

COERCE_USER_CREATED_AT_SQL = f"""
SELECT _id AS id, createdAt AS raw, {parsed_time_sql('createdAt')} AS created_at,
       createdAt IS NULL OR {parsed_time_sql('createdAt')} IS NOT NULL AS parsed
FROM app_users"""

COERCE_TRANSACTION_AMOUNTS_SQL = """
SELECT id, updated_at,
  TRY_CAST(amount_dst AS DECIMAL(38,9)) AS amount_dst,
  TRY_CAST(amount_dst_usd AS DECIMAL(38,9)) AS amount_dst_usd,
  TRY_CAST(amount_src AS DECIMAL(38,9)) AS amount_src,
  TRY_CAST(amount_src_usd AS DECIMAL(38,9)) AS amount_src_usd,
  CAST((amount_dst IS NOT NULL AND TRY_CAST(amount_dst AS DECIMAL(38,9)) IS NULL) AS INTEGER)
  + CAST((amount_dst_usd IS NOT NULL AND TRY_CAST(amount_dst_usd AS DECIMAL(38,9)) IS NULL) AS INTEGER)
  + CAST((amount_src IS NOT NULL AND TRY_CAST(amount_src AS DECIMAL(38,9)) IS NULL) AS INTEGER)
  + CAST((amount_src_usd IS NOT NULL AND TRY_CAST(amount_src_usd AS DECIMAL(38,9)) IS NULL) AS INTEGER)
  AS bad_amounts
FROM core_transactions"""

VALIDATE_USERS_SQL = f"""
SELECT _id AS id, (createdAt IS NULL OR {parsed_time_sql('createdAt')} IS NOT NULL) AND _id IS NOT NULL AS valid
FROM app_users"""

_TX_VALID_EXPR = (
    "id IS NOT NULL AND user_id IS NOT NULL AND created_at IS NOT NULL AND "
    + " AND ".join(amount_ok_sql(c) for c in schemas.TRANSACTION_AMOUNTS)
)

VALIDATE_TRANSACTIONS_SQL = f"SELECT id, updated_at, {_TX_VALID_EXPR} AS valid FROM core_transactions"

VALIDATE_REMITTANCES_SQL = """
SELECT id, CASE WHEN id <> 0 THEN CAST(id AS VARCHAR) END AS id_text,
       coalesce(id <> 0, FALSE) AND v IS NOT NULL AND v1 IS NOT NULL AS valid
FROM remittances"""

USER_VALIDATION_ERRORS_SQL = f"""
SELECT _id AS id, 'created_at' AS field, createdAt AS value FROM app_users
WHERE createdAt IS NOT NULL AND {parsed_time_sql('createdAt')} IS NULL"""

TRANSACTION_VALIDATION_ERRORS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT id, updated_at, '{c}' AS field, CAST({c} AS VARCHAR) AS value FROM core_transactions WHERE {c} IS NULL"
        for c in ("id", "user_id", "created_at")
    ]
    + [
        f"SELECT id, updated_at, '{c}' AS field, {c} AS value FROM core_transactions WHERE NOT {amount_ok_sql(c)}"
        for c in schemas.TRANSACTION_AMOUNTS
    ]
)

REMITTANCE_VALIDATION_ERRORS_SQL = """
SELECT id, 'id' AS field FROM remittances WHERE id = 0
UNION ALL SELECT id, 'v' FROM remittances WHERE v IS NULL
UNION ALL SELECT id, 'v1' FROM remittances WHERE v1 IS NULL"""

VALIDATE_ALLOWED_VALUES_SQL = """
SELECT transaction_type, count(*) AS rows, CAST(0 AS BIGINT) AS violations FROM (
  SELECT CASE
    WHEN lower(asset_src) = 'cop' AND lower(asset_dst) = 'usdv' THEN 'cash_in'
    WHEN lower(asset_src) = 'usdv' AND lower(asset_dst) = 'ves' THEN 'cash_out'
    WHEN lower(asset_src) = 'usdv' AND lower(asset_dst) = 'usdv' THEN 'p2p' END AS transaction_type
  FROM core_transactions) WHERE transaction_type IS NOT NULL GROUP BY 1"""

CONFORM_TRANSACTIONS_SQL = (
    "WITH "
    + VALID_TX_CTE
    + "\nSELECT "
    + ", ".join(
        f"TRY_CAST({f.name} AS DECIMAL(38,9)) AS {f.name}" if f.name in schemas.TRANSACTION_AMOUNTS else f.name
        for f in schemas.TRANSACTIONS.fields
    )
    + " FROM valid_tx"
)

FORMAT_TIMESTAMPS_SQL = (
    "WITH "
    + VALID_USERS_CTE
    + """
SELECT id, CASE WHEN microsecond(created_at) % 1000000 = 0 THEN strftime(created_at, '%Y-%m-%dT%H:%M:%S')
                ELSE strftime(created_at, '%Y-%m-%dT%H:%M:%S.%f') END AS created_at_iso
FROM valid_users"""
)

QUARANTINE_SQL = f"""
SELECT 'users' AS source, _id AS record_id, ['created_at'] AS fields FROM app_users
WHERE createdAt IS NOT NULL AND {parsed_time_sql('createdAt')} IS NULL
UNION ALL
SELECT 'transactions', id, list_sort(list_filter([
  CASE WHEN id IS NULL THEN 'id' END, CASE WHEN user_id IS NULL THEN 'user_id' END,
  CASE WHEN created_at IS NULL THEN 'created_at' END,
  {", ".join(f"CASE WHEN NOT {amount_ok_sql(c)} THEN '{c}' END" for c in schemas.TRANSACTION_AMOUNTS)}
  ], lambda x: x IS NOT NULL)) FROM core_transactions WHERE NOT ({_TX_VALID_EXPR})
UNION ALL
SELECT 'remittances', CAST(id AS VARCHAR), list_sort(list_filter([
  CASE WHEN id = 0 THEN 'id' END, CASE WHEN v IS NULL THEN 'v' END, CASE WHEN v1 IS NULL THEN 'v1' END
  ], lambda x: x IS NOT NULL)) FROM remittances WHERE id = 0 OR v IS NULL OR v1 IS NULL"""

REJECT_COUNTS_SQL = f"""
SELECT 'users' AS source, count(*) AS input_rows,
       count(*) FILTER (WHERE createdAt IS NULL OR {parsed_time_sql('createdAt')} IS NOT NULL) AS valid_rows,
       count(*) FILTER (WHERE NOT (createdAt IS NULL OR {parsed_time_sql('createdAt')} IS NOT NULL)) AS rejected_rows
FROM app_users
UNION ALL
SELECT 'transactions', count(*), count(*) FILTER (WHERE {_TX_VALID_EXPR}),
       count(*) FILTER (WHERE NOT ({_TX_VALID_EXPR})) FROM core_transactions
UNION ALL
SELECT 'remittances', count(*), count(*) FILTER (WHERE id <> 0 AND v IS NOT NULL AND v1 IS NOT NULL),
       count(*) FILTER (WHERE NOT (id <> 0 AND v IS NOT NULL AND v1 IS NOT NULL)) FROM remittances"""

READ_SOURCES_SQL = """
SELECT 'users' AS source, count(*) AS rows_read, 3 AS columns_read FROM app_users
UNION ALL SELECT 'transactions', count(*), 25 FROM core_transactions
UNION ALL SELECT 'remittances', count(*), 58 FROM remittances"""
