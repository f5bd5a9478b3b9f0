"""The ingest: three sources validated, enriched, routed and written to five warehouse tables.

Layout under a warehouse folder, each part a plain Parquet table::

    auth/outcome=loaded/load_month=YYYY-MM/load_date=D/            users
    core/outcome=loaded/transaction_type=T/load_date=D/            cash_in, cash_out, p2p
    remittances/outcome=loaded/load_date=D/                        remittances
    */outcome=rejected/...                                         rejected rows of each source
    _commits/                                                      which writes of a load date completed

Each source is read once: one write sends its valid rows to one partition and its rejected rows, with
the fields that fail, to the other. The three transaction tables share one schema and are partitions of
one table; ``core_cash_in`` and the others are views over it. A load replaces the rows of its load date,
so a rerun never duplicates rows; the commit log lets a restarted run skip what a stopped run committed.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import payments
from ledgerloom.operators.contracts import conform, error_fields
from ledgerloom.operators.retention import RETENTION_COLUMNS
from ledgerloom.operators.reports import union_products as union
from ledgerloom.operators.routing import route
from ledgerloom.plans import model
from ledgerloom.plans.ledger import with_role_details
from ledgerloom.plans.quality import SCAN_USER_DOCUMENTS_SQL
from ledgerloom.plans.retention import stored_table_retention
from ledgerloom.plans.shared_sql import TX_WITH, VALID_REM_CTE, VALID_USERS_CTE
from ledgerloom.sources import readers, schemas
from ledgerloom.session import new_workspace, today_utc
from ledgerloom.sources.warehouse import CommitLog, read_table, replace_partitions

TARGETS = ("users", "transactions", "remittances")
REPORTED = ("users", "cash_in", "cash_out", "p2p", "remittances")

#: Folders of the three sources in a warehouse, and the partition of their loaded rows.
SOURCES = {"users": "auth", "transactions": "core", "remittances": "remittances"}
LOADED, REJECTED = "outcome=loaded", "outcome=rejected"


def users_table(warehouse: str) -> str:
    return os.path.join(warehouse, SOURCES["users"], LOADED)


def transactions_table(warehouse: str) -> str:
    return os.path.join(warehouse, SOURCES["transactions"], LOADED)


def remittances_table(warehouse: str) -> str:
    return os.path.join(warehouse, SOURCES["remittances"], LOADED)


def rejected_rows(spark: SparkSession, warehouse: str) -> DataFrame:
    """(source, record_id, fields, load_date) of the rows that loads rejected, with the fields that fail."""
    stored = {source: read_table(spark, os.path.join(warehouse, folder, REJECTED)) for source, folder in SOURCES.items()}
    return union([
        rows.select(F.lit(source).alias("source"), "record_id", "fields", "load_date") for source, rows in stored.items() if rows is not None
    ])


def write_load(
    rows: DataFrame, warehouse: str, source: str, load_date: str, parts: dict[str, Column], find_by: str | None = None
) -> dict[str, int]:
    """Write a source's loaded and rejected rows of a load date, the latter being those with ``fields``.

    ``parts`` are the partitions between outcome and load date, as ``transaction_type=p2p``, with the condition of
    their rows. Returns the rows of each part, and the rejected ones as ``rejected_<source>``."""
    rejected = F.size("fields") > 0
    by = next(iter(parts)).split("=")[0] if parts else None
    rows = rows.withColumn("outcome", F.when(rejected, "rejected").otherwise("loaded"))
    rows = rows.withColumn("load_date", F.lit(load_date).cast("date"))
    date = f"load_date={load_date}"
    folders = {f"{LOADED}/{part}/{date}": ~rejected & condition for part, condition in parts.items()} or {f"{LOADED}/{date}": ~rejected}
    folders[f"{REJECTED}/{by}=none/{date}" if by else f"{REJECTED}/{date}"] = rejected
    if by:
        rows = rows.withColumn(by, F.when(rejected, "none").otherwise(F.col(by)))
    found = replace_partitions(rows, os.path.join(warehouse, SOURCES[source]), ("outcome", *([by] if by else []), "load_date"), folders, find_by)
    counts = [found[folder] for folder in folders]
    return dict(zip([*(part.split("=")[1] for part in parts or (f"={source}",)), f"rejected_{source}"], counts, strict=True))


def load_users(src: model.Sources, warehouse: str, load_date: str) -> dict[str, int]:
    """Valid user documents, renamed and typed, into the users table by load month."""
    users = payments.normalize_users(src.users)
    users = users.withColumn("fields", error_fields(users, payments.USERS)).withColumn("record_id", F.col("id"))
    users = conform(users, payments.USERS, keep=("record_id", "fields")).withColumn("load_month", F.lit(load_date[:7]))
    counts = write_load(users, warehouse, "users", load_date, {f"load_month={load_date[:7]}": F.lit(True)})
    return {"users": counts[load_date[:7]], "rejected_users": counts["rejected_users"]}


def transactions_checked(src: model.Sources) -> DataFrame:
    """Routed ledger rows with their owner's details, conformed to the warehouse contract, and rejected ones,
    with the ``fields`` that fail and the id as ``record_id``. Valid rows without a route are dropped."""
    ledger = src.transactions
    checked = route(ledger.withColumn("fields", error_fields(ledger, payments.TRANSACTION_CHECKS)), payments.ROUTES)
    checked = checked.where((F.size("fields") > 0) | F.col("transaction_type").isNotNull()).withColumn("record_id", F.col("id"))
    return conform(model.transactions_enriched(checked, model.users_valid(src.users)), payments.TRANSACTIONS, keep=("record_id", "fields"))


def load_transactions(src: model.Sources, warehouse: str, load_date: str) -> dict[str, int]:
    """Valid, routed, enriched ledger rows into the three transaction tables. Returns the rows written per
    transaction type, and the rejected ones."""
    parts = {f"transaction_type={t}": F.col("transaction_type") == t for t in payments.TRANSACTION_TYPES}
    return write_load(transactions_checked(src), warehouse, "transactions", load_date, parts, find_by="user_id")


def remittances_checked(src: model.Sources) -> DataFrame:
    """Remittances with the four users' details, conformed to the warehouse contract, and the ``fields`` that
    fail with the source's id as ``record_id``."""
    wide = with_role_details(src.remittances, src).withColumn("record_id", F.col("id").cast("string"))
    coded = payments.normalize_remittances(wide)
    coded = coded.withColumn("fields", error_fields(coded, payments.REMITTANCE_CHECKS))
    return conform(coded, payments.REMITTANCES, keep=("record_id", "fields"))


def remittances_from_dump(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(valid remittances with their declared types, rejected records) of a text dump of their table.

    A record is rejected if its id is missing or 0, a version is missing, a flag, number or time can't be read, or
    its number of fields is wrong; ``fields`` names what fails. Flags come in any of the accepted spellings."""
    contract = payments.REMITTANCE_DUMP
    records = readers.read_text_dump(spark, path, contract.names)
    records = records.withColumn("record_id", F.col("id"))
    records = records.withColumn("id", F.when(F.coalesce(F.col("id").try_cast("long") != 0, F.lit(True)), F.col("id")))
    fails = F.when(F.col("whole"), error_fields(records, contract)).otherwise(F.array(F.lit(readers.WHOLE_RECORD)))
    checked = records.withColumn("fields", fails)
    return conform(checked.where(F.size("fields") == 0), contract), checked.where(F.size("fields") > 0).select("record_id", "fields")


def load_remittances(src: model.Sources, warehouse: str, load_date: str) -> dict[str, int]:
    """Valid remittances with their four users' details into the remittance table."""
    return write_load(remittances_checked(src), warehouse, "remittances", load_date, {})


def ingest(
    spark: SparkSession,
    source_dir: str,
    warehouse: str,
    load_date: str | None = None,
    targets: Sequence[str] = TARGETS,
    **given: DataFrame,
) -> dict[str, int]:
    """One ingest run for a load date: every target table is written with its rows of the load
    date replaced, then recorded in the commit log. A target that an earlier, stopped run committed
    is skipped and its recorded counts reused; after a finished run, a new one loads all again.
    Returns rows written per table and ``rejected_<source>``: the rejected input rows of each source.
    Sources named in ``given``, such as ``users`` as ``read_source`` returns them, are loaded in place
    of the tables in ``source_dir``."""
    load_date = load_date or today_utc()
    src = model.Sources(spark, source_dir, **given)
    log = CommitLog(spark, os.path.join(warehouse, "_commits"))
    done = log.committed(load_date)
    written: dict[str, int] = {}
    steps = {"users": load_users, "transactions": load_transactions, "remittances": load_remittances}
    for target in targets:
        recorded = {k: v for k, v in done.items() if k.split(":")[0] == target}
        if recorded:
            written.update({k.split(":", 1)[1]: v for k, v in recorded.items()})
            continue
        counts = steps[target](src, warehouse, load_date)
        log.record(load_date, {f"{target}:{name}": rows for name, rows in counts.items()})
        written.update(counts)
    if set(targets) == set(TARGETS):
        log.finish(load_date)
    return written


def register_warehouse_views(spark: SparkSession, warehouse: str) -> list[str]:
    """Register the warehouse tables as SQL views: ``auth_users``, ``core_cash_in``, ``core_cash_out``,
    ``core_p2p``, ``remittances_movements``, and ``quarantine`` with the rejected rows."""
    views = {"auth_users": read_table(spark, users_table(warehouse)), "remittances_movements": read_table(spark, remittances_table(warehouse))}
    transactions = read_table(spark, transactions_table(warehouse))
    for t in payments.TRANSACTION_TYPES if transactions is not None else ():
        views[f"core_{t}"] = transactions.where(F.col("transaction_type") == t)
    written = {name: table.drop("record_id", "fields") for name, table in views.items() if table is not None}
    if written:
        written["quarantine"] = rejected_rows(spark, warehouse)
    for name, table in written.items():
        table.createOrReplaceTempView(name)
    return list(written)


def counts_of_all(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Rows for each of ``values`` in ``column``; 0 for a value that does not occur."""
    counts = df.agg(*[F.count_if(F.col(column) == v).alias(v) for v in values])
    pairs = F.array(*[F.struct(F.lit(v).alias(column), F.col(v).alias("rows")) for v in values])
    return counts.select(F.inline(pairs))


def _counts_frame(spark: SparkSession, counts: dict[str, int], value: str) -> DataFrame:
    rows = [(t, int(counts.get(t, 0))) for t in REPORTED]
    return spark.createDataFrame(rows, f"target_table string, {value} bigint")


def _stored_counts(spark: SparkSession, warehouse: str, load_date: str) -> DataFrame:
    """Rows held per reported table for one load date, read back from the warehouse."""
    users = read_table(spark, users_table(warehouse)).where(F.col("load_date") == F.lit(load_date).cast("date"))
    tx = read_table(spark, transactions_table(warehouse)).where(F.col("load_date") == F.lit(load_date).cast("date"))
    rem = read_table(spark, remittances_table(warehouse)).where(F.col("load_date") == F.lit(load_date).cast("date"))
    return (
        users.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("users").alias("target_table"), "rows")
        .unionByName(counts_of_all(tx, "transaction_type", payments.TRANSACTION_TYPES).withColumnRenamed("transaction_type", "target_table"))
        .unionByName(rem.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("remittances").alias("target_table"), "rows"))
    )


# --- jobs --------------------------------------------------------------------------------------


def ingest_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load user documents into a new users table, the rejected ones beside it, and return the stored rows."""
    warehouse = new_workspace(spark, "ingest-users")
    src = model.Sources(spark, source_dir)
    load_users(src, warehouse, today_utc())
    return read_table(spark, users_table(warehouse)).select("id", "first_name", "created_at")


def ingest_remittances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load valid remittances with their four users' details into a new remittance table and
    return the stored rows."""
    warehouse = new_workspace(spark, "ingest-remittances")
    src = model.Sources(spark, source_dir)
    load_remittances(src, warehouse, today_utc())
    return read_table(spark, remittances_table(warehouse)).select(*payments.REMITTANCES.names)


def ingest_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ledger into new transaction tables, the rejected rows beside them, and return the stored rows of all three."""
    warehouse = new_workspace(spark, "ingest-transactions")
    src = model.Sources(spark, source_dir)
    load_transactions(src, warehouse, today_utc())
    stored = read_table(spark, transactions_table(warehouse))
    return stored.select(*payments.TRANSACTIONS.names)


def ingest_from_document_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ingest with the users taken from the document store's export; the stored ledger rows
    with their owner's details. Lines without a readable document are counted as rejected users."""
    warehouse = new_workspace(spark, "ingest-documents")
    users = readers.read_user_document_table(spark, source_dir).drop("line")
    ingest(spark, source_dir, warehouse, users=users)
    return read_table(spark, transactions_table(warehouse)).select(
        "id", "updated_at", "transaction_type", "user_id", "user_first_name", "user_created_at"
    )


def union_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three transaction tables of a load, unioned by column name."""
    warehouse = new_workspace(spark, "union-products")
    load_transactions(model.Sources(spark, source_dir), warehouse, today_utc())
    register_warehouse_views(spark, warehouse)
    cols = payments.TRANSACTIONS.names
    return union([spark.table(f"core_{t}").select(*cols) for t in payments.TRANSACTION_TYPES])


def ingest_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ingest into a new warehouse; rows written per target table."""
    warehouse = new_workspace(spark, "ingest-all")
    counts = ingest(spark, source_dir, warehouse)
    return _counts_frame(spark, counts, "rows_written")


def ingest_transactions_rerun(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the ledger twice for one load date; the second run replaces the date's partitions.
    Returns the rows stored per transaction type and load date."""
    warehouse = new_workspace(spark, "ingest-rerun")
    src = model.Sources(spark, source_dir)
    load_date = today_utc()
    for _ in range(2):
        load_transactions(src, warehouse, load_date)
    stored = read_table(spark, transactions_table(warehouse))
    return stored.groupBy("transaction_type", "load_date").agg(F.count(F.lit(1)).alias("rows"))


#: The load dates of the jobs that run retention after each of two loads.
TWO_LOADS = ("2020-12-01", "2021-01-01")


def _in_first_load(*times: str) -> Column:
    """Whether a row belongs to the first of ``TWO_LOADS``, by the first of its ``times`` that it has."""
    return F.coalesce(F.coalesce(*times) < F.lit(TWO_LOADS[0]).cast("timestamp_ntz"), F.lit(False))


def retention_from_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of the stored transaction tables after each of two loads, from the results tables.

    The first load takes what was synced before December 2020, the second the rest; after each, every
    product's series over all rows stored by then is appended."""
    work = new_workspace(spark, "stored-retention")
    warehouse, results, state = (os.path.join(work, name) for name in ("warehouse", "results", "state"))
    source = model.Sources(spark, source_dir)
    early = _in_first_load("sync_date", "created_at")
    for load_date, rows in zip(TWO_LOADS, (early, ~early), strict=True):
        part = model.Sources(spark, source_dir, users=source.users, transactions=source.transactions.where(rows))
        load_transactions(part, warehouse, load_date)
        register_warehouse_views(spark, warehouse)
        for product in payments.TRANSACTION_TYPES:
            stored_table_retention(spark, f"core_{product}", product, results, state, load_date)
    return read_table(spark, results).select("load_date", "product", *RETENTION_COLUMNS)


def remittance_retention_from_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Retention of the stored remittance table after each of two loads, from its results table.

    The first load takes what was last changed before December 2020, the second the rest."""
    work = new_workspace(spark, "stored-remittances")
    warehouse, results, state = (os.path.join(work, name) for name in ("warehouse", "results", "state"))
    source = model.Sources(spark, source_dir)
    early = _in_first_load("updated_at", "created_at")
    for load_date, rows in zip(TWO_LOADS, (early, ~early), strict=True):
        part = model.Sources(spark, source_dir, users=source.users, remittances=source.remittances.where(rows))
        load_remittances(part, warehouse, load_date)
        register_warehouse_views(spark, warehouse)
        stored_table_retention(spark, "remittances_movements", "remittances", results, state, load_date, user="created_by_user")
    return read_table(spark, results).select("load_date", *RETENTION_COLUMNS)


def ingest_restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """An ingest stopped after its first two targets, then restarted: the restart skips the
    committed targets and writes the rest. Returns the rows stored per table for the date."""
    warehouse = new_workspace(spark, "ingest-restart")
    load_date = today_utc()
    ingest(spark, source_dir, warehouse, load_date, targets=TARGETS[:2])
    ingest(spark, source_dir, warehouse, load_date)
    return _stored_counts(spark, warehouse, load_date)


def sql_over_warehouse_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ingest into a new warehouse, register its tables as views and query them by name: rows
    and distinct users per view."""
    warehouse = new_workspace(spark, "warehouse-views")
    ingest(spark, source_dir, warehouse)
    register_warehouse_views(spark, warehouse)
    return spark.sql(
        """
        SELECT 'auth_users' AS view_name, count(*) AS rows, count(DISTINCT id) AS users FROM auth_users
        UNION ALL SELECT 'core_cash_in', count(*), count(DISTINCT user_id) FROM core_cash_in
        UNION ALL SELECT 'core_cash_out', count(*), count(DISTINCT user_id) FROM core_cash_out
        UNION ALL SELECT 'core_p2p', count(*), count(DISTINCT user_id) FROM core_p2p
        UNION ALL SELECT 'remittances_movements', count(*), count(DISTINCT created_by_user)
                  FROM remittances_movements
        """
    )


# --- reference SQL -----------------------------------------------------------------------------

INGEST_USERS_SQL = (
    "WITH " + VALID_USERS_CTE + "\nSELECT id, first_name, created_at FROM valid_users"
)

INGEST_TRANSACTIONS_SQL = (
    TX_WITH
    + """
SELECT r.id, r.id2, r.account_id_dst, r.account_id_src,
       TRY_CAST(r.amount_dst AS DECIMAL(38,9)) AS amount_dst,
       TRY_CAST(r.amount_dst_usd AS DECIMAL(38,9)) AS amount_dst_usd,
       TRY_CAST(r.amount_src AS DECIMAL(38,9)) AS amount_src,
       TRY_CAST(r.amount_src_usd AS DECIMAL(38,9)) AS amount_src_usd,
       r.asset_dst, r.asset_src, r.contact_dst, r.created_at, r.description, r.order_id,
       r.service_name, r.short_id, r.state, r.sync_date, r.type, r.updated_at,
       CASE WHEN u.id IS NOT NULL THEN u.id ELSE r.user_id END AS user_id,
       r.user_type, r.v, r.wallet_dst, r.wallet_src, r.transaction_type,
       u.first_name AS user_first_name, u.created_at AS user_created_at
FROM routed_tx r LEFT JOIN valid_users u ON r.id2 = u.id
WHERE r.transaction_type IS NOT NULL"""
)

INGEST_FROM_DOCUMENTS_SQL = (
    TX_WITH
    + ", documents AS ("
    + SCAN_USER_DOCUMENTS_SQL
    + """),
document_users AS (
  SELECT _id, firstName, createdAt FROM documents WHERE _id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY _id ORDER BY firstName NULLS LAST, createdAt NULLS LAST) = 1
)
SELECT r.id, r.updated_at, r.transaction_type, coalesce(u._id, r.user_id) AS user_id,
       u.firstName AS user_first_name, u.createdAt AS user_created_at
FROM routed_tx r LEFT JOIN document_users u ON r.id2 = u._id
WHERE r.transaction_type IS NOT NULL"""
)

_COUNTS_SQL = (
    TX_WITH
    + """
SELECT 'users' AS target_table, count(*) AS {v} FROM valid_users
UNION ALL SELECT transaction_type, count(*) FROM routed_tx WHERE transaction_type IS NOT NULL GROUP BY 1
UNION ALL SELECT 'remittances', count(*) FROM remittances WHERE id <> 0 AND v IS NOT NULL AND v1 IS NOT NULL"""
)

INGEST_ALL_SOURCES_SQL = _COUNTS_SQL.replace("{v}", "rows_written")
INGEST_RESTART_SQL = _COUNTS_SQL.replace("{v}", "rows")


def _remittance_column_sql(name: str) -> str:
    if name == "id":
        return "CAST(r.id AS VARCHAR) AS id"
    if name == "created_via_app_version":
        return "CASE WHEN r.created_via_app_version <> 0 THEN CAST(r.created_via_app_version AS VARCHAR) END AS created_via_app_version"
    if name == "receipt_times":
        return "CAST(r.receipt_times AS VARCHAR) AS receipt_times"
    return f"r.{name}"


_ROLE_ALIASES = {"created_by_user": "a", "customer": "b", "teller": "c", "user_processor": "d"}

INGEST_REMITTANCES_SQL = (
    "WITH "
    + VALID_USERS_CTE
    + ","
    + VALID_REM_CTE
    + "\nSELECT "
    + ", ".join(
        [_remittance_column_sql(f.name) for f in schemas.REMITTANCES.fields]
        + [
            f"{a}.{c} AS {role}_{c}"
            for role, a in _ROLE_ALIASES.items()
            for c in ("id", "first_name", "created_at")
        ]
    )
    + "\nFROM valid_rem r\n"
    + "\n".join(f"LEFT JOIN valid_users {a} ON r.{role} = {a}.id" for role, a in _ROLE_ALIASES.items())
)
