"""Shared derivations of the payment jobs: valid users, valid and routed ledger rows, and the
per-product activity (user-day rows) that retention and its reports are built from.

The owner of a ledger row is its ``id2`` when that equals the id of a valid user document, and
its own ``user_id`` otherwise. For aggregate outputs the ledger is first reduced to one row per
(product, id2, user_id, date), and only those rows are matched against the users: a merchant
that owns a large share of the ledger then contributes one row per date to the join, not
millions. Row-level outputs use the lookup join, whose busy keys Spark splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import payments
from ledgerloom.functions.columns import activity_date, parse_timestamp_text, timestamp_text_ok
from ledgerloom.operators.contracts import conform, is_valid
from ledgerloom.operators.lookup import first_match, key_matches, lookup_join
from ledgerloom.operators.retention import user_days
from ledgerloom.operators.routing import route
from ledgerloom.sources import readers


class Sources:
    """The three raw sources of one load, read once with their declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str, **given: DataFrame):
        """``given`` sources, by name, are used in place of the tables in ``source_dir``."""
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = dict(given)

    def _get(self, name, fn):
        if name not in self._cache:
            self._cache[name] = fn(self.spark, self.source_dir)
        return self._cache[name]

    @property
    def users(self) -> DataFrame:
        return self._get("users", readers.read_users)

    @property
    def transactions(self) -> DataFrame:
        return self._get("transactions", readers.read_transactions)

    @property
    def remittances(self) -> DataFrame:
        return self._get("remittances", readers.read_remittances)


# --- users -----------------------------------------------------------------------------------


def user_time_ok(normalized: DataFrame):
    """Users rule: a NULL time, or a real date or time in one of the accepted text shapes."""
    return timestamp_text_ok(F.col("created_at"))


def users_checked(raw: DataFrame) -> DataFrame:
    """Normalized users with ``valid``; the time still as text."""
    n = payments.normalize_users(raw)
    return n.withColumn("valid", user_time_ok(n) & F.col("id").isNotNull())


def users_conformed(raw: DataFrame) -> DataFrame:
    """Valid users with typed times (id, first_name, created_at); repeated ids kept."""
    n = users_checked(raw).where("valid").select("id", "first_name", "created_at")
    return n.withColumn("created_at", parse_timestamp_text(F.col("created_at")))


def valid_user_ids(raw: DataFrame) -> DataFrame:
    """Ids of valid users (repeats possible); matching reduces them to distinct values."""
    return users_checked(raw).where("valid").select("id")


def users_valid(raw: DataFrame) -> DataFrame:
    """The users lookup side: valid users, one row per id (first by first_name, then
    created_at, NULLs last)."""
    deduped = first_match(users_conformed(raw), "id", order_by=("first_name", "created_at"))
    return deduped.select("id", "first_name", "created_at")


# --- ledger ----------------------------------------------------------------------------------


def transactions_valid(raw: DataFrame) -> DataFrame:
    """Ledger rows that pass the transaction rules; repeats kept, columns unchanged."""
    return raw.where(is_valid(raw, payments.TRANSACTION_CHECKS))


def transactions_routed(raw: DataFrame) -> DataFrame:
    """Valid ledger rows with ``transaction_type`` (NULL when unrouted)."""
    return route(transactions_valid(raw), payments.ROUTES)


def transaction_days(src: Sources) -> DataFrame:
    """(product, date, n): valid, routed ledger rows per product and date, whoever owns them."""
    routed = transactions_routed(src.transactions).where(F.col("transaction_type").isNotNull())
    by = (F.col("transaction_type").alias("product"), activity_date("created_at").alias("date"))
    return routed.groupBy(*by).agg(F.count(F.lit(1)).alias("n"))


def transactions_enriched(tx: DataFrame, users: DataFrame, matched: str | None = None) -> DataFrame:
    """Ledger rows with the owner's details: on a match ``user_id`` becomes the user's id and
    ``user_first_name``/``user_created_at`` are set; otherwise they are NULL."""
    return lookup_join(tx, users, "id2", "id", prefix="user_", matched=matched, right_unique=True)


def transactions_loaded(src: Sources) -> DataFrame:
    """Rows of the three transaction tables: valid, routed (unrouted dropped before the
    lookup), enriched and conformed to the warehouse contract."""
    routed = transactions_routed(src.transactions).where(F.col("transaction_type").isNotNull())
    return conform(transactions_enriched(routed, users_valid(src.users)), payments.TRANSACTIONS)


def activity_counts(raw: DataFrame) -> DataFrame:
    """Valid, routed ledger rows reduced to (product, id2, user_id, date, n)."""
    tx = transactions_routed(raw).where(F.col("transaction_type").isNotNull())
    return tx.groupBy(
        F.col("transaction_type").alias("product"),
        "id2",
        "user_id",
        activity_date("created_at").alias("date"),
    ).agg(F.count(F.lit(1)).alias("n"))


def with_owner(counts: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Activity counts with ``user``: id2 when it is a valid user's id, else user_id."""
    flagged = key_matches(counts, user_ids, "id2", "id", "matched")
    return flagged.withColumn("user", F.when(F.col("matched"), F.col("id2")).otherwise(F.col("user_id")))


def transaction_activity(src: Sources, raw: DataFrame | None = None) -> DataFrame:
    """Ledger activity counts with the owner resolved."""
    return with_owner(activity_counts(raw if raw is not None else src.transactions), valid_user_ids(src.users))


def transaction_user_rows(src: Sources, raw: DataFrame | None = None) -> DataFrame:
    """(product, user, date, n) ledger rows per product, owner and date; a (product, user, date)
    can appear more than once when several (id2, user_id) pairs resolve to the same owner."""
    return transaction_activity(src, raw=raw).select("product", "user", "date", "n")


def combine_user_days(rows: DataFrame) -> DataFrame:
    """User-day rows from already reduced (product, user, date, n) rows.

    The rows are hash-partitioned by (product, user) once: the sum per (product, user, date)
    and the first-seen window per (product, user) then both run on that partitioning without
    another shuffle. The input is pre-aggregated, so a busy owner has one row per date and
    (id2, user_id) pair here, never one per ledger row."""
    return (
        rows.repartition("product", "user")
        .groupBy("product", "user", "date")
        .agg(F.sum("n").alias("n"))
    )


def transaction_user_days(src: Sources, raw: DataFrame | None = None) -> DataFrame:
    """(product, user, date, n): ledger rows per product, owner and date."""
    return combine_user_days(transaction_user_rows(src, raw=raw))


# --- remittances -----------------------------------------------------------------------------


def remittances_checked(raw: DataFrame) -> DataFrame:
    """Normalized remittances with ``valid`` (id not 0, v and v1 present)."""
    n = payments.normalize_remittances(raw)
    return n.withColumn("valid", is_valid(n, payments.REMITTANCE_CHECKS))


def remittances_valid(raw: DataFrame) -> DataFrame:
    """Valid remittances with source columns unchanged (id stays a number)."""
    rule = (
        F.coalesce(F.col("id") != 0, F.lit(False)) & F.col("v").isNotNull() & F.col("v1").isNotNull()
    )
    return raw.where(rule)


def remittance_user_days(src: Sources, include_null_user: bool = True) -> DataFrame:
    """(product, user, date, n) of valid remittances by creating user; all NULL creators are
    one user unless excluded."""
    rem = remittances_valid(src.remittances).withColumn("product", F.lit("remittances"))
    if not include_null_user:
        rem = rem.where(F.col("created_by_user").isNotNull())
    return user_days(rem, "created_by_user", "created_at", by=("product",))


def all_user_days(src: Sources) -> DataFrame:
    """User-day rows of the four products, combined under one (product, user) partitioning."""
    return combine_user_days(transaction_user_rows(src).unionByName(remittance_user_days(src)))
