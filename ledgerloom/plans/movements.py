"""What lies behind the retention series: who joins, stays, returns and leaves each month, how long
sign-up cohorts stay active, and how much money moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom import payments
from ledgerloom.functions.columns import DECIMAL_TYPE, activity_date, retention_ratio, to_decimal
from ledgerloom.operators.versions import latest_versions
from ledgerloom.plans import model
from ledgerloom.plans.shared_sql import ALL_WITH, ROUTE_CASE, VALID_REM_CTE, VALID_TX_CTE, half_up_ratio_sql


def month_of(date: str):
    """The first day of a date's month."""
    return F.trunc(F.col(date), "month")


def monthly_user_movements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product and calendar month: active users, split into new, retained and returned ones, and
    users lost since the month before.

    A user's active months are few, so the window over them stays small however active the user is."""
    src = model.Sources(spark, source_dir)
    days = model.transaction_user_rows(src).unionByName(model.remittance_user_days(src, include_null_user=False))
    months = days.select("product", "user", month_of("date").alias("month")).distinct()
    own = Window.partitionBy("product", "user").orderBy("month")
    before, after = F.lag("month").over(own), F.lead("month").over(own)
    seen = months.withColumns({"before": before, "after": after, "next": F.add_months("month", 1)})
    stayed = F.col("before") == F.add_months("month", -1)
    one = lambda condition: F.coalesce(condition, F.lit(False)).cast("long")
    kinds = ("active_users", "new_users", "retained_users", "returned_users", "lost_users")
    active = (F.lit(True), F.col("before").isNull(), stayed, ~stayed, F.lit(False))
    lost = (*[F.lit(False)] * 4, F.col("after").isNull() | (F.col("after") > F.col("next")))
    events = F.array(*[
        F.struct(F.col(month).alias("month"), *[one(c).alias(kind) for c, kind in zip(flags, kinds, strict=True)])
        for month, flags in (("month", active), ("next", lost))
    ])
    moved = seen.select("product", F.explode(events).alias("event")).select("product", "event.*")
    counts = moved.groupBy("product", "month").agg(*[F.sum(kind).alias(kind) for kind in kinds])
    last = counts.where("active_users > 0").groupBy("product").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = last.select("product", F.explode(F.expr("sequence(lo, hi, interval 1 month)")).alias("month"))
    filled = calendar.join(counts, ["product", "month"], "left")
    return filled.select("product", "month", *[F.coalesce(kind, F.lit(0).cast("long")).alias(kind) for kind in kinds])


def retention_by_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per product, sign-up month and month since: the share of the cohort's users who are active.

    Users without a sign-up time are in no cohort, and activity before the sign-up month is left out."""
    src = model.Sources(spark, source_dir)
    signed = model.users_conformed(src.users).groupBy("id").agg(F.min("created_at").alias("created_at"))
    signed = signed.where("created_at IS NOT NULL").select("id", month_of("created_at").alias("cohort_month"))
    remittances = model.remittance_user_days(src, include_null_user=False)
    rows = model.activity_counts(src.transactions).select("product", F.col("id2").alias("user"), "date")
    active = rows.unionByName(remittances.select("product", "user", "date"))
    active = active.select("product", F.col("user").alias("id"), month_of("date").alias("activity_month")).distinct()
    joined = active.join(signed, "id").where("activity_month >= cohort_month")
    counts = joined.groupBy("product", "cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = signed.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(sizes, "cohort_month").select(
        "product", "cohort_month", "activity_month", "cohort_users", "active_users",
        retention_ratio(F.col("active_users"), F.lit(0), F.col("cohort_users")).alias("retention_rate"),
    )


def daily_volume_usd(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operations and US dollars per product, day and state, each ledger row in its latest version."""
    src = model.Sources(spark, source_dir)
    latest = latest_versions(src.transactions.select(*payments.ACTIVITY_COLUMNS, "state"))
    moved = model.transactions_routed(latest).where("transaction_type IS NOT NULL").select(
        F.col("transaction_type").alias("product"), activity_date("created_at").alias("date"), "state",
        to_decimal("amount_src_usd").alias("amount"),
    )
    sent = model.remittances_valid(src.remittances).where("created_at IS NOT NULL").select(
        F.lit("remittances").alias("product"), activity_date("created_at").alias("date"),
        F.col("status").alias("state"), F.col("amount_total_usd").cast(DECIMAL_TYPE).alias("amount"),
    )
    amount = F.coalesce(F.sum("amount"), F.lit(0)).cast(DECIMAL_TYPE)
    return moved.unionByName(sent).groupBy("product", "date", "state").agg(
        F.count(F.lit(1)).alias("operations"), amount.alias("amount_usd")
    )


# --- reference SQL ---------------------------------------------------------------------------

MONTHLY_MOVEMENTS_SQL = (
    ALL_WITH
    + """,
m AS (SELECT DISTINCT product, usr, date_trunc('month', date)::DATE AS month FROM all_series WHERE usr IS NOT NULL),
cal AS (
  SELECT product, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM m GROUP BY product
),
firsts AS (SELECT product, usr, min(month) AS first FROM m GROUP BY ALL),
now AS (
  SELECT m.product, m.month, count(*) AS active, count(*) FILTER (WHERE m.month = f.first) AS fresh, count(p.usr) AS retained
  FROM m JOIN firsts f ON m.product = f.product AND m.usr IS NOT DISTINCT FROM f.usr
         LEFT JOIN m p ON m.product = p.product AND m.usr = p.usr AND p.month = m.month - INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT c.product, c.month, coalesce(n.active, 0) AS active_users, coalesce(n.fresh, 0) AS new_users,
       coalesce(n.retained, 0) AS retained_users, coalesce(n.active - n.fresh - n.retained, 0) AS returned_users,
       coalesce(b.active, 0) - coalesce(n.retained, 0) AS lost_users
FROM cal c LEFT JOIN now n ON c.product = n.product AND c.month = n.month
           LEFT JOIN now b ON c.product = b.product AND b.month = c.month - INTERVAL 1 MONTH"""
)

RETENTION_BY_COHORT_SQL = (
    ALL_WITH
    + f""",
signed AS (
  SELECT id, date_trunc('month', min(created_at))::DATE AS cohort_month FROM valid_users
  GROUP BY id HAVING min(created_at) IS NOT NULL
),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM signed GROUP BY 1),
acts AS (
  SELECT transaction_type AS product, id2 AS id, created_at FROM routed_tx WHERE transaction_type IS NOT NULL
  UNION ALL SELECT 'remittances', created_by_user, created_at FROM valid_rem
),
active AS (
  SELECT a.product, s.cohort_month, date_trunc('month', a.created_at)::DATE AS activity_month,
         count(DISTINCT a.id) AS active_users
  FROM acts a JOIN signed s USING (id)
  WHERE date_trunc('month', a.created_at) >= s.cohort_month GROUP BY ALL
)
SELECT product, cohort_month, activity_month, cohort_users, active_users,
       {half_up_ratio_sql('active_users', 'cohort_users')} AS retention_rate
FROM active JOIN sizes USING (cohort_month)"""
)

DAILY_VOLUME_SQL = (
    "WITH "
    + VALID_TX_CTE.replace(
        "FROM core_transactions",
        "FROM (SELECT * FROM core_transactions "
        "QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST) = 1)",
    )
    + ","
    + VALID_REM_CTE
    + f""",
moved AS (
  SELECT {ROUTE_CASE} AS product, created_at, state, TRY_CAST(amount_src_usd AS DECIMAL(38,9)) AS amount FROM valid_tx
  UNION ALL SELECT 'remittances', created_at, status, amount_total_usd FROM valid_rem WHERE created_at IS NOT NULL
)
SELECT product, CAST(created_at AS DATE) AS date, state, count(*) AS operations,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(38,9)) AS amount_usd
FROM moved WHERE product IS NOT NULL GROUP BY ALL"""
)
