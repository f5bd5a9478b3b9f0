"""Active users over any period: who comes back after how many days, and weekly and monthly users.

Both jobs start from distinct (product, user, date) activity of the four products. A user's days become
the bits of a number, so every lag is read off one pass; a day's users become a mergeable sketch, so any
period is answered from the stored sketches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions.columns import retention_ratio
from ledgerloom.plans import model
from ledgerloom.plans.shared_sql import ALL_WITH, half_up_ratio_sql
from ledgerloom.session import new_workspace, today_utc
from ledgerloom.sources.warehouse import read_table, replace_partitions

#: The longest lag in days. Bits of one 64-bit number must hold all lags and the day itself.
LONGEST_LAG = 30
#: Registers of a sketch, as a power of two: estimates are within 1 % for two thirds of all days.
SKETCH_REGISTERS = 14
#: Days that end with a date, for weekly and monthly users.
PERIODS = {"week_users": 7, "month_users": 30}
#: The product name under which users of all products are counted.
ALL = "all"


def active_days(src: model.Sources) -> DataFrame:
    """Distinct (product, user, date) of the four products; rows without a user are left out."""
    days = model.transaction_user_rows(src).unionByName(model.remittance_user_days(src, include_null_user=False))
    return days.select("product", "user", "date").distinct()


def returning_by_lag(days: DataFrame) -> DataFrame:
    """Per product, date and lag: users active on the date, and those of them active again that many days later.

    ``days`` are distinct (product, user, date). A day's bit is its number modulo ``LONGEST_LAG + 1``, so the
    bits of the days after a date never meet, and a lag is one bit of their union. Dates whose lag reaches
    beyond the product's last activity are left out."""
    width = LONGEST_LAG + 1
    bit = lambda number: F.expr(f"shiftleft(1L, CAST(pmod({number}, {width}) AS INT))")
    later = Window.partitionBy("product", "user").orderBy("day").rangeBetween(1, LONGEST_LAG)
    marked = days.withColumn("day", F.unix_date("date")).withColumn("bit", bit("day"))
    masks = marked.withColumn("later", F.coalesce(F.bit_or("bit").over(later), F.lit(0).cast("long")))
    lags = range(1, LONGEST_LAG + 1)
    counts = masks.groupBy("product", "date").agg(
        F.count(F.lit(1)).alias("active_users"), *[F.count_if(F.col("later").bitwiseAND(bit(f"day + {lag}")) != 0).alias(f"lag_{lag}") for lag in lags]
    )
    ended = counts.withColumn("last", F.max("date").over(Window.partitionBy("product")))
    rows = F.inline(F.array(*[F.struct(F.lit(lag).alias("lag_days"), F.col(f"lag_{lag}").alias("returned_users")) for lag in lags]))
    known = ended.select("product", "date", "last", "active_users", rows).where(F.date_add("date", F.col("lag_days")) <= F.col("last"))
    return known.select(
        "product", "date", "lag_days", "active_users", "returned_users",
        retention_ratio("returned_users", F.lit(0), "active_users").alias("retention_rate"),
    )


def retention_by_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """What share of a day's users is active again 1 to 30 days later, per product."""
    return returning_by_lag(active_days(model.Sources(spark, source_dir)))


def store_daily_users(days: DataFrame, table: str, load_date: str) -> None:
    """Store a sketch of each product's users of each day that a load has rows for.

    ``days`` are the load's (product, user, date), repeats allowed. A load stored again replaces its sketches."""
    sketches = days.groupBy("product", "date").agg(F.hll_sketch_agg("user", F.lit(SKETCH_REGISTERS)).alias("users"))
    dated = sketches.withColumn("load_date", F.lit(load_date).cast("date"))
    replace_partitions(dated, table, ("load_date",), {f"load_date={load_date}": F.lit(True)})


def users_of_periods(daily: DataFrame) -> DataFrame:
    """Per product, and for all together, and active date: estimated users of the ``PERIODS`` that end with it.

    ``daily`` are stored sketches; those that several loads have of a day are merged. No operation is read again."""
    merged = F.hll_union_agg("users").alias("users")
    by_product = daily.groupBy("product", "date").agg(merged)
    every = by_product.unionByName(daily.groupBy("date").agg(merged).withColumn("product", F.lit(ALL))).withColumn("day", F.unix_date("date"))
    ending = lambda days: Window.partitionBy("product").orderBy("day").rangeBetween(1 - days, 0)
    return every.select(
        "product", "date",
        *[F.hll_sketch_estimate(F.hll_union_agg("users").over(ending(days))).cast("double").alias(name) for name, days in PERIODS.items()],
    )


def rolling_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the daily users of each product, then answer weekly and monthly users from what is stored."""
    table = os.path.join(new_workspace(spark, "daily-users"), "daily_users")
    store_daily_users(active_days(model.Sources(spark, source_dir)), table, today_utc())
    return users_of_periods(read_table(spark, table))


# --- reference SQL ---------------------------------------------------------------------------

_ACTIVE = ALL_WITH + """,
active AS (SELECT DISTINCT product, usr, date FROM all_series WHERE usr IS NOT NULL)"""

RETENTION_BY_LAG_SQL = (
    _ACTIVE
    + f""",
days AS (SELECT product, date, count(*) AS active_users FROM active GROUP BY ALL),
ends AS (SELECT product, max(date) AS last FROM active GROUP BY ALL),
again AS (
  SELECT a.product, a.date, CAST(b.date - a.date AS INTEGER) AS lag_days, count(*) AS n
  FROM active a JOIN active b ON a.product = b.product AND a.usr = b.usr AND b.date BETWEEN a.date + 1 AND a.date + 30
  GROUP BY ALL
),
lags AS (
  SELECT d.product, d.date, CAST(l.lag_days AS INTEGER) AS lag_days, d.active_users, coalesce(n, 0) AS returned_users
  FROM days d JOIN ends USING (product) JOIN range(1, 31) l(lag_days) ON d.date + CAST(l.lag_days AS INTEGER) <= last
  LEFT JOIN again a ON a.product = d.product AND a.date = d.date AND a.lag_days = l.lag_days
)
SELECT *, {half_up_ratio_sql('returned_users', 'active_users')} AS retention_rate FROM lags"""
)

# The exact users that rolling_active_users estimates.
ROLLING_USERS_SQL = (
    _ACTIVE
    + """,
every AS (SELECT * FROM active UNION SELECT 'all', usr, date FROM active),
days AS (SELECT DISTINCT product, date FROM every)
SELECT d.product, d.date, count(DISTINCT usr) FILTER (WHERE e.date > d.date - 7) AS week_users, count(DISTINCT usr) AS month_users
FROM days d JOIN every e ON e.product = d.product AND e.date BETWEEN d.date - 29 AND d.date GROUP BY ALL"""
)
