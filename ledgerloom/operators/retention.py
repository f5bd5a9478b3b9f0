"""Daily retention of a product's users, and its building blocks.

Input is activity rows (a user and a time, optionally grouping columns ``by`` such as the
product). Everything is computed from one scan:

1. ``user_days``: rows without a time are dropped; rows are counted per (by, user, date). The
   aggregate runs map-side first, so a user with a huge share of rows (a large merchant) is
   reduced to one row per date before any shuffle.
2. ``with_first_seen``: the earliest date of each (by, user), as a window over the user-day rows
   (a user has at most one row per date, so no partition can grow with the row count).
3. ``daily_metrics``: per (by, date) the row total and the users first seen that date.
4. ``previous_total`` / ``daily_retention``: the previous date's total within ``by`` and the
   ratio ``(total - new) / prev``; this window holds one row per date only.

Two semantics are offered:

``as_coded`` (default)
    dates with activity only; ``total_users`` counts rows; ``new_users`` is floored at one;
    all NULL users are one user; ``prev_total_users`` is the previous *active* date's total.
``documented``
    every calendar date from first to last; ``total_users`` counts distinct users (0 on empty
    days); ``new_users`` has no floor; NULL users are ignored; ``prev_total_users`` is the
    previous *calendar* date's total.

In both, dates whose previous total is 0 (the first date) have no rate and are omitted. The rate
is not cohort retention and can exceed 1: the numerator counts everyone seen before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions.columns import activity_date, retention_ratio

AS_CODED = "as_coded"
DOCUMENTED = "documented"

RETENTION_COLUMNS = ("date", "new_users", "total_users", "prev_total_users", "retention_rate")

# Types and NOT NULL of a stored retention series.
RETENTION_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType(), False),
        T.StructField("new_users", T.IntegerType(), False),
        T.StructField("total_users", T.IntegerType(), False),
        T.StructField("prev_total_users", T.IntegerType(), False),
        T.StructField("retention_rate", T.DecimalType(38, 9), False),
    ]
)


def _check_mode(mode: str) -> None:
    if mode not in (AS_CODED, DOCUMENTED):
        raise ValueError(f"unknown retention mode {mode!r}")


def user_days(df: DataFrame, user: str, ts: str, by: Sequence[str] = ()) -> DataFrame:
    """Rows per (by, user, date); rows without a time are ignored. Columns: by, user, date, n."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(*by, F.col(user).alias("user"), activity_date(ts).alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def with_first_seen(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``first_date``: the user's earliest date within ``by``."""
    w = Window.partitionBy(*by, "user")
    return days.withColumn("first_date", F.min("date").over(w))


def first_seen(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per (by, user) with the earliest activity date (not the sign-up date)."""
    return days.groupBy(*by, "user").agg(F.min("date").alias("first_date"))


def active_dates(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return days.select(*by, "date").distinct()


def daily_metrics(days: DataFrame, by: Sequence[str] = (), mode: str = AS_CODED) -> DataFrame:
    """Per (by, date) with activity: ``new_users`` and ``total_users`` (bigint)."""
    _check_mode(mode)
    if mode == DOCUMENTED:
        days = days.where(F.col("user").isNotNull())
    seen = with_first_seen(days, by)
    is_new = F.col("date") == F.col("first_date")
    total = F.count(F.lit(1)) if mode == DOCUMENTED else F.sum("n")
    daily = seen.groupBy(*by, "date").agg(
        F.count_if(is_new).alias("new_users"), total.cast("bigint").alias("total_users")
    )
    if mode == AS_CODED:
        daily = daily.withColumn("new_users", F.greatest(F.col("new_users"), F.lit(1).cast("bigint")))
    return daily.select(*by, "date", "new_users", "total_users")


def fill_calendar(daily: DataFrame, by: Sequence[str] = (), zero: Sequence[str] = ()) -> DataFrame:
    """Every calendar date from each group's first to last date; ``zero`` columns are 0 on the
    added dates. The calendar has one row per day per group, so it stays small."""
    bounds = daily.groupBy(*by).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = bounds.select(*by, F.explode(F.sequence("lo", "hi")).alias("date"))
    filled = calendar.join(daily, [*by, "date"], "left")
    for c in zero:
        filled = filled.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(daily.schema[c].dataType)))
    return filled


def previous_total(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Adds ``prev_total_users``: the total of the previous row by date within ``by``, 0 first."""
    w = Window.partitionBy(*by).orderBy("date")
    return daily.withColumn("prev_total_users", F.lag("total_users", 1, 0).over(w))


def daily_retention(days: DataFrame, by: Sequence[str] = (), mode: str = AS_CODED) -> DataFrame:
    """Retention series from user-day rows: by, date, new_users, total_users, prev_total_users
    (bigint) and retention_rate (decimal(38,9)); dates without a previous total are dropped."""
    daily = daily_metrics(days, by, mode)
    if mode == DOCUMENTED:
        daily = fill_calendar(daily, by, zero=("new_users", "total_users"))
    return with_rates(daily, by)


def with_rates(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The retention series of daily ``new_users`` and ``total_users``."""
    series = previous_total(daily, by).withColumn(
        "retention_rate",
        retention_ratio("total_users", "new_users", "prev_total_users"),
    )
    return series.where(F.col("retention_rate").isNotNull()).select(*by, *RETENTION_COLUMNS)


def retention(
    df: DataFrame, user: str, ts: str, by: Sequence[str] = (), mode: str = AS_CODED
) -> DataFrame:
    """Daily retention straight from activity rows."""
    return daily_retention(user_days(df, user, ts, by), by, mode)


def calendar_users(days: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Distinct users and first-seen users for every calendar date, 0 on empty days."""
    daily = daily_metrics(days, by, DOCUMENTED).withColumnRenamed("total_users", "users")
    return fill_calendar(daily, by, zero=("users", "new_users")).select(*by, "date", "users", "new_users")
