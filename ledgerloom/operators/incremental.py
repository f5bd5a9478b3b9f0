"""Daily retention kept up load by load, from the load's own rows and a small state.

The state is three tables, partitioned by load:

``activity``    rows per product, user and date of the load;
``first_seen``  users whose first date the load set or moved to an earlier date, with the date it had before;
``daily``       what the load adds to each date: rows, and users first seen (less those that moved away).

A date's figures are the sums over all loads, so a late row changes its own date, the date of a user that
it makes older, and the dates right after these, and nothing else is computed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.retention import with_rates
from ledgerloom.sources.warehouse import exists, replace_partitions

ACTIVITY = "product string, user string, date date, n bigint, load string"
FIRST_SEEN = "product string, user string, first_date date, was date, load string"
DAILY = "product string, date date, rows bigint, new_users bigint, load string"


class RetentionState:
    """The retention state in a folder. Loads are named by text that sorts in their order."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str, schema: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _store(self, rows: DataFrame, name: str, schema: str, load: str) -> DataFrame:
        """Put ``rows`` in place of the load's partition, and return it."""
        rows = rows.withColumn("load", F.lit(load))
        replace_partitions(rows, f"{self.folder}/{name}", ("load",), {f"load={load}": F.lit(True)})
        return self.table(name, schema).where(F.col("load") == load)

    def add(self, days: DataFrame, load: str, counted: bool = False) -> None:
        """Take in a load's rows, reduced to (product, user, date, n); several rows may share a user and date,
        unless they are ``counted`` in full, as ``user_days`` does, and need not be summed again.

        The latest load can be taken in again, in place of what it was. Earlier ones cannot, as later
        loads were compared with them: a ValueError says so."""
        later = self.table("daily", DAILY).where(F.col("load") > load).agg(F.min("load")).first()[0]
        if later is not None:
            raise ValueError(f"load {load} cannot be taken in again after load {later}")
        grouped = days if counted else days.groupBy("product", "user", "date").agg(F.sum("n").alias("n"))
        own = self._store(grouped, "activity", ACTIVITY, load)
        known = self.table("first_seen", FIRST_SEEN).where(F.col("load") < load).select("product", "user", F.col("first_date").alias("was"))
        # Grouped together instead of joined, so that each side is shuffled once. All rows without a user are one user.
        both = own.select("product", "user", F.col("date").alias("first_date")).unionByName(known, allowMissingColumns=True)
        seen = both.groupBy("product", "user").agg(F.min("first_date").alias("first_date"), F.min("was").alias("was"))
        seen = seen.where(F.col("first_date").isNotNull() & (F.col("was").isNull() | (F.col("first_date") < F.col("was"))))
        moved = self._store(seen.select("product", "user", "first_date", "was"), "first_seen", FIRST_SEEN, load)
        none = F.lit(0).cast("bigint")
        change = F.inline(F.array(
            F.struct(F.col("first_date").alias("date"), none.alias("rows"), (none + 1).alias("new_users")),
            F.struct(F.col("was").alias("date"), none.alias("rows"), (none - 1).alias("new_users")),
        ))
        changes = moved.select("product", change).where("date IS NOT NULL")
        added = own.select("product", "date", F.col("n").alias("rows"), none.alias("new_users")).unionByName(changes)
        self._store(added.groupBy("product", "date").agg(F.sum("rows").alias("rows"), F.sum("new_users").alias("new_users")), "daily", DAILY, load)

    def series(self) -> DataFrame:
        """The daily retention of all loads: product, date, new_users, total_users, prev_total_users, retention_rate."""
        daily = self.table("daily", DAILY).groupBy("product", "date").agg(
            F.greatest(F.sum("new_users"), F.lit(1).cast("bigint")).alias("new_users"), F.sum("rows").alias("total_users")
        )
        return with_rates(daily, ("product",))
