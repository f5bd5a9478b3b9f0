"""Row versions of an export: exact copies, later versions of a key, and the current state.

The ledger export repeats rows (retries) and re-exports a row with a later ``updated_at`` when its
state changes. The first two operators are aggregates, so the copies of a busy key are combined map-side.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_versions(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """One row per key: the version with the greatest ``version``; exact copies collapse.

    Ties on (key, version) are broken by the row's values, so the result is the same for any
    input order or split, and applying the same rows twice changes nothing.
    """
    others = [c for c in df.columns if c not in (key, version)]
    packed = F.struct(F.col(version).alias(version), *[F.col(c) for c in others])
    return (
        df.groupBy(key)
        .agg(F.max(packed).alias("__latest"))
        .select(key, *[F.col("__latest").getField(c).alias(c) for c in [version, *others]])
        .select(*df.columns)
    )


def unseen_versions(
    stored: DataFrame | None,
    incoming: DataFrame,
    key: str = "id",
    version: str = "updated_at",
    store: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The versions in ``incoming`` that ``stored`` lacks, one row each. Only the two columns that name a
    version are read from ``stored``; a NULL ``version`` is a version too.

    ``incoming`` is read once. If most of it may be stored already, ``store`` saves shuffling its rows: it writes the
    names of the versions found, in a pass of their own, and returns them as stored. Spark then knows how many there
    are and, if they are few, picks their rows before it shuffles any."""
    name = F.struct(key, version)
    others = [c for c in incoming.columns if c not in (key, version)]
    single = incoming.groupBy(name.alias("__name")).agg(F.max(F.struct(*others)).alias("__row"))
    if stored is not None:
        known = stored.select(name.alias("known"))
        if store:
            unseen = incoming.select(name.alias("name")).distinct().join(known, F.col("name") == F.col("known"), "left_anti")
            single = single.join(store(unseen), F.col("__name") == F.col("name"), "left_semi")
        else:
            single = single.join(known, F.col("__name") == F.col("known"), "left_anti")
    return single.select("__name.*", "__row.*").select(*incoming.columns)


def version_spans(versions: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Adds to one row per version its number from 1, oldest first, when the next one took its place
    (``valid_to``), and whether it is the newest. A NULL ``version`` is the oldest."""
    ordered = Window.partitionBy(key).orderBy(F.col(version).asc_nulls_first())
    spans = versions.withColumns(
        {"version": F.row_number().over(ordered), "valid_to": F.lead(version).over(ordered)}
    )
    return spans.withColumn("is_current", F.col("valid_to").isNull())


def duplicate_keys(df: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Keys occurring in more than one row: ``copies`` rows, ``versions`` distinct versions."""
    return (
        df.groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(F.col(version)).alias("versions"),
        )
        .where(F.col("copies") > 1)
    )
