"""Classification of transactions by currency pair.

Codes are compared case-insensitively but spaces count, so ``'COP '`` is not ``cop``; NULL and
empty codes never match. All routes are evaluated in one ``CASE`` chain, so a single pass tags
every row and the routes are disjoint by construction; a row no route takes gets NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.columns import normalize_currency_code


@dataclass(frozen=True)
class Route:
    name: str
    src: str
    dst: str


def matches_pair(src: Column, dst: Column, route: Route) -> Column:
    """True when the normalized pair is the route's pair; never NULL."""
    ok = (normalize_currency_code(src) == F.lit(route.src.lower())) & (
        normalize_currency_code(dst) == F.lit(route.dst.lower())
    )
    return F.coalesce(ok, F.lit(False))


def route_column(src: Column, dst: Column, routes: Sequence[Route]) -> Column:
    chain = None
    for r in routes:
        cond = matches_pair(src, dst, r)
        chain = F.when(cond, F.lit(r.name)) if chain is None else chain.when(cond, F.lit(r.name))
    return chain if chain is not None else F.lit(None).cast("string")


def route(
    df: DataFrame,
    routes: Sequence[Route],
    src: str = "asset_src",
    dst: str = "asset_dst",
    name: str = "transaction_type",
) -> DataFrame:
    """Add the route name as ``name``; NULL means unrouted."""
    return df.withColumn(name, route_column(F.col(src), F.col(dst), routes))


def with_all_values(counts: DataFrame, column: str, values: Sequence[str | None]) -> DataFrame:
    """``counts`` with one row for each of ``values`` in ``column``: zeros where none was counted."""
    wanted = counts.sparkSession.createDataFrame([(v,) for v in values], "wanted string")
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts.columns if c != column]
    joined = wanted.join(counts, F.col("wanted").eqNullSafe(F.col(column)), "left")
    return joined.select(F.col("wanted").alias(column), *numbers)
