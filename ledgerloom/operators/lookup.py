"""Left lookups of attributes from a dimension, safe against duplicates, NULLs and hot keys.

A lookup keeps exactly one output row per left row:

* the right side is first reduced to one row per key (``first_match``), as an aggregate, so
  repeated keys collapse map-side instead of piling into one task;
* keys are compared as text, and a NULL key never matches;
* rows with a NULL key, which match nothing, are spread over the join's tasks by a hash of the row;
* the rows of a busy key (one merchant holding a large share of the ledger, a processor handling half of
  the remittances) are split by Spark's adaptive skew-join handling, from the sizes that the shuffle has
  measured. ``SALT`` is a second join key, so both sides are always shuffled for the join, as that needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEFT_KEY = "__lookup_lkey"
RIGHT_KEY = "__lookup_rkey"
MATCHED = "__lookup_matched"
SALT = "__lookup_salt"
RIGHT_SALT = "__lookup_rsalt"

# Over how many values rows with a NULL key, which meet nobody, are spread.
NULL_SPREAD = 1 << 16


def _text(c: Column) -> Column:
    return c.cast("string")


def first_match(
    right: DataFrame, key: str, order_by: Sequence[str] | None = None, key_as_text: bool = True
) -> DataFrame:
    """One row per non-NULL key: the first in ascending order of ``order_by`` (default: every
    non-key column in order), NULLs last; remaining ties are broken by the row's values, so the
    choice never depends on input order or partitioning.

    Written as ``groupBy(key).agg(min(struct))``: partial aggregation keeps a repeated key from
    concentrating its copies in one task.
    """
    others = [c for c in right.columns if c != key]
    order = list(order_by) if order_by else others
    sort_fields = []
    for i, c in enumerate(order):
        sort_fields += [F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}")]
    packed = F.struct(
        F.struct(*sort_fields).alias("k"), F.struct(*[F.col(c) for c in others]).alias("row")
    )
    group_key = _text(F.col(key)) if key_as_text else F.col(key)
    grouped = (
        right.where(F.col(key).isNotNull())
        .groupBy(group_key.alias(RIGHT_KEY))
        .agg(F.min(packed).alias("__first"), F.first(F.col(key)).alias("__key_value"))
    )
    return grouped.select(
        F.col(RIGHT_KEY),
        F.col("__key_value").alias(key),
        *[F.col("__first.row").getField(c).alias(c) for c in others],
    )


def _keyed(left: DataFrame, left_key: str) -> DataFrame:
    """``left`` with its key as text, and a salt: 0 unless the key is NULL. Select the columns that are
    needed before a lookup."""
    keyed = left.withColumn(LEFT_KEY, _text(F.col(left_key)))
    spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in left.columns]), F.lit(NULL_SPREAD))
    return keyed.withColumn(SALT, F.when(F.col(LEFT_KEY).isNull(), spread).otherwise(F.lit(0)))


def _joined(keyed: DataFrame, right: DataFrame) -> DataFrame:
    """The left join of both sides' keys. The right salt is 0, in a form that the optimizer keeps."""
    right = right.withColumn(RIGHT_SALT, F.pmod(F.length(RIGHT_KEY), F.lit(1)).cast("long"))
    return keyed.join(right, (F.col(LEFT_KEY) == F.col(RIGHT_KEY)) & (F.col(SALT) == F.col(RIGHT_SALT)), "left")


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    prefix: str = "",
    order_by: Sequence[str] | None = None,
    matched: str | None = None,
    right_unique: bool = False,
) -> DataFrame:
    """Left-join one deduplicated right row per left row.

    ``right_unique`` skips the reduction to one row per key when the caller already did it
    (a dimension built by ``first_match``), saving a shuffle.

    Every right column, key included, is renamed ``prefix + name``. When that name already exists
    on the left, the right value replaces it on matched rows only (a matched NULL wins), and the
    left value stays on unmatched rows. ``matched`` names an optional boolean output column.
    """
    if right_unique:
        r = right.where(F.col(right_key).isNotNull()).select(
            _text(F.col(right_key)).alias(RIGHT_KEY), *[F.col(c) for c in right.columns]
        )
    else:
        r = first_match(right, right_key, order_by)
    right_cols = [c for c in r.columns if c != RIGHT_KEY]
    right_types = {c: r.schema[c].dataType for c in right_cols}
    internal = {c: f"__r{i}" for i, c in enumerate(right_cols)}
    rr = r.select(
        F.col(RIGHT_KEY),
        *[F.col(c).alias(internal[c]) for c in right_cols],
        F.lit(True).alias(MATCHED),
    )
    left_cols = left.columns
    joined = _joined(_keyed(left, left_key), rr)

    is_matched = F.coalesce(F.col(MATCHED), F.lit(False))
    out_cols = []
    taken = set()
    for c in left_cols:
        target = [rc for rc in right_cols if prefix + rc == c]
        if target:
            out_cols.append(F.when(is_matched, F.col(internal[target[0]])).otherwise(F.col(c)).alias(c))
            taken.add(target[0])
        else:
            out_cols.append(F.col(f"`{c}`"))
    for rc in right_cols:
        if rc not in taken:
            out_cols.append(F.col(internal[rc]).cast(right_types[rc]).alias(prefix + rc))
    if matched:
        out_cols.append(is_matched.alias(matched))
    return joined.select(*out_cols)


def key_matches(
    left: DataFrame,
    keys: DataFrame,
    left_key: str,
    key: str,
    name: str,
) -> DataFrame:
    """Flag each left row whose key equals, as text, a key of ``keys``; NULL never matches.

    The key side is reduced to distinct values first, so the flag never multiplies rows.
    """
    distinct = (
        keys.select(_text(F.col(key)).alias(RIGHT_KEY))
        .where(F.col(RIGHT_KEY).isNotNull())
        .distinct()
    )
    joined = _joined(_keyed(left, left_key), distinct.withColumn(MATCHED, F.lit(True)))
    return joined.select(
        *[F.col(f"`{c}`") for c in left.columns], F.coalesce(F.col(MATCHED), F.lit(False)).alias(name)
    )


def stacked_keys(df: DataFrame, columns: Sequence[str], role: str = "role", key: str = "key") -> DataFrame:
    """One row per (input row, column): the column name as ``role`` and its value as text."""
    pairs = F.array(
        *[F.struct(F.lit(c).alias(role), _text(F.col(c)).alias(key)) for c in columns]
    )
    return df.select("*", F.explode(pairs).alias("__pair")).select(
        *df.columns, F.col(f"__pair.{role}").alias(role), F.col(f"__pair.{key}").alias(key)
    )


def lookup_roles(
    left: DataFrame,
    right: DataFrame,
    roles: Sequence[str],
    right_key: str,
    row_id: str,
    right_unique: bool = False,
) -> DataFrame:
    """Look several key columns up in one right side, adding ``<role>_<column>`` for each right
    column (``<role>_id``, ``<role>_first_name``, ...).

    The keys are stacked and joined once, without the NULL ones; what they found goes back to its row
    by ``row_id``, which must be unique."""
    keys = stacked_keys(left.select(row_id, *roles), roles).select(row_id, "role", "key").where("key IS NOT NULL")
    found = lookup_join(
        keys, right, "key", right_key, prefix="found_", matched=MATCHED, right_unique=right_unique
    ).where(MATCHED)
    details = F.struct(*[F.col(f"found_{c}").alias(c) for c in right.columns])
    per_row = found.groupBy(row_id).agg(
        *[F.max(F.when(F.col("role") == role, details)).alias(f"__{role}") for role in roles]
    )
    added = [F.col(f"__{role}").getField(c).alias(f"{role}_{c}") for role in roles for c in right.columns]
    return left.join(per_row, row_id, "left").select(*left.columns, *added)
