"""Coercions and small derived values, written as built-in Spark expressions.

Everything here returns a ``Column`` and runs in the JVM: no Python UDF is involved, so the
expressions take part in whole-stage code generation and predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact money type of the warehouse: 38 digits, 9 of them after the point.
DECIMAL_TYPE = "decimal(38,9)"

# Accepted shapes of a time written as text: a date alone (midnight), or a date, 'T' or a space,
# a time of day, an optional fraction of a second and an optional trailing 'Z' (UTC wall clock).
TIMESTAMP_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?)?\z"

# Text forms a boolean field accepts, lower-cased.
TRUTHY = ("1", "t", "true", "y", "yes", "on")
FALSY = ("0", "f", "false", "n", "no", "off")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_currency_code(c: Column | str) -> Column:
    """Lower-case a currency code; empty text becomes NULL. Spaces are kept on purpose."""
    c = _col(c)
    return F.lower(F.nullif(c, F.lit("")))


def code_to_string(c: Column | str) -> Column:
    """Render an integer code as decimal text, where 0 (like NULL) means 'no value'."""
    c = _col(c)
    return F.nullif(c, F.lit(0)).cast("string")


def to_decimal(c: Column | str) -> Column:
    """Exact decimal of a numeric text, rounded half-up past nine places.

    NULL for NULL, NaN, infinity, non-numbers and values too large for ``decimal(38,9)``.
    """
    return _col(c).try_cast(DECIMAL_TYPE)


def decimal_text_ok(c: Column | str) -> Column:
    """True when the text is NULL or converts to ``decimal(38,9)``; never NULL."""
    c = _col(c)
    return c.isNull() | to_decimal(c).isNotNull()


def parse_timestamp_text(c: Column | str) -> Column:
    """Zone-less timestamp of an exported time text, NULL when the text is malformed.

    The shape is checked first, because Spark's cast alone accepts forms such as ``2020`` or
    ``2020-1-1``. A date alone means midnight; a trailing 'Z' is dropped, not applied; a fraction
    is kept to microseconds. Impossible dates (``0000-00-00``, ``2020-02-30``) give NULL.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, "Z$", "")
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), stripped.try_cast("timestamp_ntz"))


def timestamp_text_ok(c: Column | str) -> Column:
    """True when the text is NULL or a well-formed, real date or time; never NULL."""
    c = _col(c)
    return c.isNull() | parse_timestamp_text(c).isNotNull()


def time_of_millis(c: Column | str) -> Column:
    """Zone-less UTC time of milliseconds since 1970; NULL outside the years 1 to 9999."""
    c = _col(c)
    seconds = c.try_cast("decimal(15,0)") * F.lit("0.001").cast("decimal(4,3)")
    time = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.when(c.between(-62_135_596_800_000, 253_402_300_799_999), time)


def coerce_boolean(c: Column | str) -> Column:
    """Boolean of a flag written as text (1/0, t/f, true/false, y/n, yes/no, on/off)."""
    s = F.lower(F.trim(_col(c).cast("string")))
    return F.when(s.isin(*TRUTHY), F.lit(True)).when(s.isin(*FALSY), F.lit(False))


def format_iso_timestamp(c: Column | str) -> Column:
    """ISO 8601 text of a timestamp, with six fraction digits only when they are not all zero."""
    text = F.replace(_col(c).cast("timestamp_ntz").cast("string"), F.lit(" "), F.lit("T"))
    parts = F.split(text, r"\.")  # the text of a zone-less time leaves trailing zeros out
    fraction = F.try_element_at(parts, F.lit(2))
    return F.when(fraction.isNull(), text).otherwise(F.concat(parts[0], F.lit("."), F.rpad(fraction, 6, "0")))


def activity_date(c: Column | str) -> Column:
    """Calendar date of a zone-less time."""
    return F.to_date(_col(c))


def retention_ratio(total: Column | str, new: Column | str, prev: Column | str) -> Column:
    """``(total - new) / prev`` as an exact quotient rounded half-up to nine places.

    The division is decimal, not floating point, so the ninth digit is exact. A zero or NULL
    ``prev`` gives NULL instead of an error.
    """
    num = (_col(total) - _col(new)).cast("decimal(20,0)")
    den = F.nullif(_col(prev), F.lit(0)).cast("decimal(20,0)")
    # Half up in one rounding: (2 * |num| * 10^9 + den) div (2 * den), in units of 10^-9.
    doubled = F.abs(num) * F.lit(2_000_000_000).cast("decimal(10,0)") + den
    units = F.call_function("div", doubled, den * F.lit(2).cast("decimal(1,0)")).cast("decimal(19,0)")
    sign = F.when(num < 0, F.lit(-1)).otherwise(F.lit(1)).cast("decimal(1,0)")
    return (units * F.lit("0.000000001").cast("decimal(10,9)") * sign).cast(DECIMAL_TYPE)


def day_of_month(c: Column | str) -> Column:
    return F.dayofmonth(_col(c))


def year_of(c: Column | str) -> Column:
    return F.year(_col(c))
