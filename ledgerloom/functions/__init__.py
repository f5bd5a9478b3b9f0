"""Column expressions: pure functions from ``Column`` to ``Column`` that stay inside codegen."""

from ledgerloom.functions.columns import (
    DECIMAL_TYPE,
    TIMESTAMP_TEXT_PATTERN,
    activity_date,
    code_to_string,
    coerce_boolean,
    day_of_month,
    decimal_text_ok,
    format_iso_timestamp,
    normalize_currency_code,
    parse_timestamp_text,
    retention_ratio,
    timestamp_text_ok,
    to_decimal,
    year_of,
)
