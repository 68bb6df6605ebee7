"""Column expressions: pure functions from Columns to Columns.

Everything here stays inside Spark's generated code; no Python runs per row.
"""

from ordwise.functions.parsing import (
    month_label,
    month_start,
    parse_amount,
    parse_quantity,
    parse_timestamp_utc,
)
from ordwise.functions.phones import phone_blank_null, phone_last10, phone_normalize
from ordwise.functions.text import (
    NULL_TOKENS,
    default_region,
    empty_to_null,
    fill_missing,
    fold_key,
    let,
    trim_ws,
)

__all__ = [
    "NULL_TOKENS",
    "default_region",
    "empty_to_null",
    "fill_missing",
    "fold_key",
    "let",
    "month_label",
    "month_start",
    "parse_amount",
    "parse_quantity",
    "parse_timestamp_utc",
    "phone_blank_null",
    "phone_last10",
    "phone_normalize",
    "trim_ws",
]
