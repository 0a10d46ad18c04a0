"""Column expressions used across the warehouse jobs.

Every function here returns a Spark ``Column`` built from built-in
functions, so it stays inside the JVM and whole-stage code generation.
"""

from starmart.functions.numbers import (
    cents,
    coerce_int,
    half_up_ratio,
    item_revenue,
    round_half_even,
    to_decimal_places,
)
from starmart.functions.stamps import (
    floor_div,
    UNKNOWN_DATE_KEY,
    calendar_parts,
    date_key,
    elapsed_days,
    elapsed_micros,
    parse_stamp,
    parse_stamp_strict,
    validity_dates,
)
from starmart.functions.text import (
    normalize_token,
    pad_zip,
    prettify_label,
    sentinel_to_null,
    title_case,
)

__all__ = [
    "UNKNOWN_DATE_KEY",
    "calendar_parts",
    "cents",
    "coerce_int",
    "date_key",
    "elapsed_days",
    "elapsed_micros",
    "floor_div",
    "half_up_ratio",
    "item_revenue",
    "normalize_token",
    "pad_zip",
    "parse_stamp",
    "parse_stamp_strict",
    "prettify_label",
    "round_half_even",
    "sentinel_to_null",
    "title_case",
    "to_decimal_places",
    "validity_dates",
]
