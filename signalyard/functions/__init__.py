"""Column expressions shared by the operators: text, time and date helpers."""

from signalyard.functions.text import (
    UNICODE_WHITESPACE,
    is_blank,
    normalize_email,
    trim_unicode,
    email_domain,
)
from signalyard.functions.times import (
    is_valid_time,
    local_date,
    local_month,
    parse_utc_time,
    timestamp_literal,
    date_literal,
)

__all__ = [
    "UNICODE_WHITESPACE",
    "is_blank",
    "normalize_email",
    "trim_unicode",
    "email_domain",
    "is_valid_time",
    "local_date",
    "local_month",
    "parse_utc_time",
    "timestamp_literal",
    "date_literal",
]
