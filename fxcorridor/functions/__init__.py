"""Scalar column expressions: parsing, null-safe arithmetic and labels."""

from fxcorridor.functions.expressions import (
    CURRENCY_CODE_PATTERN,
    ISO_TIMESTAMP_PATTERN,
    KNOWN_STATUSES,
    SUCCESS,
    hour_start,
    minute_start,
    second_start,
    is_currency_code,
    is_finite_nonzero,
    is_finite_positive,
    is_present,
    nan_to_null,
    pair_label,
    parse_created_timestamp,
    parse_iso_timestamp,
    safe_div,
    total,
    week_start,
)

__all__ = [
    "CURRENCY_CODE_PATTERN",
    "ISO_TIMESTAMP_PATTERN",
    "KNOWN_STATUSES",
    "SUCCESS",
    "hour_start",
    "minute_start",
    "second_start",
    "is_currency_code",
    "is_finite_nonzero",
    "is_finite_positive",
    "is_present",
    "nan_to_null",
    "pair_label",
    "parse_created_timestamp",
    "parse_iso_timestamp",
    "safe_div",
    "total",
    "week_start",
]
