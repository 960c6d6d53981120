"""Column expressions shared by every job (parsing, keys, formatting)."""

from complaintlens.functions.text import (
    folded_text,
    is_present,
    present_text,
    whole_number,
    strict_whole_number,
    product_key,
)
from complaintlens.functions.dates import (
    month_end_plus,
    month_label,
    month_index,
    parse_month_argument,
    unix_day,
    with_month,
)
from complaintlens.functions.formatting import two_decimals_text

__all__ = [
    "folded_text",
    "is_present",
    "present_text",
    "whole_number",
    "strict_whole_number",
    "product_key",
    "month_end_plus",
    "month_label",
    "month_index",
    "parse_month_argument",
    "unix_day",
    "with_month",
    "two_decimals_text",
]
