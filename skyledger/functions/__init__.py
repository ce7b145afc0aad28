"""Column expressions shared by the checks, reports and report text."""

from skyledger.functions.text import (
    blank_to_null,
    first_reason,
    is_decimal_text,
    over_length,
    whole_number,
)
from skyledger.functions.format import board_line, report_lines

__all__ = [
    "blank_to_null",
    "first_reason",
    "is_decimal_text",
    "over_length",
    "whole_number",
    "board_line",
    "report_lines",
]
