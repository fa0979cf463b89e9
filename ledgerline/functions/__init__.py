"""Column expressions shared by the operators: exact money sums, guarded
ratios, lenient parsing of uploaded text and search-pattern building."""

from ledgerline.functions.clock import ntz_literal
from ledgerline.functions.money import exact_sum, money_text, percent, ratio
from ledgerline.functions.text import ascii_lower, contains_pattern

__all__ = [
    "ntz_literal",
    "exact_sum",
    "money_text",
    "percent",
    "ratio",
    "ascii_lower",
    "contains_pattern",
]
