"""Reusable DataFrame operators."""

from strata.operators.combine import combine_on, percent_rate
from strata.operators.pairing import (
    line_totals,
    money_total,
    pair_totals,
    priced_lines,
    product_sums,
    profit,
)
from strata.operators.quarantine import drop_incomplete, first_null_column, incomplete_rows
from strata.operators.stacking import LayoutMismatch, stack

__all__ = [
    "LayoutMismatch",
    "combine_on",
    "drop_incomplete",
    "first_null_column",
    "incomplete_rows",
    "line_totals",
    "money_total",
    "pair_totals",
    "percent_rate",
    "priced_lines",
    "product_sums",
    "profit",
    "stack",
]
