"""Column expressions: lenient parsers, calendar attributes and column-name cleaning."""

from strata.functions.calendar import (
    day_name,
    month_name,
    start_of_month,
    start_of_quarter,
    start_of_week,
    year_number,
)
from strata.functions.parse import (
    apply_cast_spec,
    parse_date,
    parse_date_time,
    parse_integer,
    parse_money,
    to_date,
    to_integer,
    to_money,
)

__all__ = [
    "apply_cast_spec",
    "day_name",
    "month_name",
    "parse_date",
    "parse_date_time",
    "parse_integer",
    "parse_money",
    "start_of_month",
    "start_of_quarter",
    "start_of_week",
    "to_date",
    "to_integer",
    "to_money",
    "year_number",
]
