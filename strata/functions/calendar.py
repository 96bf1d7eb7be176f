"""Calendar attributes derived from a date column.

Names are full English names; week starts are Mondays. ``year_number`` is the year as an
integer: the silver calendar publishes it under the name ``Start_of_Year`` although it is not
a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_name(d: Column) -> Column:
    """Full weekday name, Monday to Sunday."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full month name, January to December."""
    return F.date_format(d, "MMMM")


def start_of_week(d: Column) -> Column:
    """The Monday on or before the date, possibly in the year before."""
    return F.trunc(d, "week")


def start_of_month(d: Column) -> Column:
    return F.trunc(d, "month")


def start_of_quarter(d: Column) -> Column:
    """1 January, 1 April, 1 July or 1 October."""
    return F.trunc(d, "quarter")


def year_number(d: Column) -> Column:
    return F.year(d)
