"""Dropping incomplete rows, and keeping the reason when they are set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_null_column(df: DataFrame) -> Column:
    """Name of the first column, in frame order, whose value is NULL; NULL for complete rows."""
    return F.coalesce(*[F.when(F.col(f"`{c}`").isNull(), F.lit(c)) for c in df.columns])


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column."""
    return df.na.drop(how="any")


def incomplete_rows(df: DataFrame, reason: str = "reject_column") -> DataFrame:
    """Rows with a NULL in some column, each with the first such column's name."""
    return df.withColumn(reason, first_null_column(df)).where(F.col(reason).isNotNull())
