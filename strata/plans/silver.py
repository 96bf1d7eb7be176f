"""Silver typing of the eight retail tables.

Each function takes raw (bronze) frames whose values are text (keys may arrive as ``bigint``)
and returns the typed silver frame. Columns not named in a cast spec pass through unchanged and
in place. All casts of a table are one projection; only customers filter rows, so none of these
plans shuffles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from strata.functions.calendar import (
    day_name,
    month_name,
    start_of_month,
    start_of_quarter,
    start_of_week,
    year_number,
)
from strata.functions.parse import apply_cast_spec
from strata.operators.quarantine import drop_incomplete, incomplete_rows
from strata.operators.stacking import stack

# Silver cast specs: column -> parser ("int", "bigint", "money" or "date").
PRODUCT_SPEC = {"ProductKey": "int", "ProductSubcategoryKey": "int", "ProductCost": "money", "ProductPrice": "money"}
CATEGORY_SPEC = {"ProductCategoryKey": "int"}
TERRITORY_SPEC = {"SalesTerritoryKey": "int"}
CALENDAR_SPEC = {"Date": "date"}
# Customers are typed in two steps around the completeness filter: a bad key or birth date
# removes the row, while a bad income only becomes NULL.
CUSTOMER_SPEC = {"CustomerKey": "int", "BirthDate": "date"}
CUSTOMER_INCOME_SPEC = {"AnnualIncome": "bigint"}
SALES_SPEC = {
    "OrderDate": "date",
    "StockDate": "date",
    "ProductKey": "int",
    "CustomerKey": "int",
    "TerritoryKey": "int",
    "OrderLineItem": "int",
    "OrderQuantity": "int",
}
RETURNS_SPEC = {"ReturnDate": "date", "TerritoryKey": "int", "ProductKey": "int", "ReturnQuantity": "int"}

# Silver table names, in the order the build writes them.
SILVER_TABLES = (
    "Product_Lookup",
    "Product_Category_Lookup",
    "Product_Subcategory_Lookup",
    "Customer_Lookup",
    "Territory_Lookup",
    "Calendar_Lookup",
    "Sales_Data",
    "Returns_Data",
)


def silver_product_of(raw: DataFrame) -> DataFrame:
    """Integer keys and two-place money; repeated rows and keys are kept."""
    return apply_cast_spec(raw, PRODUCT_SPEC)


def silver_category_of(raw: DataFrame) -> DataFrame:
    return apply_cast_spec(raw, CATEGORY_SPEC)


def silver_subcategory_of(raw: DataFrame) -> DataFrame:
    """No typing: every value stays text as landed (integers written as plain digits)."""
    return raw.select([F.col(f"`{c}`").cast("string").alias(c) for c in raw.columns])


def silver_customer_of(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Key and birth date typed, incomplete rows dropped, ``Full_Name`` added, income typed.

    ``Full_Name`` is Prefix, FirstName and LastName joined by single spaces, untrimmed. When an
    ``observation`` is given, the number of customers kept is reported through it as
    ``customers_kept`` by whichever action runs the plan.
    """
    keyed = apply_cast_spec(raw, CUSTOMER_SPEC)
    complete = drop_incomplete(keyed)
    named = complete.withColumn("Full_Name", F.concat_ws(" ", "Prefix", "FirstName", "LastName"))
    typed = apply_cast_spec(named, CUSTOMER_INCOME_SPEC)
    if observation is not None:
        typed = typed.observe(observation, F.count(F.lit(1)).alias("customers_kept"))
    return typed


def customer_rejects_of(raw: DataFrame) -> DataFrame:
    """The customers ``silver_customer_of`` drops, each with the first column (in input order)
    that is NULL after the key and birth-date parse; a bad income alone never rejects a row."""
    keyed = apply_cast_spec(raw, CUSTOMER_SPEC)
    return incomplete_rows(keyed, "reject_column").select("CustomerKey", "reject_column")


def silver_territory_of(raw: DataFrame) -> DataFrame:
    return apply_cast_spec(raw, TERRITORY_SPEC)


def silver_calendar_of(raw: DataFrame) -> DataFrame:
    """Parsed date plus names and period starts; ``Start_of_Year`` is the year number (int)."""
    typed = apply_cast_spec(raw, CALENDAR_SPEC)
    d = F.col("Date")
    return typed.withColumns(
        {
            "Day_Name": day_name(d),
            "Month_Name": month_name(d),
            "Start_of_Week": start_of_week(d),
            "Start_of_Month": start_of_month(d),
            "Start_of_Quarter": start_of_quarter(d),
            "Start_of_Year": year_number(d),
        }
    )


def silver_sales_of(files: Sequence[DataFrame], labels: Sequence[str] | None = None) -> DataFrame:
    """Stack the yearly files column by column (their layouts must agree) and type them.

    Every row is kept: repeats, late rows and rows dated in another year alike.
    ``OrderNumber`` stays text.
    """
    return apply_cast_spec(stack(files, labels=labels), SALES_SPEC)


def silver_returns_of(raw: DataFrame) -> DataFrame:
    return apply_cast_spec(raw, RETURNS_SPEC)
