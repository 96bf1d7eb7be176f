"""The eight silver tables as queries over a landing folder.

Each takes ``(spark, source)`` where ``source`` holds the raw tables, and returns the typed
silver frame with the columns and order the silver layer publishes (before name cleaning,
which changes none of these names).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from strata.plans.reference_sql import sql_date, sql_int, with_tables
from strata.plans.tables import RetailTables


def silver_product(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    return RetailTables(spark, source, layout).products()


def silver_category(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    return RetailTables(spark, source, layout).categories()


def silver_subcategory(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    return RetailTables(spark, source, layout).subcategories()


def silver_customer(spark: SparkSession, source: str, layout: str = "parquet", observation: Observation | None = None) -> DataFrame:
    """Typed, complete customers; ``observation`` reports the number kept as ``customers_kept``."""
    return RetailTables(spark, source, layout).customers(observation or Observation())


def silver_territory(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    return RetailTables(spark, source, layout).territories()


def silver_calendar(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    return RetailTables(spark, source, layout).calendar()


def silver_sales(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    return RetailTables(spark, source, layout).sales()


def silver_returns(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    return RetailTables(spark, source, layout).returns()


# Reference SQL -------------------------------------------------------------------------

SILVER_PRODUCT_SQL = f"""{with_tables('products')}
SELECT * FROM products"""

SILVER_CATEGORY_SQL = f"""SELECT {sql_int('ProductCategoryKey')} AS ProductCategoryKey, CategoryName
FROM category_lookup"""

SILVER_SUBCATEGORY_SQL = """SELECT CAST(ProductSubcategoryKey AS VARCHAR) AS ProductSubcategoryKey,
       CAST(SubcategoryName AS VARCHAR) AS SubcategoryName,
       CAST(ProductCategoryKey AS VARCHAR) AS ProductCategoryKey
FROM subcategory_lookup"""

SILVER_CUSTOMER_SQL = f"""{with_tables('customers')}
SELECT * FROM customers"""

SILVER_TERRITORY_SQL = f"""SELECT {sql_int('SalesTerritoryKey')} AS SalesTerritoryKey, Region, Country, Continent
FROM territory_lookup"""

SILVER_CALENDAR_SQL = f"""SELECT d AS Date, CASE WHEN d IS NOT NULL THEN dayname(d) END AS Day_Name,
       CASE WHEN d IS NOT NULL THEN monthname(d) END AS Month_Name,
       CAST(date_trunc('week', d) AS DATE) AS Start_of_Week,
       CAST(date_trunc('month', d) AS DATE) AS Start_of_Month,
       CAST(date_trunc('quarter', d) AS DATE) AS Start_of_Quarter,
       CAST(year(d) AS INTEGER) AS Start_of_Year
FROM (SELECT {sql_date('Date')} AS d FROM calendar_lookup) c"""

SILVER_SALES_SQL = f"""{with_tables('sales')}
SELECT * FROM sales"""

SILVER_RETURNS_SQL = f"""{with_tables('returns')}
SELECT * FROM returns"""

