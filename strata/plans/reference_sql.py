"""Plain-SQL statements of the silver typing rules, for cross-checking queries in DuckDB.

Every query that can be stated in SQL carries a ``*_SQL`` constant beside its code, written
against the raw tables registered as views under their own names. The constants are composed
from the fragments here, which restate the parsers of ``strata.functions.parse`` in DuckDB:
integers with the fraction truncated, money rounded half up to cents, exact ``yyyy-MM-dd``
dates, and a double-precision percentage rounded to two places from its shortest decimal text.
"""

from __future__ import annotations

from strata.functions.parse import INTEGER_TEXT, ISO_DATE_TEXT, MONEY_TEXT


def sql_int(col: str, type_name: str = "INTEGER") -> str:
    v = f"CAST({col} AS VARCHAR)"
    return (
        f"(CASE WHEN regexp_matches({v}, '{INTEGER_TEXT}') THEN TRY_CAST("
        f"regexp_extract({v}, '^\\s*([+-]?)', 1) || '0' || regexp_extract({v}, '^\\s*[+-]?(\\d*)', 1)"
        f" AS {type_name}) END)"
    )


def sql_money(col: str) -> str:
    v = f"CAST({col} AS VARCHAR)"
    return f"(CASE WHEN regexp_matches({v}, '{MONEY_TEXT}') THEN TRY_CAST(trim({v}) AS DECIMAL(10,2)) END)"


def sql_date(col: str) -> str:
    v = f"CAST({col} AS VARCHAR)"
    return f"(CASE WHEN regexp_matches({v}, '{ISO_DATE_TEXT}') THEN TRY_CAST({v} AS DATE) END)"


def sql_rate(numerator: str, denominator: str) -> str:
    """Percentage as in ``percent_rate``: double quotient x 100, rounded from its decimal text."""
    ratio = f"(CAST({numerator} AS DOUBLE) / NULLIF(CAST({denominator} AS DOUBLE), 0) * 100)"
    return f"TRY_CAST(CAST({ratio} AS VARCHAR) AS DECIMAL(10,2))"


def sql_month(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS DATE)"


SALES_FILE_UNION = (
    "SELECT * FROM order_lines_2020 UNION ALL SELECT * FROM order_lines_2021 "
    "UNION ALL SELECT * FROM order_lines_2022"
)

_CTES = {
    "sales": f"""sales AS (
  SELECT {sql_date('OrderDate')} AS OrderDate, {sql_date('StockDate')} AS StockDate, OrderNumber,
         {sql_int('ProductKey')} AS ProductKey, {sql_int('CustomerKey')} AS CustomerKey,
         {sql_int('TerritoryKey')} AS TerritoryKey, {sql_int('OrderLineItem')} AS OrderLineItem,
         {sql_int('OrderQuantity')} AS OrderQuantity
  FROM ({SALES_FILE_UNION}) s)""",
    "products": f"""products AS (
  SELECT {sql_int('ProductKey')} AS ProductKey, {sql_int('ProductSubcategoryKey')} AS ProductSubcategoryKey,
         ProductSKU, ProductName, ModelName, ProductDescription, ProductColor, ProductSize, ProductStyle,
         {sql_money('ProductCost')} AS ProductCost, {sql_money('ProductPrice')} AS ProductPrice
  FROM product_lookup)""",
    "returns": f"""returns AS (
  SELECT {sql_date('ReturnDate')} AS ReturnDate, {sql_int('TerritoryKey')} AS TerritoryKey,
         {sql_int('ProductKey')} AS ProductKey, {sql_int('ReturnQuantity')} AS ReturnQuantity
  FROM return_lines)""",
    "customers": f"""customers AS (
  SELECT CustomerKey, Prefix, FirstName, LastName, BirthDate, MaritalStatus, Gender, EmailAddress,
         {sql_int('AnnualIncome', 'BIGINT')} AS AnnualIncome, TotalChildren, EducationLevel, Occupation,
         HomeOwner, Prefix || ' ' || FirstName || ' ' || LastName AS Full_Name
  FROM (SELECT {sql_int('CustomerKey')} AS CustomerKey, Prefix, FirstName, LastName,
               {sql_date('BirthDate')} AS BirthDate, MaritalStatus, Gender, EmailAddress, AnnualIncome,
               TotalChildren, EducationLevel, Occupation, HomeOwner
        FROM customer_lookup) c
  WHERE CustomerKey IS NOT NULL AND Prefix IS NOT NULL AND FirstName IS NOT NULL AND LastName IS NOT NULL
    AND BirthDate IS NOT NULL AND MaritalStatus IS NOT NULL AND Gender IS NOT NULL
    AND EmailAddress IS NOT NULL AND AnnualIncome IS NOT NULL AND TotalChildren IS NOT NULL
    AND EducationLevel IS NOT NULL AND Occupation IS NOT NULL AND HomeOwner IS NOT NULL)""",
    "calendar": f"""calendar AS (
  SELECT {sql_date('Date')} AS Date FROM calendar_lookup)""",
    "territories": f"""territories AS (
  SELECT {sql_int('SalesTerritoryKey')} AS SalesTerritoryKey, Region, Country, Continent
  FROM territory_lookup)""",
    "subcategories": f"""subcategories AS (
  SELECT {sql_int('ProductSubcategoryKey')} AS ProductSubcategoryKey, SubcategoryName,
         {sql_int('ProductCategoryKey')} AS ProductCategoryKey
  FROM subcategory_lookup)""",
    "categories": f"""categories AS (
  SELECT {sql_int('ProductCategoryKey')} AS ProductCategoryKey, CategoryName FROM category_lookup)""",
}


def with_tables(*names: str) -> str:
    """A WITH clause defining the named typed tables (sales, products, returns, ...)."""
    return "WITH " + ",\n".join(_CTES[n] for n in names)


def with_tables_and(names: tuple[str, ...], *extra: str) -> str:
    """``with_tables`` followed by further CTEs given as ``name AS (...)`` text."""
    return ",\n".join([with_tables(*names), *extra])
