"""Data-quality checks on the landed retail tables.

They explain where silver typing and the measures lose or multiply rows: values that fail to
parse, customers the completeness rule drops, lines and returns that pair with no product,
repeated lines, product keys held by several rows, dates outside the calendar, late lines and
column names that would collide when cleaned. Wherever the answer is per key or per date, rows
are aggregated before they are compared with a lookup, so the anti-joins run on small inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.names import GOLD_CHARS, SILVER_CHARS
from strata.functions.parse import cast_failures, to_date, to_integer, to_money
from strata.plans.reference_sql import (
    SALES_FILE_UNION,
    sql_date,
    sql_int,
    sql_money,
    with_tables,
)
from strata.plans.silver import customer_rejects_of
from strata.plans.tables import RetailTables
from strata.session import scratch_path
from strata.sources.landed import REMOTE_TABLES, SALES_FILES, SOURCE_TABLES
from strata.sources.sinks import read_table, write_table

_SALES_CHECKS = {"OrderDate": "date", "StockDate": "date", "OrderLineItem": "int", "OrderQuantity": "int"}

# The text columns silver typing parses, per raw table, in report order.
PARSED_COLUMNS = (
    ("product_lookup", {"ProductCost": "money", "ProductPrice": "money"}),
    ("customer_lookup", {"BirthDate": "date", "AnnualIncome": "bigint"}),
    ("calendar_lookup", {"Date": "date"}),
    *((name, _SALES_CHECKS) for name in SALES_FILES),
    ("return_lines", {"ReturnDate": "date", "ReturnQuantity": "int"}),
)


def bronze_cast_failures(spark: SparkSession, source: str) -> DataFrame:
    """Per parsed column: values present, and present values that typing turns into NULL.

    One aggregate pass per table; every row counts, repeats included and customers before the
    completeness rule.
    """
    t = RetailTables(spark, source)
    parts = []
    for table, spec in PARSED_COLUMNS:
        raw = t.raw(table)
        flags = cast_failures(raw, spec)
        aggs = []
        for name, (present, failed) in flags.items():
            aggs.append(F.count(F.when(present, True)).alias(f"{name}__non_null"))
            aggs.append(F.count(F.when(failed, True)).alias(f"{name}__failed"))
        counts = raw.agg(*aggs)
        entries = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(name).alias("column_name"),
                F.col(f"{name}__non_null").alias("non_null"),
                F.col(f"{name}__failed").alias("failed"),
            )
            for name in spec
        ]
        parts.append(counts.select(F.inline(F.array(*entries))))
    return reduce(DataFrame.unionByName, parts)


def customer_rejects(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Customers the silver cleaning drops, with the first column that is NULL after parsing.

    They are written to the quarantine table ``target``, by default in the session's scratch folder, and read back from there.
    ``bronze_to_silver(..., rejects_dir=...)`` writes them while building silver.
    """
    target = target or scratch_path(spark, "customer-rejects")
    write_table(customer_rejects_of(RetailTables(spark, source).raw("customer_lookup")), target)
    return read_table(spark, target)


def _orphans(rows: DataFrame, products: DataFrame, count_name: str, quantity: str) -> DataFrame:
    per_key = rows.groupBy("ProductKey").agg(
        F.count(F.lit(1)).alias(count_name), F.sum(quantity).cast("bigint").alias("quantity")
    )
    known = products.where(F.col("ProductKey").isNotNull()).select("ProductKey").distinct()
    return per_key.join(known, "ProductKey", "left_anti")


def sales_orphan_lines(spark: SparkSession, source: str) -> DataFrame:
    """Sales lines left out of revenue and cost because no product row has their key."""
    t = RetailTables(spark, source)
    return _orphans(t.sales(), t.products(), "lines", "OrderQuantity")


def returns_orphan_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return rows whose product key matches no product row."""
    t = RetailTables(spark, source)
    return _orphans(t.returns(), t.products(), "return_rows", "ReturnQuantity")


def duplicate_order_lines(spark: SparkSession, source: str) -> DataFrame:
    """Raw sales lines, compared on all columns as landed, that occur more than once."""
    t = RetailTables(spark, source)
    raw = reduce(DataFrame.union, t.raw_sales_files())
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def product_duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Product keys held by two or more rows, their distinct prices, and whether all rows match."""
    t = RetailTables(spark, source)
    raw = t.raw("product_lookup")
    keyed = raw.select(
        to_integer(raw, "ProductKey").alias("ProductKey"),
        to_money(raw, "ProductPrice").alias("price"),
        F.struct(*[F.col(f"`{c}`") for c in raw.columns]).alias("raw_row"),
    )
    per_key = keyed.where(F.col("ProductKey").isNotNull()).groupBy("ProductKey").agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.count_distinct("price").alias("distinct_prices"),
        F.count_distinct("raw_row").alias("variants"),
    )
    return per_key.where(F.col("product_rows") >= 2).select(
        "ProductKey", "product_rows", "distinct_prices", (F.col("variants") == 1).alias("identical")
    )


def dates_outside_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Sales and return dates that have no calendar row, with their number of rows."""
    t = RetailTables(spark, source)
    days = t.calendar().where(F.col("Date").isNotNull()).select(F.col("Date").alias("event_date")).distinct()

    def outside(frame: DataFrame, column: str, label: str) -> DataFrame:
        per_day = (
            frame.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("event_date"))
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        return per_day.join(days, "event_date", "left_anti").select(F.lit(label).alias("source"), "event_date", "row_count")

    return outside(t.sales(), "OrderDate", "sales").unionByName(outside(t.returns(), "ReturnDate", "returns"))


def late_lines_by_file(spark: SparkSession, source: str) -> DataFrame:
    """Lines whose order year differs from the year of the file they arrived in."""
    t = RetailTables(spark, source)
    parts = []
    for name, file_year in SALES_FILES.items():
        raw = t.raw(name)
        ordered = to_date(raw, "OrderDate")
        parts.append(
            raw.select(F.lit(file_year).alias("file_year"), F.year(ordered).alias("order_year"), "OrderNumber")
            .where(F.col("order_year").isNotNull() & (F.col("order_year") != F.col("file_year")))
        )
    late = reduce(DataFrame.union, parts)
    return late.groupBy("file_year", "order_year").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("OrderNumber").alias("orders")
    )


def _cleaned(name: F.Column, chars: tuple[str, ...]) -> F.Column:
    pattern = "[" + "".join("\\" + c if c in "-/" else c for c in chars) + "]"
    return F.lower(F.regexp_replace(name, pattern, "_"))


def column_name_collisions(spark: SparkSession, source: str, tables=SOURCE_TABLES + REMOTE_TABLES) -> DataFrame:
    """Column names that collide after silver or gold cleaning (compared without case).

    Only table schemas are read; the check runs before any write so a doomed write never starts.
    """
    t = RetailTables(spark, source)
    names = [(table, column) for table in tables for column in t.raw(table).columns]
    columns = spark.createDataFrame(names, "table_name string, original string")
    layers = [
        columns.select("table_name", F.lit(layer).alias("layer"), _cleaned(F.col("original"), chars).alias("cleaned_name"), "original")
        for layer, chars in (("silver", SILVER_CHARS), ("gold", GOLD_CHARS))
    ]
    grouped = reduce(DataFrame.union, layers).groupBy("table_name", "layer", "cleaned_name").agg(
        F.sort_array(F.collect_set("original")).alias("originals")
    )
    return grouped.where(F.size("originals") >= 2)


# Reference SQL -------------------------------------------------------------------------

_SQL_PARSERS = {"money": sql_money, "date": sql_date, "int": sql_int, "bigint": lambda c: sql_int(c, "BIGINT")}

BRONZE_CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, CAST(count({col}) AS BIGINT) AS non_null, "
    f"CAST(count(*) FILTER (WHERE {col} IS NOT NULL AND {_SQL_PARSERS[kind](col)} IS NULL) AS BIGINT) AS failed "
    f"FROM {table}"
    for table, spec in PARSED_COLUMNS
    for col, kind in spec.items()
)

_CUSTOMER_COLUMNS = ("CustomerKey", "Prefix", "FirstName", "LastName", "BirthDate", "MaritalStatus", "Gender",
                     "EmailAddress", "AnnualIncome", "TotalChildren", "EducationLevel", "Occupation", "HomeOwner")

CUSTOMER_REJECTS_SQL = f"""SELECT CustomerKey, reject_column FROM (
  SELECT CustomerKey, CASE {' '.join(f"WHEN {c} IS NULL THEN '{c}'" for c in _CUSTOMER_COLUMNS)} END AS reject_column
  FROM (SELECT {sql_int('CustomerKey')} AS CustomerKey, Prefix, FirstName, LastName, {sql_date('BirthDate')} AS BirthDate,
               MaritalStatus, Gender, EmailAddress, AnnualIncome, TotalChildren, EducationLevel, Occupation, HomeOwner
        FROM customer_lookup) c) r
WHERE reject_column IS NOT NULL"""

SALES_ORPHAN_LINES_SQL = f"""{with_tables('sales', 'products')}
SELECT ProductKey, CAST(count(*) AS BIGINT) AS lines, CAST(sum(OrderQuantity) AS BIGINT) AS quantity
FROM sales s WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductKey = s.ProductKey)
GROUP BY ProductKey"""

RETURNS_ORPHAN_LINES_SQL = f"""{with_tables('returns', 'products')}
SELECT ProductKey, CAST(count(*) AS BIGINT) AS return_rows, CAST(sum(ReturnQuantity) AS BIGINT) AS quantity
FROM returns r WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductKey = r.ProductKey)
GROUP BY ProductKey"""

DUPLICATE_ORDER_LINES_SQL = f"""SELECT OrderDate, StockDate, OrderNumber, ProductKey, CustomerKey, TerritoryKey,
       OrderLineItem, OrderQuantity, CAST(count(*) AS BIGINT) AS copies
FROM ({SALES_FILE_UNION}) s
GROUP BY ALL HAVING count(*) >= 2"""

PRODUCT_DUPLICATE_KEYS_SQL = f"""{with_tables('products')},
g AS (SELECT {sql_int('ProductKey')} AS k, ProductKey, ProductSubcategoryKey, ProductSKU, ProductName, ModelName,
             ProductDescription, ProductColor, ProductSize, ProductStyle, ProductCost, ProductPrice, count(*) AS c
      FROM product_lookup GROUP BY ALL),
v AS (SELECT k, sum(c) AS n, count(*) AS variants FROM g WHERE k IS NOT NULL GROUP BY k),
p AS (SELECT ProductKey AS k, count(DISTINCT ProductPrice) AS prices FROM products WHERE ProductKey IS NOT NULL GROUP BY 1)
SELECT v.k AS ProductKey, CAST(v.n AS BIGINT) AS product_rows, CAST(p.prices AS BIGINT) AS distinct_prices,
       v.variants = 1 AS identical
FROM v JOIN p ON v.k = p.k WHERE v.n >= 2"""

DATES_OUTSIDE_CALENDAR_SQL = f"""{with_tables('sales', 'returns', 'calendar')}
SELECT 'sales' AS source, OrderDate AS event_date, CAST(count(*) AS BIGINT) AS row_count FROM sales
WHERE OrderDate IS NOT NULL AND OrderDate NOT IN (SELECT Date FROM calendar WHERE Date IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'returns', ReturnDate, CAST(count(*) AS BIGINT) FROM returns
WHERE ReturnDate IS NOT NULL AND ReturnDate NOT IN (SELECT Date FROM calendar WHERE Date IS NOT NULL) GROUP BY 2"""

LATE_LINES_BY_FILE_SQL = "SELECT file_year, order_year, CAST(count(*) AS BIGINT) AS lines, " \
    "CAST(count(DISTINCT OrderNumber) AS BIGINT) AS orders FROM (\n" + "\nUNION ALL\n".join(
        f"SELECT {year} AS file_year, CAST(year({sql_date('OrderDate')}) AS INTEGER) AS order_year, OrderNumber FROM {name}"
        for name, year in SALES_FILES.items()
    ) + "\n) l WHERE order_year IS NOT NULL AND order_year <> file_year GROUP BY file_year, order_year"

COLUMN_NAME_COLLISIONS_SQL = f"""WITH c AS (
  SELECT table_name, column_name FROM information_schema.columns
  WHERE table_name IN ({', '.join(f"'{n}'" for n in SOURCE_TABLES + REMOTE_TABLES)})),
l AS (SELECT table_name, 'silver' AS layer, lower(regexp_replace(column_name, '[ \\-]', '_', 'g')) AS cleaned_name,
             column_name FROM c
      UNION ALL
      SELECT table_name, 'gold', lower(regexp_replace(column_name, '[ \\-/]', '_', 'g')), column_name FROM c)
SELECT table_name, layer, cleaned_name, list_sort(list(DISTINCT column_name)) AS originals
FROM l GROUP BY table_name, layer, cleaned_name HAVING count(DISTINCT column_name) >= 2"""
