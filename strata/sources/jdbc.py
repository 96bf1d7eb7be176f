"""Reading a relational source over JDBC.

* ``jdbc_query``: runs a query in the source database (for example a catalog listing) and
  returns its rows.
* ``jdbc_table``: reads a whole table. With a numeric ``partition_column`` the read is split into
  ``num_partitions`` range queries whose bounds come from one ``min``/``max`` query, so a large
  table is read by many executors instead of one connection.
* ``jdbc_base_tables``: the (schema, table) pairs of base tables, views left out; the equality
  filter on the table type runs in the database.

Identifiers are quoted, since source table names may contain spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Catalog query that lists base tables in databases following the SQL standard's views.
INFORMATION_SCHEMA_TABLES = (
    "SELECT TABLE_SCHEMA, TABLE_NAME, TABLE_TYPE FROM INFORMATION_SCHEMA.TABLES"
)


def _reader(spark: SparkSession, url: str, properties: dict[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader


def jdbc_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    return _reader(spark, url, properties).option("query", sql).load()


def quote_identifier(name: str, quote: str = '"') -> str:
    return quote + name.replace(quote, quote * 2) + quote


def jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    *,
    schema: str | None = None,
    partition_column: str | None = None,
    num_partitions: int = 8,
    quote: str = '"',
) -> DataFrame:
    """Read ``schema.table``; range-partitioned on ``partition_column`` when given."""
    qualified = quote_identifier(table, quote)
    if schema:
        qualified = f"{quote_identifier(schema, quote)}.{qualified}"
    reader = _reader(spark, url, properties).option("dbtable", qualified)
    if partition_column:
        col = quote_identifier(partition_column, quote)
        bounds = jdbc_query(spark, url, f"SELECT MIN({col}) AS lo, MAX({col}) AS hi FROM {qualified}", properties)
        lo, hi = bounds.first()
        if lo is not None:
            reader = (
                reader.option("partitionColumn", col)
                .option("lowerBound", str(lo))
                .option("upperBound", str(hi))
                .option("numPartitions", str(num_partitions))
            )
    return reader.load()


def jdbc_base_tables(
    spark: SparkSession,
    url: str,
    properties: dict[str, str] | None = None,
    catalog_sql: str = INFORMATION_SCHEMA_TABLES,
    base_table_type: str = "BASE TABLE",
) -> DataFrame:
    """(schema, table) of every base table, with the table-type filter pushed to the database."""
    listing = jdbc_query(spark, url, catalog_sql, properties)
    return listing.where(F.col("TABLE_TYPE") == base_table_type).select(
        F.col("TABLE_SCHEMA").alias("schema"), F.col("TABLE_NAME").alias("table")
    )
