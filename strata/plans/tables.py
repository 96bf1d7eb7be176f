"""Typed access to one landing of the retail tables.

``RetailTables`` hands out lazily built frames: the raw tables as landed, their silver forms,
and the small key lookups that reports join to (subcategory and category keys parsed to int,
territory keys typed). Queries take ``(spark, source)`` and build their plan from these frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.parse import to_integer
from strata.plans import silver
from strata.sources.landed import SALES_FILES, Landing


# Silver table read for each typed accessor when the source is a silver folder.
SILVER_SOURCES = {
    "sales": "Sales_Data",
    "products": "Product_Lookup",
    "customers": "Customer_Lookup",
    "returns": "Returns_Data",
    "calendar": "Calendar_Lookup",
    "territories": "Territory_Lookup",
    "categories": "Product_Category_Lookup",
    "subcategories": "Product_Subcategory_Lookup",
}


class RetailTables:
    """Typed tables from a raw landing (typed on read) or from published silver tables."""

    def __init__(self, spark: SparkSession, source: str | Landing, layout: str = "parquet") -> None:
        self.landing = source if isinstance(source, Landing) else Landing(spark, source, layout)
        self.spark = spark

    @property
    def is_silver(self) -> bool:
        return self.landing.layout == "silver"

    def _silver(self, accessor: str) -> DataFrame:
        return self.landing.read(SILVER_SOURCES[accessor])

    # Raw tables -------------------------------------------------------------------------
    def raw(self, table: str) -> DataFrame:
        if self.is_silver:
            raise ValueError(f"raw table {table!r} is not available from a silver folder")
        return self.landing.read(table)

    def raw_sales_files(self) -> list[DataFrame]:
        return [self.raw(name) for name in SALES_FILES]

    # Silver tables ----------------------------------------------------------------------
    def sales(self) -> DataFrame:
        if self.is_silver:
            return self._silver("sales")
        return silver.silver_sales_of(self.raw_sales_files(), labels=list(SALES_FILES))

    def products(self) -> DataFrame:
        if self.is_silver:
            return self._silver("products")
        return silver.silver_product_of(self.raw("product_lookup"))

    def customers(self, observation: Observation | None = None) -> DataFrame:
        if self.is_silver:
            return self._silver("customers")
        return silver.silver_customer_of(self.raw("customer_lookup"), observation)

    def returns(self) -> DataFrame:
        if self.is_silver:
            return self._silver("returns")
        return silver.silver_returns_of(self.raw("return_lines"))

    def calendar(self) -> DataFrame:
        if self.is_silver:
            return self._silver("calendar")
        return silver.silver_calendar_of(self.raw("calendar_lookup"))

    def territories(self) -> DataFrame:
        if self.is_silver:
            return self._silver("territories")
        return silver.silver_territory_of(self.raw("territory_lookup"))

    def categories(self) -> DataFrame:
        if self.is_silver:
            return self._silver("categories")
        return silver.silver_category_of(self.raw("category_lookup"))

    def subcategories(self) -> DataFrame:
        if self.is_silver:
            return self._silver("subcategories")
        return silver.silver_subcategory_of(self.raw("subcategory_lookup"))

    # Lookups keyed for joins ------------------------------------------------------------
    def subcategory_keys(self) -> DataFrame:
        """ProductSubcategoryKey (int), SubcategoryName, ProductCategoryKey (int)."""
        raw = self.subcategories() if self.is_silver else self.raw("subcategory_lookup")
        return raw.select(
            to_integer(raw, "ProductSubcategoryKey").alias("ProductSubcategoryKey"),
            F.col("SubcategoryName"),
            to_integer(raw, "ProductCategoryKey").alias("ProductCategoryKey"),
        )

    def category_names(self) -> DataFrame:
        return self.categories().select("ProductCategoryKey", "CategoryName")
