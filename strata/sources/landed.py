"""Where the raw (bronze) retail tables live and how to read them.

A ``Landing`` names one folder and one layout:

* ``parquet``: ``<root>/<table>.parquet`` as exported, keys possibly typed as ``bigint``;
* ``landing_csv``: ``<root>/<schema>_<table>.csv`` folders written by the database snapshot,
  every value text, read back with exact NULLs;
* ``csv``: ``<root>/<table>.csv`` header CSV with Spark's default reading rules;
* ``silver``: the typed tables ``bronze_to_silver`` writes (``<root>/Sales_Data`` and so on),
  so reports read values typed once instead of parsing text on every run.

Reads are lazy; nothing is scanned until a plan that uses the table runs, and Catalyst prunes
the columns each plan needs.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from strata.sources.csv import read_header_csv, read_landing_csv

# The ten tables of the source database, in the order the warehouse builds them.
SOURCE_TABLES = (
    "product_lookup",
    "category_lookup",
    "subcategory_lookup",
    "territory_lookup",
    "calendar_lookup",
    "customer_lookup",
    "order_lines_2020",
    "order_lines_2021",
    "order_lines_2022",
    "return_lines",
)

# The yearly sales exports and the year each file covers.
SALES_FILES = {"order_lines_2020": 2020, "order_lines_2021": 2021, "order_lines_2022": 2022}

# The remote sports files.
REMOTE_TABLES = ("athletes", "medals")

LAYOUTS = ("parquet", "landing_csv", "csv", "silver")


@dataclass(frozen=True)
class Landing:
    spark: SparkSession
    root: str
    layout: str = "parquet"
    schema: str = "dbo"

    def __post_init__(self) -> None:
        if self.layout not in LAYOUTS:
            raise ValueError(f"unknown layout {self.layout!r}; expected one of {LAYOUTS}")

    def path(self, table: str) -> str:
        root = self.root.rstrip("/")
        if self.layout == "parquet":
            return f"{root}/{table}.parquet"
        if self.layout == "landing_csv":
            return f"{root}/{self.schema}_{table}.csv"
        if self.layout == "silver":
            return f"{root}/{table}"
        return f"{root}/{table}.csv"

    def read(self, table: str) -> DataFrame:
        path = self.path(table)
        if self.layout in ("parquet", "silver"):
            return self.spark.read.parquet(path)
        if self.layout == "landing_csv":
            return read_landing_csv(self.spark, path)
        return read_header_csv(self.spark, path)


@dataclass(frozen=True)
class OpenedLanding(Landing):
    """A landing whose tables were opened before."""

    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def read(self, table: str) -> DataFrame:
        return self.tables[table]
