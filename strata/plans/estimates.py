"""Approximate distinct counts for dashboards that can trade exactness for speed.

``approx_count_distinct`` keeps a HyperLogLog++ sketch per partition and merges sketches, so
no key set is shuffled or held in one place; the relative standard error is set to 1%, well
inside a 5% tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.tables import RetailTables

RELATIVE_ERROR = 0.01


def approx_total_customers(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Estimated number of distinct customer keys on sales lines."""
    sales = RetailTables(spark, source, layout).sales()
    estimate = F.approx_count_distinct("CustomerKey", RELATIVE_ERROR).cast("double")
    return sales.agg(estimate.alias("totalcustomers_estimate"))


def approx_total_orders(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Estimated number of distinct order numbers on sales lines."""
    sales = RetailTables(spark, source, layout).sales()
    estimate = F.approx_count_distinct("OrderNumber", RELATIVE_ERROR).cast("double")
    return sales.agg(estimate.alias("totalorders_estimate"))
