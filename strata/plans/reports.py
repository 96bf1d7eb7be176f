"""Business reports over the silver sales, returns and lookups.

Every report reads the raw landing through ``RetailTables`` and applies silver typing on the
fly, so the same rules (lenient integers, cents, exact dates) hold everywhere. Sales lines are
the three yearly files stacked, repeats included.

Money follows the measures: revenue is ``OrderQuantity * ProductPrice`` over (line, product row)
pairs, NULL terms skipped, NULL when no term is left. Coarse groupings (month, year, weekday,
territory, category) aggregate lines per (group, product key) before touching products (see
``strata.operators.pairing``); order- and customer-grain reports price each line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.calendar import day_name, start_of_month
from strata.operators.combine import combine_on, percent_rate
from strata.operators.pairing import (
    TOTAL_TYPE,
    line_totals,
    money_total,
    pair_totals,
    priced_lines,
    profit,
)
from strata.plans.reference_sql import sql_month, sql_rate, with_tables, with_tables_and
from strata.plans.tables import RetailTables


def _bigint(c: str):
    return F.col(c).cast("bigint").alias(c)


def _sales_measures_by(sales: DataFrame, products: DataFrame, key: str) -> DataFrame:
    """Orders, customers, units, revenue, cost and profit per value of the column ``key``."""
    counts = sales.groupBy(key).agg(
        F.count_distinct("OrderNumber").alias("totalorders"),
        F.count_distinct("CustomerKey").alias("totalcustomers"),
        F.sum("OrderQuantity").alias("quantitysold"),
    )
    money = line_totals(sales.select(key, "ProductKey", "OrderQuantity"), products, [key]).select(
        key, F.col("revenue").alias("totalrevenue"), F.col("cost").alias("totalcost")
    )
    both = combine_on([key], counts, money)
    return both.select(
        key,
        _bigint("totalorders"),
        _bigint("totalcustomers"),
        _bigint("quantitysold"),
        F.col("totalrevenue").cast(TOTAL_TYPE).alias("totalrevenue"),
        F.col("totalcost").cast(TOTAL_TYPE).alias("totalcost"),
        profit(F.col("totalrevenue"), F.col("totalcost")).alias("totalprofit"),
    )


def _product_categories(t: RetailTables) -> DataFrame:
    """Typed product rows with the category key of their subcategory (NULL when unknown)."""
    sub = t.subcategory_keys().select("ProductSubcategoryKey", "ProductCategoryKey")
    return t.products().join(sub, "ProductSubcategoryKey", "left")


def _monthly_revenue(t: RetailTables) -> DataFrame:
    """Revenue per order month, for lines with an order date."""
    sales = t.sales().where(F.col("OrderDate").isNotNull())
    dated = sales.select(start_of_month(F.col("OrderDate")).alias("month"), "ProductKey", "OrderQuantity")
    return line_totals(dated, t.products(), ["month"]).select("month", F.col("revenue").alias("totalrevenue"))


# Line-level -----------------------------------------------------------------------------


def sales_fact_enriched(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Sales lines denormalized with product, category, customer, territory and month.

    A line pairs with every product row of its key; an unmatched line keeps one row with NULL
    product columns. The product dimension (product, subcategory and category) is assembled
    first, so sales join it once.
    """
    t = RetailTables(spark, source, layout)
    product_dim = (
        t.products()
        .where(F.col("ProductKey").isNotNull())
        .select("ProductKey", "ProductName", "ProductSubcategoryKey", "ProductPrice", "ProductCost")
        .join(t.subcategory_keys(), "ProductSubcategoryKey", "left")
        .join(t.category_names(), "ProductCategoryKey", "left")
    )
    customers = t.customers().select("CustomerKey", "Full_Name")
    territories = t.territories().select(
        F.col("SalesTerritoryKey").alias("TerritoryKey"), "Region", "Country", "Continent"
    )
    lines = (
        t.sales()
        .join(product_dim, "ProductKey", "left")
        .join(customers, "CustomerKey", "left")
        .join(territories, "TerritoryKey", "left")
    )
    return lines.select(
        "OrderNumber",
        "OrderLineItem",
        "OrderDate",
        "ProductKey",
        "CustomerKey",
        "TerritoryKey",
        "OrderQuantity",
        "ProductName",
        "SubcategoryName",
        "CategoryName",
        "Full_Name",
        "Region",
        "Country",
        "Continent",
        start_of_month(F.col("OrderDate")).alias("order_month"),
        (F.col("OrderQuantity") * F.col("ProductPrice")).cast("decimal(21,2)").alias("line_revenue"),
        (F.col("OrderQuantity") * F.col("ProductCost")).cast("decimal(21,2)").alias("line_cost"),
    )


def order_summary(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """One row per order number: date, customer, lines, units and revenue."""
    t = RetailTables(spark, source, layout)
    sales = t.sales().where(F.col("OrderNumber").isNotNull())
    lines = priced_lines(sales.select("OrderNumber", "OrderDate", "CustomerKey", "ProductKey", "OrderQuantity"), t.products())
    return lines.groupBy("OrderNumber").agg(
        F.min("OrderDate").alias("order_date"),
        F.min("CustomerKey").alias("CustomerKey"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("OrderQuantity").cast("bigint").alias("quantity"),
        money_total(F.col("line_revenue")).alias("revenue"),
    )


# Calendar groupings ---------------------------------------------------------------------


def monthly_measures(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Sales measures per month of the order date (NULL dates form one group)."""
    t = RetailTables(spark, source, layout)
    sales = t.sales().withColumn("order_month", start_of_month(F.col("OrderDate")))
    return _sales_measures_by(sales, t.products(), "order_month")


def yearly_measures(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Sales measures per year of the order date, whatever file the line came in."""
    t = RetailTables(spark, source, layout)
    sales = t.sales().withColumn("order_year", F.year("OrderDate"))
    return _sales_measures_by(sales, t.products(), "order_year")


def weekday_measures(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Lines, units and revenue per weekday name of the order date."""
    t = RetailTables(spark, source, layout)
    sales = t.sales().select(day_name(F.col("OrderDate")).alias("day_name"), "ProductKey", "OrderQuantity")
    totals = line_totals(sales, t.products(), ["day_name"])
    return totals.select(
        "day_name", _bigint("lines"), F.col("quantity").cast("bigint").alias("quantitysold"),
        F.col("revenue").alias("totalrevenue"),
    )


def monthly_returns(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Return rows and units per month of the return date, months after the calendar kept."""
    t = RetailTables(spark, source, layout)
    returns = t.returns().withColumn("return_month", start_of_month(F.col("ReturnDate")))
    return returns.groupBy("return_month").agg(
        F.count(F.lit(1)).alias("return_rows"),
        F.count("ReturnQuantity").alias("totalreturns"),
        F.sum("ReturnQuantity").cast("bigint").alias("quantityreturned"),
    )


def monthly_return_rate(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Units sold and returned per month, with the return rate (returns are not matched)."""
    t = RetailTables(spark, source, layout)
    sold = (
        t.sales().where(F.col("OrderDate").isNotNull())
        .groupBy(start_of_month(F.col("OrderDate")).alias("month"))
        .agg(F.sum("OrderQuantity").alias("quantitysold"))
    )
    returned = (
        t.returns().where(F.col("ReturnDate").isNotNull())
        .groupBy(start_of_month(F.col("ReturnDate")).alias("month"))
        .agg(F.sum("ReturnQuantity").alias("quantityreturned"))
    )
    both = combine_on(["month"], sold, returned)
    return both.select(
        "month", _bigint("quantitysold"), _bigint("quantityreturned"),
        percent_rate(F.col("quantityreturned"), F.col("quantitysold")).alias("returnrate"),
    )


def basket_size_by_month(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Orders per order month with their average lines and units and the largest basket.

    Lines with a NULL order date or order number are left out; an order whose lines fall in
    two months counts in both, as in ``monthly_measures``. Lines are first reduced to one row
    per (month, order), so the averages are taken over orders.
    """
    t = RetailTables(spark, source, layout)
    sales = t.sales().where(F.col("OrderDate").isNotNull() & F.col("OrderNumber").isNotNull())
    baskets = sales.groupBy(start_of_month(F.col("OrderDate")).alias("month"), "OrderNumber").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("OrderQuantity").alias("units")
    )
    return baskets.groupBy("month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("lines").alias("avg_lines_per_order"),
        F.avg("units").alias("avg_units_per_order"),
        F.max("lines").cast("bigint").alias("max_lines_per_order"),
    )


def stock_lead_days(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Days from stock date to order date per order month, over lines with both dates."""
    t = RetailTables(spark, source, layout)
    sales = t.sales().where(F.col("OrderDate").isNotNull())
    lead = F.when(F.col("StockDate").isNotNull(), F.datediff("OrderDate", "StockDate"))
    leads = sales.select(start_of_month(F.col("OrderDate")).alias("month"), lead.alias("lead"))
    return leads.groupBy("month").agg(
        F.count("lead").alias("lines_with_both"),
        F.avg("lead").cast("double").alias("avg_lead_days"),
        F.min("lead").alias("min_lead_days"),
        F.max("lead").alias("max_lead_days"),
    )


def running_revenue_by_month(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Monthly revenue and its running total from the first month.

    The window runs over one row per month, a set bounded by the calendar, not by data volume.
    """
    monthly = _monthly_revenue(RetailTables(spark, source, layout))
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "month", "totalrevenue", F.sum("totalrevenue").over(upto).cast("decimal(38,2)").alias("cumulative_revenue")
    )


def month_over_month_revenue(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Monthly revenue beside the previous calendar month's, with percentage growth."""
    monthly = _monthly_revenue(RetailTables(spark, source, layout))
    before = Window.orderBy("month")  # one row per month
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    joined = monthly.withColumn("previous_revenue", F.when(follows, F.lag("totalrevenue").over(before)))
    growth = F.try_divide(
        (F.col("totalrevenue") - F.col("previous_revenue")).cast("double"), F.col("previous_revenue").cast("double")
    ) * F.lit(100.0)
    return joined.select("month", "totalrevenue", "previous_revenue", growth.alias("growth_pct"))


def days_without_sales(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Calendar days on which no sales line was ordered."""
    t = RetailTables(spark, source, layout)
    days = t.calendar().where(F.col("Date").isNotNull()).select("Date", "Day_Name").distinct()
    ordered = t.sales().where(F.col("OrderDate").isNotNull()).select(F.col("OrderDate").alias("Date")).distinct()
    return days.join(ordered, "Date", "left_anti")


# Territory and product groupings --------------------------------------------------------


def measures_by_territory(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Orders, units, revenue, returned units and return rate per territory key."""
    t = RetailTables(spark, source, layout)
    sales = t.sales()
    counts = sales.groupBy("TerritoryKey").agg(
        F.count_distinct("OrderNumber").alias("totalorders"), F.sum("OrderQuantity").alias("quantitysold")
    )
    money = line_totals(sales.select("TerritoryKey", "ProductKey", "OrderQuantity"), t.products(), ["TerritoryKey"])
    returned = t.returns().groupBy("TerritoryKey").agg(F.sum("ReturnQuantity").alias("quantityreturned"))
    both = combine_on(["TerritoryKey"], counts, money.select("TerritoryKey", F.col("revenue").alias("totalrevenue")), returned)
    names = t.territories().select(F.col("SalesTerritoryKey").alias("TerritoryKey"), "Region", "Country", "Continent")
    return both.join(names, "TerritoryKey", "left").select(
        "TerritoryKey", "Region", "Country", "Continent",
        F.coalesce(F.col("totalorders"), F.lit(0)).cast("bigint").alias("totalorders"),
        _bigint("quantitysold"),
        F.col("totalrevenue").cast(TOTAL_TYPE).alias("totalrevenue"),
        _bigint("quantityreturned"),
        percent_rate(F.col("quantityreturned"), F.col("quantitysold")).alias("returnrate"),
    )


def _pair_measures(totals: DataFrame, key: str, *names: str) -> DataFrame:
    return totals.select(
        key, *names, _bigint("pairs"), F.col("quantity").cast("bigint").alias("quantitysold"),
        F.col("revenue").alias("totalrevenue"), F.col("cost").alias("totalcost"),
        profit(F.col("revenue"), F.col("cost")).alias("totalprofit"),
    )


def measures_by_category(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Pairs, units, revenue, cost and profit per product category (via the subcategory)."""
    t = RetailTables(spark, source, layout)
    sales = t.sales().select("ProductKey", "OrderQuantity")
    totals = pair_totals(sales, _product_categories(t), product_by=["ProductCategoryKey"])
    named = totals.join(t.category_names(), "ProductCategoryKey", "left")
    return _pair_measures(named, "ProductCategoryKey", "CategoryName")


def measures_by_subcategory(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Pairs, units, revenue, cost and profit per product subcategory key."""
    t = RetailTables(spark, source, layout)
    sales = t.sales().select("ProductKey", "OrderQuantity")
    totals = pair_totals(sales, t.products(), product_by=["ProductSubcategoryKey"])
    named = totals.join(t.subcategory_keys(), "ProductSubcategoryKey", "left")
    return _pair_measures(named, "ProductSubcategoryKey", "SubcategoryName", "ProductCategoryKey")


def _units_by_product(t: RetailTables) -> DataFrame:
    sold = (
        t.sales().where(F.col("ProductKey").isNotNull())
        .groupBy("ProductKey").agg(F.sum("OrderQuantity").alias("quantitysold"))
    )
    returned = (
        t.returns().where(F.col("ProductKey").isNotNull())
        .groupBy("ProductKey").agg(F.sum("ReturnQuantity").alias("quantityreturned"))
    )
    return combine_on(["ProductKey"], sold, returned)


def product_return_rate(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Units sold and returned per product key found in sales or returns, with the rate."""
    units = _units_by_product(RetailTables(spark, source, layout))
    return units.select(
        "ProductKey", _bigint("quantitysold"), _bigint("quantityreturned"),
        percent_rate(F.col("quantityreturned"), F.col("quantitysold")).alias("returnrate"),
    )


def net_quantity_by_product(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Units sold minus units returned per product key (0 where a side has none)."""
    units = _units_by_product(RetailTables(spark, source, layout))
    sold = F.coalesce(F.col("quantitysold"), F.lit(0)).cast("bigint")
    returned = F.coalesce(F.col("quantityreturned"), F.lit(0)).cast("bigint")
    return units.select(
        "ProductKey", sold.alias("quantitysold"), returned.alias("quantityreturned"), (sold - returned).alias("net_quantity")
    )


def top_products_by_revenue(spark: SparkSession, source: str, top: int = 10, layout: str = "parquet") -> DataFrame:
    """The products with the highest revenue, ties to the smaller key; ``top`` rows at most."""
    t = RetailTables(spark, source, layout)
    units = (
        t.sales().where(F.col("ProductKey").isNotNull())
        .groupBy("ProductKey").agg(F.sum("OrderQuantity").alias("quantity_sum"))
    )
    names = t.products().where(F.col("ProductKey").isNotNull()).groupBy("ProductKey").agg(
        F.sum("ProductPrice").alias("price_sum"), F.min("ProductName").alias("ProductName")
    )
    revenue = (
        units.join(names, "ProductKey")
        .select("ProductKey", "ProductName", (F.col("quantity_sum") * F.col("price_sum")).cast(TOTAL_TYPE).alias("totalrevenue"))
        .where(F.col("totalrevenue").isNotNull())
    )
    best = revenue.orderBy(F.col("totalrevenue").desc(), F.col("ProductKey").asc()).limit(top)
    order = Window.orderBy(F.col("totalrevenue").desc(), F.col("ProductKey").asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "ProductKey", "ProductName", "totalrevenue")


def products_never_sold(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Product keys that no sales line carries, with their name and number of rows."""
    t = RetailTables(spark, source, layout)
    products = t.products().where(F.col("ProductKey").isNotNull()).groupBy("ProductKey").agg(
        F.min("ProductName").alias("ProductName"), F.count(F.lit(1)).alias("product_rows")
    )
    sold = t.sales().where(F.col("ProductKey").isNotNull()).select("ProductKey").distinct()
    return products.join(sold, "ProductKey", "left_anti")


def revenue_pivot_year_category(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Revenue per product category with one column per order year 2020 to 2022."""
    t = RetailTables(spark, source, layout)
    sales = t.sales().select(F.year("OrderDate").alias("order_year"), "ProductKey", "OrderQuantity")
    totals = pair_totals(sales, _product_categories(t), sales_by=["order_year"], product_by=["ProductCategoryKey"])
    years = [2020, 2021, 2022]
    wide = totals.groupBy("ProductCategoryKey").pivot("order_year", years).agg(F.sum("revenue"))
    named = wide.join(t.category_names(), "ProductCategoryKey", "left")
    return named.select(
        "ProductCategoryKey", "CategoryName",
        *[F.col(str(y)).cast(TOTAL_TYPE).alias(f"revenue_{y}") for y in years],
    )


def revenue_rollup_territory_year(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Revenue and units by (continent, country, year), (continent, year), year and in total.

    Lines are first reduced to one row per (territory, year) with their units and revenue; the
    grouping sets then roll up those few rows.
    """
    t = RetailTables(spark, source, layout)
    sales = t.sales().select("TerritoryKey", F.year("OrderDate").alias("order_year"), "ProductKey", "OrderQuantity")
    per_territory = line_totals(sales, t.products(), ["TerritoryKey", "order_year"])
    places = t.territories().select(F.col("SalesTerritoryKey").alias("TerritoryKey"), "Continent", "Country")
    rows = per_territory.join(places, "TerritoryKey", "left").withColumn("sold", F.lit(1))
    # one row without sales, so that the grand total exists even for an empty table
    rows = rows.unionByName(spark.range(1).select(), allowMissingColumns=True)
    sets = [["Continent", "Country", "order_year"], ["Continent", "order_year"], ["order_year"], []]
    rolled = rows.groupingSets(sets, "Continent", "Country", "order_year").agg(
        F.grouping_id().alias("gid"),
        F.count("sold").alias("sold"),
        F.sum("quantity").alias("quantitysold"),
        F.sum("revenue").cast(TOTAL_TYPE).alias("totalrevenue"),
    )
    rolled = rolled.where("sold > 0 or gid = 7")
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 2, 2).when(F.col("gid") == 6, 1).otherwise(0)
    return rolled.select(
        level.cast("int").alias("level"), "Continent", "Country", F.col("order_year").cast("int").alias("order_year"),
        _bigint("quantitysold"), "totalrevenue",
    )


# Customers ------------------------------------------------------------------------------


def customer_revenue(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Orders, lines, units, revenue and first and last order date per customer key."""
    t = RetailTables(spark, source, layout)
    sales = t.sales().where(F.col("CustomerKey").isNotNull()).select(
        "CustomerKey", "OrderNumber", "OrderDate", "ProductKey", "OrderQuantity"
    )
    lines = priced_lines(sales, t.products())
    return lines.groupBy("CustomerKey").agg(
        F.count_distinct("OrderNumber").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("OrderQuantity").cast("bigint").alias("quantitysold"),
        money_total(F.col("line_revenue")).alias("totalrevenue"),
        F.min("OrderDate").alias("first_order_date"),
        F.max("OrderDate").alias("last_order_date"),
    )


def top_customers(spark: SparkSession, source: str, top: int = 100, layout: str = "parquet") -> DataFrame:
    """The customers with the highest revenue, ties to the smaller key, with full names."""
    t = RetailTables(spark, source, layout)
    sales = t.sales().where(F.col("CustomerKey").isNotNull()).select("CustomerKey", "ProductKey", "OrderQuantity")
    revenue = (
        line_totals(sales, t.products(), ["CustomerKey"])
        .select("CustomerKey", F.col("revenue").alias("totalrevenue"))
        .where(F.col("totalrevenue").isNotNull())
    )
    best = revenue.orderBy(F.col("totalrevenue").desc(), F.col("CustomerKey").asc()).limit(top)
    # Only the names of the ranked customers are looked up: the ranked keys (at most ``top``)
    # filter the customer table before the final join.
    names = t.customers().select("CustomerKey", "Full_Name").join(best.select("CustomerKey"), "CustomerKey", "left_semi")
    order = Window.orderBy(F.col("totalrevenue").desc(), F.col("CustomerKey").asc())
    return best.join(names, "CustomerKey", "left").select(
        F.row_number().over(order).cast("int").alias("rank"), "CustomerKey", "Full_Name", "totalrevenue"
    )


def new_customers_by_month(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Number of customer keys whose first dated order falls in each month."""
    t = RetailTables(spark, source, layout)
    firsts = (
        t.sales().where(F.col("CustomerKey").isNotNull() & F.col("OrderDate").isNotNull())
        .groupBy("CustomerKey").agg(F.min("OrderDate").alias("first_order"))
    )
    return firsts.groupBy(start_of_month(F.col("first_order")).alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers")
    )


def customer_retention_by_cohort(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Per cohort (month of a customer's first dated order) and months since it: customers who
    ordered in that month, the cohort's size, and their share.

    Offset 0 holds the whole cohort. Lines reduce to distinct (customer, month) pairs before the
    join, so a customer with many lines adds at most one row per month.
    """
    t = RetailTables(spark, source, layout)
    dated = t.sales().where(F.col("CustomerKey").isNotNull() & F.col("OrderDate").isNotNull())
    active = dated.select("CustomerKey", start_of_month(F.col("OrderDate")).alias("month")).distinct()
    cohorts = active.groupBy("CustomerKey").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_customers"))
    offset = F.months_between("month", "cohort_month").cast("int")
    retained = (
        active.join(cohorts, "CustomerKey")
        .groupBy("cohort_month", offset.alias("months_since_first"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    share = F.col("customers").cast("double") / F.col("cohort_customers").cast("double")
    return retained.join(sizes, "cohort_month").select(
        "cohort_month", "months_since_first", "customers", "cohort_customers", share.alias("retention_share")
    )


def repeat_customers(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Buying customers, those with two or more distinct orders, and their share."""
    t = RetailTables(spark, source, layout)
    orders = (
        t.sales().where(F.col("CustomerKey").isNotNull() & F.col("OrderNumber").isNotNull())
        .groupBy("CustomerKey").agg(F.count_distinct("OrderNumber").alias("orders"))
    )
    counts = orders.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("orders") >= 2, True)).alias("repeat_customers"),
    )
    share = F.try_divide(F.col("repeat_customers").cast("double"), F.col("customers").cast("double"))
    return counts.select("customers", "repeat_customers", share.alias("repeat_share"))


def customers_without_orders(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Clean customers whose key is on no sales line."""
    t = RetailTables(spark, source, layout)
    buyers = t.sales().where(F.col("CustomerKey").isNotNull()).select("CustomerKey").distinct()
    return t.customers().select("CustomerKey", "Full_Name").join(buyers, "CustomerKey", "left_anti")


def revenue_by_demographics(spark: SparkSession, source: str, layout: str = "parquet") -> DataFrame:
    """Customers, orders, units and revenue per gender and occupation of known customers."""
    t = RetailTables(spark, source, layout)
    sales = t.sales().where(F.col("CustomerKey").isNotNull()).select("CustomerKey", "OrderNumber", "ProductKey", "OrderQuantity")
    profile = t.customers().select("CustomerKey", "Gender", "Occupation")
    # Lines collapse to one row per (customer, order) before meeting the customer table.
    per_order = priced_lines(sales, t.products()).groupBy("CustomerKey", "OrderNumber").agg(
        F.sum("OrderQuantity").alias("quantity"), F.sum("line_revenue").alias("revenue")
    )
    rows = per_order.join(profile, "CustomerKey")
    return rows.groupBy("Gender", "Occupation").agg(
        F.count_distinct("CustomerKey").alias("customers"),
        F.count_distinct("OrderNumber").alias("orders"),
        F.sum("quantity").cast("bigint").alias("quantitysold"),
        money_total(F.col("revenue")).alias("totalrevenue"),
    )


# Reference SQL -------------------------------------------------------------------------

_PRICE_SUMS = """ps AS (SELECT ProductKey, sum(ProductPrice) AS price, sum(ProductCost) AS cost
       FROM products WHERE ProductKey IS NOT NULL GROUP BY ProductKey)"""

SALES_FACT_ENRICHED_SQL = f"""{with_tables('sales', 'products', 'customers', 'territories', 'subcategories', 'categories')}
SELECT s.OrderNumber, s.OrderLineItem, s.OrderDate, s.ProductKey, s.CustomerKey, s.TerritoryKey, s.OrderQuantity,
       p.ProductName, sc.SubcategoryName, c.CategoryName, cu.Full_Name, t.Region, t.Country, t.Continent,
       {sql_month('s.OrderDate')} AS order_month,
       CAST(s.OrderQuantity * p.ProductPrice AS DECIMAL(21,2)) AS line_revenue,
       CAST(s.OrderQuantity * p.ProductCost AS DECIMAL(21,2)) AS line_cost
FROM sales s
LEFT JOIN products p ON s.ProductKey = p.ProductKey
LEFT JOIN subcategories sc ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
LEFT JOIN categories c ON sc.ProductCategoryKey = c.ProductCategoryKey
LEFT JOIN customers cu ON s.CustomerKey = cu.CustomerKey
LEFT JOIN territories t ON s.TerritoryKey = t.SalesTerritoryKey"""

ORDER_SUMMARY_SQL = f"""{with_tables('sales', 'products')},
o AS (SELECT OrderNumber, min(OrderDate) AS d, min(CustomerKey) AS c, count(*) AS n, sum(OrderQuantity) AS q
      FROM sales WHERE OrderNumber IS NOT NULL GROUP BY OrderNumber),
r AS (SELECT s.OrderNumber, sum(s.OrderQuantity * p.ProductPrice) AS rev
      FROM sales s JOIN products p ON s.ProductKey = p.ProductKey
      WHERE s.OrderNumber IS NOT NULL GROUP BY s.OrderNumber)
SELECT o.OrderNumber, o.d AS order_date, o.c AS CustomerKey, CAST(o.n AS BIGINT) AS lines,
       CAST(o.q AS BIGINT) AS quantity, CAST(r.rev AS DECIMAL(31,2)) AS revenue
FROM o LEFT JOIN r ON o.OrderNumber = r.OrderNumber"""


def _measures_sql(key_expr: str, key_name: str) -> str:
    return f"""{with_tables('sales', 'products')},
c AS (SELECT {key_expr} AS k, count(DISTINCT OrderNumber) AS o, count(DISTINCT CustomerKey) AS cu,
             sum(OrderQuantity) AS q FROM sales GROUP BY 1),
r AS (SELECT {key_expr.replace('OrderDate', 's.OrderDate')} AS k, sum(s.OrderQuantity * p.ProductPrice) AS rev,
             sum(s.OrderQuantity * p.ProductCost) AS cost
      FROM sales s JOIN products p ON s.ProductKey = p.ProductKey GROUP BY 1)
SELECT c.k AS {key_name}, CAST(c.o AS BIGINT) AS totalorders, CAST(c.cu AS BIGINT) AS totalcustomers,
       CAST(c.q AS BIGINT) AS quantitysold, CAST(r.rev AS DECIMAL(31,2)) AS totalrevenue,
       CAST(r.cost AS DECIMAL(31,2)) AS totalcost,
       CAST(CAST(r.rev AS DECIMAL(31,2)) - CAST(r.cost AS DECIMAL(31,2)) AS DECIMAL(32,2)) AS totalprofit
FROM c LEFT JOIN r ON c.k IS NOT DISTINCT FROM r.k"""


MONTHLY_MEASURES_SQL = _measures_sql(sql_month("OrderDate"), "order_month")
YEARLY_MEASURES_SQL = _measures_sql("CAST(year(OrderDate) AS INTEGER)", "order_year")

WEEKDAY_MEASURES_SQL = f"""{with_tables_and(('sales', 'products'), _PRICE_SUMS)}
SELECT dayname(s.OrderDate) AS day_name, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(s.OrderQuantity) AS BIGINT) AS quantitysold,
       CAST(sum(s.OrderQuantity * ps.price) AS DECIMAL(31,2)) AS totalrevenue
FROM sales s LEFT JOIN ps ON s.ProductKey = ps.ProductKey
GROUP BY 1"""

MONTHLY_RETURNS_SQL = f"""{with_tables('returns')}
SELECT {sql_month('ReturnDate')} AS return_month, CAST(count(*) AS BIGINT) AS return_rows,
       CAST(count(ReturnQuantity) AS BIGINT) AS totalreturns, CAST(sum(ReturnQuantity) AS BIGINT) AS quantityreturned
FROM returns GROUP BY 1"""

MONTHLY_RETURN_RATE_SQL = f"""{with_tables('sales', 'returns')},
s AS (SELECT {sql_month('OrderDate')} AS m, sum(OrderQuantity) AS q FROM sales WHERE OrderDate IS NOT NULL GROUP BY 1),
r AS (SELECT {sql_month('ReturnDate')} AS m, sum(ReturnQuantity) AS q FROM returns WHERE ReturnDate IS NOT NULL GROUP BY 1)
SELECT coalesce(s.m, r.m) AS month, CAST(s.q AS BIGINT) AS quantitysold, CAST(r.q AS BIGINT) AS quantityreturned,
       {sql_rate('r.q', 's.q')} AS returnrate
FROM s FULL OUTER JOIN r ON s.m = r.m"""

STOCK_LEAD_DAYS_SQL = f"""{with_tables('sales')}
SELECT {sql_month('OrderDate')} AS month, CAST(count(StockDate) AS BIGINT) AS lines_with_both,
       avg(CASE WHEN StockDate IS NOT NULL THEN OrderDate - StockDate END) AS avg_lead_days,
       CAST(min(CASE WHEN StockDate IS NOT NULL THEN OrderDate - StockDate END) AS INTEGER) AS min_lead_days,
       CAST(max(CASE WHEN StockDate IS NOT NULL THEN OrderDate - StockDate END) AS INTEGER) AS max_lead_days
FROM sales WHERE OrderDate IS NOT NULL GROUP BY 1"""

BASKET_SIZE_BY_MONTH_SQL = f"""{with_tables('sales')}
SELECT month, CAST(count(*) AS BIGINT) AS orders, avg(lines) AS avg_lines_per_order,
       avg(units) AS avg_units_per_order, CAST(max(lines) AS BIGINT) AS max_lines_per_order
FROM (SELECT {sql_month('OrderDate')} AS month, OrderNumber, count(*) AS lines, sum(OrderQuantity) AS units
      FROM sales WHERE OrderDate IS NOT NULL AND OrderNumber IS NOT NULL GROUP BY 1, 2) b
GROUP BY month"""

CUSTOMER_RETENTION_BY_COHORT_SQL = f"""{with_tables('sales')},
active AS (SELECT DISTINCT CustomerKey, {sql_month('OrderDate')} AS month FROM sales
           WHERE CustomerKey IS NOT NULL AND OrderDate IS NOT NULL),
cohorts AS (SELECT CustomerKey, min(month) AS cohort_month FROM active GROUP BY CustomerKey),
sizes AS (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, a.month) AS INTEGER) AS months_since_first,
       CAST(count(*) AS BIGINT) AS customers, CAST(s.n AS BIGINT) AS cohort_customers,
       CAST(count(*) AS DOUBLE) / s.n AS retention_share
FROM active a JOIN cohorts c ON a.CustomerKey = c.CustomerKey JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, 2, s.n"""

_MONTHLY_REVENUE = f"""m AS (SELECT {sql_month('s.OrderDate')} AS month,
             CAST(sum(s.OrderQuantity * ps.price) AS DECIMAL(31,2)) AS totalrevenue
      FROM sales s LEFT JOIN ps ON s.ProductKey = ps.ProductKey
      WHERE s.OrderDate IS NOT NULL GROUP BY 1)"""

RUNNING_REVENUE_BY_MONTH_SQL = f"""{with_tables_and(('sales', 'products'), _PRICE_SUMS, _MONTHLY_REVENUE)}
SELECT month, totalrevenue,
       CAST(sum(totalrevenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS cumulative_revenue
FROM m"""

MONTH_OVER_MONTH_REVENUE_SQL = f"""{with_tables_and(('sales', 'products'), _PRICE_SUMS, _MONTHLY_REVENUE)}
SELECT a.month, a.totalrevenue, b.totalrevenue AS previous_revenue,
       CAST(a.totalrevenue - b.totalrevenue AS DOUBLE) / NULLIF(CAST(b.totalrevenue AS DOUBLE), 0) * 100 AS growth_pct
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)"""

DAYS_WITHOUT_SALES_SQL = f"""{with_tables('sales', 'calendar')}
SELECT DISTINCT Date, dayname(Date) AS Day_Name FROM calendar
WHERE Date IS NOT NULL AND Date NOT IN (SELECT OrderDate FROM sales WHERE OrderDate IS NOT NULL)"""

MEASURES_BY_TERRITORY_SQL = f"""{with_tables('sales', 'products', 'returns', 'territories')},
k AS (SELECT TerritoryKey FROM sales UNION SELECT TerritoryKey FROM returns),
c AS (SELECT TerritoryKey, count(DISTINCT OrderNumber) AS o, sum(OrderQuantity) AS q FROM sales GROUP BY 1),
r AS (SELECT s.TerritoryKey, sum(s.OrderQuantity * p.ProductPrice) AS rev
      FROM sales s JOIN products p ON s.ProductKey = p.ProductKey GROUP BY 1),
x AS (SELECT TerritoryKey, sum(ReturnQuantity) AS rq FROM returns GROUP BY 1)
SELECT k.TerritoryKey, t.Region, t.Country, t.Continent, CAST(coalesce(c.o, 0) AS BIGINT) AS totalorders,
       CAST(c.q AS BIGINT) AS quantitysold, CAST(r.rev AS DECIMAL(31,2)) AS totalrevenue,
       CAST(x.rq AS BIGINT) AS quantityreturned, {sql_rate('x.rq', 'c.q')} AS returnrate
FROM k LEFT JOIN c ON k.TerritoryKey IS NOT DISTINCT FROM c.TerritoryKey
LEFT JOIN r ON k.TerritoryKey IS NOT DISTINCT FROM r.TerritoryKey
LEFT JOIN x ON k.TerritoryKey IS NOT DISTINCT FROM x.TerritoryKey
LEFT JOIN territories t ON k.TerritoryKey = t.SalesTerritoryKey"""

MEASURES_BY_CATEGORY_SQL = f"""{with_tables('sales', 'products', 'subcategories', 'categories')}
SELECT sc.ProductCategoryKey, c.CategoryName, CAST(count(*) AS BIGINT) AS pairs,
       CAST(sum(s.OrderQuantity) AS BIGINT) AS quantitysold,
       CAST(sum(s.OrderQuantity * p.ProductPrice) AS DECIMAL(31,2)) AS totalrevenue,
       CAST(sum(s.OrderQuantity * p.ProductCost) AS DECIMAL(31,2)) AS totalcost,
       CAST(CAST(sum(s.OrderQuantity * p.ProductPrice) AS DECIMAL(31,2))
            - CAST(sum(s.OrderQuantity * p.ProductCost) AS DECIMAL(31,2)) AS DECIMAL(32,2)) AS totalprofit
FROM sales s JOIN products p ON s.ProductKey = p.ProductKey
LEFT JOIN subcategories sc ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
LEFT JOIN categories c ON sc.ProductCategoryKey = c.ProductCategoryKey
GROUP BY sc.ProductCategoryKey, c.CategoryName"""

MEASURES_BY_SUBCATEGORY_SQL = f"""{with_tables('sales', 'products', 'subcategories')}
SELECT p.ProductSubcategoryKey, sc.SubcategoryName, sc.ProductCategoryKey, CAST(count(*) AS BIGINT) AS pairs,
       CAST(sum(s.OrderQuantity) AS BIGINT) AS quantitysold,
       CAST(sum(s.OrderQuantity * p.ProductPrice) AS DECIMAL(31,2)) AS totalrevenue,
       CAST(sum(s.OrderQuantity * p.ProductCost) AS DECIMAL(31,2)) AS totalcost,
       CAST(CAST(sum(s.OrderQuantity * p.ProductPrice) AS DECIMAL(31,2))
            - CAST(sum(s.OrderQuantity * p.ProductCost) AS DECIMAL(31,2)) AS DECIMAL(32,2)) AS totalprofit
FROM sales s JOIN products p ON s.ProductKey = p.ProductKey
LEFT JOIN subcategories sc ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
GROUP BY p.ProductSubcategoryKey, sc.SubcategoryName, sc.ProductCategoryKey"""

_UNITS_BY_PRODUCT = """s AS (SELECT ProductKey, sum(OrderQuantity) AS q FROM sales WHERE ProductKey IS NOT NULL GROUP BY 1),
r AS (SELECT ProductKey, sum(ReturnQuantity) AS q FROM returns WHERE ProductKey IS NOT NULL GROUP BY 1)"""

PRODUCT_RETURN_RATE_SQL = f"""{with_tables_and(('sales', 'returns'), _UNITS_BY_PRODUCT)}
SELECT coalesce(s.ProductKey, r.ProductKey) AS ProductKey, CAST(s.q AS BIGINT) AS quantitysold,
       CAST(r.q AS BIGINT) AS quantityreturned, {sql_rate('r.q', 's.q')} AS returnrate
FROM s FULL OUTER JOIN r ON s.ProductKey = r.ProductKey"""

NET_QUANTITY_BY_PRODUCT_SQL = f"""{with_tables_and(('sales', 'returns'), _UNITS_BY_PRODUCT)}
SELECT coalesce(s.ProductKey, r.ProductKey) AS ProductKey, CAST(coalesce(s.q, 0) AS BIGINT) AS quantitysold,
       CAST(coalesce(r.q, 0) AS BIGINT) AS quantityreturned,
       CAST(coalesce(s.q, 0) - coalesce(r.q, 0) AS BIGINT) AS net_quantity
FROM s FULL OUTER JOIN r ON s.ProductKey = r.ProductKey"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""{with_tables('sales', 'products')},
r AS (SELECT s.ProductKey, sum(s.OrderQuantity * p.ProductPrice) AS rev
      FROM sales s JOIN products p ON s.ProductKey = p.ProductKey GROUP BY 1),
n AS (SELECT ProductKey, min(ProductName) AS nm FROM products WHERE ProductKey IS NOT NULL GROUP BY 1),
ranked AS (SELECT row_number() OVER (ORDER BY r.rev DESC, r.ProductKey) AS rk, r.ProductKey, n.nm, r.rev
           FROM r JOIN n ON r.ProductKey = n.ProductKey WHERE r.rev IS NOT NULL)
SELECT CAST(rk AS INTEGER) AS rank, ProductKey, nm AS ProductName, CAST(rev AS DECIMAL(31,2)) AS totalrevenue
FROM ranked WHERE rk <= 10"""

PRODUCTS_NEVER_SOLD_SQL = f"""{with_tables('sales', 'products')}
SELECT ProductKey, min(ProductName) AS ProductName, CAST(count(*) AS BIGINT) AS product_rows
FROM products WHERE ProductKey IS NOT NULL
  AND ProductKey NOT IN (SELECT ProductKey FROM sales WHERE ProductKey IS NOT NULL)
GROUP BY ProductKey"""

REVENUE_PIVOT_YEAR_CATEGORY_SQL = f"""{with_tables('sales', 'products', 'subcategories', 'categories')}
SELECT sc.ProductCategoryKey, c.CategoryName,
       CAST(sum(CASE WHEN year(s.OrderDate) = 2020 THEN s.OrderQuantity * p.ProductPrice END) AS DECIMAL(31,2)) AS revenue_2020,
       CAST(sum(CASE WHEN year(s.OrderDate) = 2021 THEN s.OrderQuantity * p.ProductPrice END) AS DECIMAL(31,2)) AS revenue_2021,
       CAST(sum(CASE WHEN year(s.OrderDate) = 2022 THEN s.OrderQuantity * p.ProductPrice END) AS DECIMAL(31,2)) AS revenue_2022
FROM sales s JOIN products p ON s.ProductKey = p.ProductKey
LEFT JOIN subcategories sc ON p.ProductSubcategoryKey = sc.ProductSubcategoryKey
LEFT JOIN categories c ON sc.ProductCategoryKey = c.ProductCategoryKey
GROUP BY sc.ProductCategoryKey, c.CategoryName"""

REVENUE_ROLLUP_TERRITORY_YEAR_SQL = f"""{with_tables_and(('sales', 'products', 'territories'), _PRICE_SUMS)},
l AS (SELECT t.Continent, t.Country, CAST(year(s.OrderDate) AS INTEGER) AS order_year, s.OrderQuantity AS q,
             s.OrderQuantity * ps.price AS rev
      FROM sales s LEFT JOIN ps ON s.ProductKey = ps.ProductKey
      LEFT JOIN territories t ON s.TerritoryKey = t.SalesTerritoryKey)
SELECT CAST(CASE GROUPING_ID(Continent, Country, order_year) WHEN 0 THEN 3 WHEN 2 THEN 2 WHEN 6 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       Continent, Country, order_year, CAST(sum(q) AS BIGINT) AS quantitysold,
       CAST(sum(rev) AS DECIMAL(31,2)) AS totalrevenue
FROM l GROUP BY GROUPING SETS ((Continent, Country, order_year), (Continent, order_year), (order_year), ())"""

CUSTOMER_REVENUE_SQL = f"""{with_tables('sales', 'products')},
c AS (SELECT CustomerKey, count(DISTINCT OrderNumber) AS o, count(*) AS n, sum(OrderQuantity) AS q,
             min(OrderDate) AS f, max(OrderDate) AS l FROM sales WHERE CustomerKey IS NOT NULL GROUP BY 1),
r AS (SELECT s.CustomerKey, sum(s.OrderQuantity * p.ProductPrice) AS rev
      FROM sales s JOIN products p ON s.ProductKey = p.ProductKey WHERE s.CustomerKey IS NOT NULL GROUP BY 1)
SELECT c.CustomerKey, CAST(c.o AS BIGINT) AS orders, CAST(c.n AS BIGINT) AS lines, CAST(c.q AS BIGINT) AS quantitysold,
       CAST(r.rev AS DECIMAL(31,2)) AS totalrevenue, c.f AS first_order_date, c.l AS last_order_date
FROM c LEFT JOIN r ON c.CustomerKey = r.CustomerKey"""

TOP_CUSTOMERS_SQL = f"""{with_tables('sales', 'products', 'customers')},
r AS (SELECT s.CustomerKey, sum(s.OrderQuantity * p.ProductPrice) AS rev
      FROM sales s JOIN products p ON s.ProductKey = p.ProductKey WHERE s.CustomerKey IS NOT NULL GROUP BY 1),
ranked AS (SELECT row_number() OVER (ORDER BY rev DESC, CustomerKey) AS rk, CustomerKey, rev FROM r
           WHERE rev IS NOT NULL)
SELECT CAST(rk AS INTEGER) AS rank, ranked.CustomerKey, cu.Full_Name, CAST(rev AS DECIMAL(31,2)) AS totalrevenue
FROM ranked LEFT JOIN customers cu ON ranked.CustomerKey = cu.CustomerKey WHERE rk <= 100"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""{with_tables('sales')}
SELECT {sql_month('f')} AS month, CAST(count(*) AS BIGINT) AS new_customers
FROM (SELECT CustomerKey, min(OrderDate) AS f FROM sales
      WHERE CustomerKey IS NOT NULL AND OrderDate IS NOT NULL GROUP BY 1) x
GROUP BY 1"""

REPEAT_CUSTOMERS_SQL = f"""{with_tables('sales')}
SELECT CAST(count(*) AS BIGINT) AS customers, CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_customers,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / NULLIF(count(*), 0) AS repeat_share
FROM (SELECT CustomerKey, count(DISTINCT OrderNumber) AS n FROM sales
      WHERE CustomerKey IS NOT NULL AND OrderNumber IS NOT NULL GROUP BY 1) x"""

CUSTOMERS_WITHOUT_ORDERS_SQL = f"""{with_tables('sales', 'customers')}
SELECT CustomerKey, Full_Name FROM customers
WHERE CustomerKey NOT IN (SELECT CustomerKey FROM sales WHERE CustomerKey IS NOT NULL)"""

REVENUE_BY_DEMOGRAPHICS_SQL = f"""{with_tables_and(('sales', 'products', 'customers'), _PRICE_SUMS)}
SELECT cu.Gender, cu.Occupation, CAST(count(DISTINCT s.CustomerKey) AS BIGINT) AS customers,
       CAST(count(DISTINCT s.OrderNumber) AS BIGINT) AS orders, CAST(sum(s.OrderQuantity) AS BIGINT) AS quantitysold,
       CAST(sum(s.OrderQuantity * ps.price) AS DECIMAL(31,2)) AS totalrevenue
FROM sales s JOIN customers cu ON s.CustomerKey = cu.CustomerKey
LEFT JOIN ps ON s.ProductKey = ps.ProductKey
GROUP BY cu.Gender, cu.Occupation"""

