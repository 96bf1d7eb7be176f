"""Small raw retail tables built by the tests, with the odd rows silver typing must handle."""

from __future__ import annotations

from conftest import write_tables

SALES_SCHEMA = (
    "OrderDate string, StockDate string, OrderNumber string, ProductKey bigint, CustomerKey bigint, "
    "TerritoryKey bigint, OrderLineItem string, OrderQuantity string"
)
PRODUCT_SCHEMA = (
    "ProductKey bigint, ProductSubcategoryKey bigint, ProductSKU string, ProductName string, ModelName string, "
    "ProductDescription string, ProductColor string, ProductSize string, ProductStyle string, "
    "ProductCost string, ProductPrice string"
)
CUSTOMER_SCHEMA = (
    "CustomerKey bigint, Prefix string, FirstName string, LastName string, BirthDate string, MaritalStatus string, "
    "Gender string, EmailAddress string, AnnualIncome string, TotalChildren string, EducationLevel string, "
    "Occupation string, HomeOwner string"
)
RETURNS_SCHEMA = "ReturnDate string, TerritoryKey bigint, ProductKey bigint, ReturnQuantity string"


def product(key, cost, price, sub=1, name=None):
    return (key, sub, f"SKU{key}", name or f"Product {key}", "model", "desc", "NA", "M", "U", cost, price)


def line(number, product_key, customer, quantity, date="2021-03-04", territory=1, item="1", stock="2021-01-01"):
    return (date, stock, number, product_key, customer, territory, item, quantity)


def customer(key, prefix="MR.", first="ANN", last="LEE", birth="1980-02-29", income="50000", gender="F", occupation="Clerical"):
    return (key, prefix, first, last, birth, "S", gender, f"c{key}@mail.example", income, "0", "Bachelors", occupation, "Y")


# Products, lines and returns worked by hand: 3 orders, 3 customers, 17 units sold, 2 return rows
# with 3 units, revenue 70.00, cost 20.03, profit 49.97 and a return rate of 17.65.
MEASURE_PRODUCTS = [product(1, "4.005", "10.004"), product(2, "x", "20.00"), product(3, "1.00", "2.50")]
MEASURE_SALES = [
    line("SO1", 1, 100, "2"),
    line("SO1", 2, 100, "1", item="2"),
    line("SO2", 3, 101, "4"),
    line("SO2", 3, 101, "4"),
    line("SO3", 99, 999, "5"),
    line(None, 1, None, "1.9"),
]
MEASURE_RETURNS = [("2021-03-05", 1, 1, "1"), ("2021-03-06", 1, 2, "2"), ("2021-03-07", 1, 3, None)]


def write_retail(spark, folder, sales_files=None, products=None, returns=None, customers=None, **extra):
    """Write a full set of raw tables; unspecified tables get one plain row."""
    files = sales_files or {"order_lines_2020": [], "order_lines_2021": MEASURE_SALES, "order_lines_2022": []}
    tables = {name: (rows, SALES_SCHEMA) for name, rows in files.items()}
    tables.update(
        {
            "product_lookup": (products if products is not None else MEASURE_PRODUCTS, PRODUCT_SCHEMA),
            "return_lines": (returns if returns is not None else MEASURE_RETURNS, RETURNS_SCHEMA),
            "customer_lookup": (customers if customers is not None else [customer(100)], CUSTOMER_SCHEMA),
            "category_lookup": ([(1, "Frames & Cycles")], "ProductCategoryKey bigint, CategoryName string"),
            "subcategory_lookup": (
                [(1, "Gravel Frames ", 1)],
                "ProductSubcategoryKey bigint, SubcategoryName string, ProductCategoryKey bigint",
            ),
            "territory_lookup": ([(1, "Lower Marsh", "Veloria", "Northland")], "SalesTerritoryKey bigint, Region string, Country string, Continent string"),
            "calendar_lookup": ([("2021-03-04",), ("2021-03-05",)], "Date string"),
        }
    )
    tables.update(extra)
    return write_tables(spark, folder, tables)
