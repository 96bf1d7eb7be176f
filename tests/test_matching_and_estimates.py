"""Return-to-sale attribution against a brute-force search, and distinct-count estimates."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal as D

from retail_rows import line, write_retail
from strata.plans import estimates, matching, measures
from strata.plans.tables import RetailTables


def _brute_force(sales, returns):
    """Take units back one at a time, in order of return, each from the latest line that has one left."""
    key = lambda s: (s.OrderDate, s.OrderNumber, s.OrderLineItem or 0, s.CustomerKey or 0, s.OrderQuantity)
    usable = lambda r: None not in (r.ProductKey, r.TerritoryKey, r.ReturnDate, r.ReturnQuantity)
    lines = [s for s in sales if None not in (s.ProductKey, s.TerritoryKey, s.OrderDate, s.OrderNumber, s.OrderQuantity)]
    lines.sort(key=key, reverse=True)
    left = [s.OrderQuantity for s in lines]
    out = [(*r, None, None, None, None, r.ReturnQuantity, None) for r in returns if not usable(r)]
    for r in sorted(filter(usable, returns), key=lambda r: (r.ReturnDate, r.ReturnQuantity)):
        taken = Counter()
        for _ in range(r.ReturnQuantity):
            found = (i for i, s in enumerate(lines) if left[i] and (s.ProductKey, s.TerritoryKey) == (r.ProductKey, r.TerritoryKey) and s.OrderDate <= r.ReturnDate)
            i = next(found, None)
            taken[i] += 1
            if i is not None:
                left[i] -= 1
        for i, units in taken.items():
            if i is None:
                out.append((*r, None, None, None, None, units, None))
            else:
                s = lines[i]
                out.append((*r, s.OrderNumber, s.OrderLineItem, s.CustomerKey, s.OrderDate, units, (r.ReturnDate - s.OrderDate).days))
    return sorted(out, key=repr)


def test_sale_days_that_no_return_can_reach_are_left_out(spark):
    days = [(1, 3, 0), (2, 2, 0), (3, 1, 0), (4, 0, 2), (5, 4, 0), (6, 1, 1), (7, 9, 0)]
    df = spark.createDataFrame([(1, 1, *d) for d in days], "ProductKey int, TerritoryKey int, day int, sold long, returned long")
    kept = matching._within_reach(df, ["ProductKey", "TerritoryKey"])
    # three units come back from day 4 on: day 1 lies below the three sold on days 2 and 3, day 5 below the one of day 6
    assert sorted(r.day for r in kept.collect()) == [2, 3, 4, 6]


def test_matching_equals_brute_force(spark, scratch):
    rng = random.Random(7)
    day = dt.date(2021, 1, 1)
    sales = []
    for i in range(400):
        date = (day + dt.timedelta(days=rng.randrange(60))).isoformat() if rng.random() > 0.05 else None
        product = 200 if rng.random() < 0.4 else rng.choice([1, 2, 3, None])
        sales.append(line(f"SO{rng.randrange(150)}", product, rng.choice([100, 101, None]), str(rng.randrange(1, 4)),
                          date=date, territory=rng.choice([1, 2, None]), item=str(rng.randrange(1, 4))))
    sales += sales[:20]
    returns = [
        ((day + dt.timedelta(days=rng.randrange(-5, 70))).isoformat() if rng.random() > 0.05 else None,
         rng.choice([1, 2, None]), rng.choice([200, 200, 1, 2, 3, 9]), rng.choice(["1", "2", "5", None]))
        for _ in range(250)
    ]
    source = write_retail(
        spark, scratch, sales_files={"order_lines_2020": [], "order_lines_2021": sales, "order_lines_2022": []}, returns=returns
    )
    t = RetailTables(spark, source)
    got = sorted((tuple(r) for r in matching.returns_to_sales_matching(spark, source).collect()), key=repr)
    assert got == _brute_force(t.sales().collect(), t.returns().collect())


def test_estimates_within_tolerance(spark, scratch):
    rng = random.Random(3)
    sales = [line(f"SO{rng.randrange(20000)}", 1, rng.randrange(5000), "1") for _ in range(30000)]
    sales += [line(None, 1, None, "1")] * 10
    source = write_retail(spark, scratch, sales_files={"order_lines_2020": sales[:10000], "order_lines_2021": sales[10000:], "order_lines_2022": []})
    exact_customers = measures.total_customers(spark, source).first()[0]
    exact_orders = measures.total_orders(spark, source).first()[0]
    assert abs(estimates.approx_total_customers(spark, source).first()[0] - exact_customers) <= 0.05 * exact_customers
    assert abs(estimates.approx_total_orders(spark, source).first()[0] - exact_orders) <= 0.05 * exact_orders


def test_estimates_zero_without_keys(spark, scratch):
    source = write_retail(spark, scratch, sales_files={"order_lines_2020": [line(None, 1, None, "1")], "order_lines_2021": [], "order_lines_2022": []})
    assert estimates.approx_total_customers(spark, source).first()[0] == 0.0
    assert estimates.approx_total_orders(spark, source).first()[0] == 0.0


def test_net_revenue_by_order(spark, scratch):
    sales = [
        line("SO1", 1, 100, "2", date="2021-03-01"),
        line("SO1", 3, 100, "4", date="2021-03-01", item="2"),
        line("SO2", 1, 101, "1", date="2021-03-03"),
        line(None, 1, 102, "1", date="2021-03-04"),
    ]
    # Product 1 (price 10.00) returned after SO2, product 3 (price 2.50) after SO1, product 9 unsold.
    returns = [("2021-03-05", 1, 1, "1"), ("2021-03-02", 1, 3, "2"), ("2021-03-02", 1, 9, "1")]
    source = write_retail(
        spark, scratch, sales_files={"order_lines_2020": [], "order_lines_2021": sales, "order_lines_2022": []}, returns=returns
    )
    got = {r.OrderNumber: tuple(r)[1:] for r in matching.net_revenue_by_order(spark, source).collect()}
    assert got == {
        "SO1": (6, 2, D("30.00"), D("5.00"), D("25.00")),
        "SO2": (1, 1, D("10.00"), D("10.00"), D("0.00")),
    }


def test_returns_beyond_a_line_go_to_the_line_before(spark, scratch):
    sales = [line("SO1", 1, 100, "2", date="2021-03-01"), line("SO2", 1, 101, "1", date="2021-03-03"), line("SO3", 1, None, "1", date="2021-03-09")]
    returns = [("2021-03-05", 1, 1, "2"), ("2021-03-06", 1, 1, "3"), ("2021-03-06", 1, 1, None)]
    source = write_retail(
        spark, scratch, sales_files={"order_lines_2020": [], "order_lines_2021": sales, "order_lines_2022": []}, returns=returns
    )
    got = {(r.ReturnDate.day, r.OrderNumber, r.returned_units) for r in matching.returns_to_sales_matching(spark, source).collect()}
    assert got == {(5, "SO2", 1), (5, "SO1", 1), (6, "SO1", 1), (6, None, 2), (6, None, None)}
    by_customer = {tuple(r) for r in matching.net_quantity_by_customer(spark, source).collect()}
    assert by_customer == {(100, 2, 2, 0), (101, 1, 1, 0)}
