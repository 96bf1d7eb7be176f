"""Sequences, forecasts, customer summaries and snapshot histories, against brute force on rows the tests make."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, duck_rows
from retail_rows import line, write_retail
from strata.operators.ranks import values_at_ranks
from strata.plans import baskets, customer_value, trends
from strata.plans.history import SnapshotTooOld, merge_snapshot, read_history
from strata.plans.tables import RetailTables


def test_values_at_ranks(spark):
    values = [None, None, *(random.Random(1).choices(range(50), k=300))]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    ordered = sorted(values, key=lambda v: (v is not None, v))
    ranks = [1, 2, 3, 100, 151, 302]
    assert values_at_ranks(df, "v", ranks) == {r: ordered[r - 1] for r in ranks}
    assert values_at_ranks(df.limit(0), "v", [1]) == {}


def test_sequences_equal_brute_force(spark):
    draw = random.Random(4)
    rows = [(draw.randrange(30), draw.choice([1, 1, 2, 3, 4, 5, None]), draw.choice([None, *range(1, 9)])) for _ in range(400)]
    rows += [(99, p, d) for p in range(1, 6) for d in range(1, 9)] + [(None, 1, 1)]  # one customer who buys everything every day
    day = lambda d: d and dt.date(2021, 1, d)
    df = spark.createDataFrame([(c, p, day(d)) for c, p, d in rows], "CustomerKey int, ProductKey int, OrderDate date")
    bought = defaultdict(lambda: defaultdict(set))
    for c, p, d in rows:
        if None not in (c, p, d):
            bought[c][d].add(p)
    followed = defaultdict(set)
    for c, days in bought.items():
        for size in range(1, len(days) + 1):
            for chosen in combinations(sorted(days), size):
                found = [()]
                for d in chosen:
                    found = [(*f, p) for f in found for p in days[d]] if size < 5 else []
                for f in found:
                    followed[f].add(c)
    count = {f: len(c) for f, c in followed.items() if len(c) * 100 >= 40 * len(bought)}
    expected = {f: (n, n / count[f[:-1]]) for f, n in count.items() if len(f) > 1}
    got = {tuple(r.products): (r.customers, r.next_share) for r in baskets.frequent_sequences(df, 40).collect()}
    assert got == expected and max(map(len, got)) >= 3


def test_forecast_beats_last_year_and_ignores_later_lines(spark, scratch):
    source = data_dir("sf0.001")
    rows = trends.product_demand_forecast(spark, source).collect()
    sales = RetailTables(spark, source).sales().where("ProductKey is not null and year(OrderDate) = 2021")
    before = {(r.ProductKey, r.m): r.u or 0 for r in sales.groupBy("ProductKey", F.month("OrderDate").alias("m")).agg(F.sum("OrderQuantity").alias("u")).collect()}
    proof = [r for r in rows if r.month.year == 2022]
    error = sum(abs(r.forecast_units - r.actual_units) for r in proof)
    assert error <= sum(abs(before.get((r.ProductKey, r.month.month), 0) - r.actual_units) for r in proof)
    assert all(r.forecast_units >= 0 and r.actual_units is None for r in rows if r.month.year == 2023)

    lines = [line(f"SO{i}", 1 + i % 3, 1, str(1 + i % 4), date=f"{2020 + i % 3}-{1 + i % 9:02}-05") for i in range(200)]
    later = [line("SO900", 1, 1, "500", date="2022-11-05"), line("SO901", 9, 1, "7", date="2022-12-05")]
    found = []
    for name, extra in (("plain", []), ("later", later)):
        write_retail(spark, f"{scratch}/{name}", sales_files={"order_lines_2020": lines, "order_lines_2021": [], "order_lines_2022": extra})
        rows = trends.product_demand_forecast(spark, f"{scratch}/{name}").where("month < '2023-01-01'").collect()
        found.append({(r.ProductKey, r.month): r.forecast_units for r in rows})
    assert len(found[0]) == 9 and found[0].items() <= found[1].items()
    assert found[1][9, dt.date(2022, 12, 1)] == 0


def test_customers_by_range(spark):
    source = data_dir("sf0.001")
    exact = {(a, b): n for a, b, n in duck_rows(source, customer_value.EXACT_CUSTOMERS_BY_RANGE)[1]}
    rows = {(r.first_month, r.last_month): r.customers_estimate for r in customer_value.distinct_customers_by_range(spark, source).collect()}
    assert rows.keys() == exact.keys()
    assert all(abs(rows[k] - n) <= 0.05 * n for k, n in exact.items())
    # summaries that get some lines later answer the same
    sales = RetailTables(spark, source).sales()
    early, late = sales.where("CustomerKey % 3 != 0"), sales.where("CustomerKey % 3 = 0 or OrderLineItem = 1")
    merged = customer_value.add_late_lines(customer_value.summarize_customers(early), late)
    assert {(r.first_month, r.last_month): r.customers_estimate for r in customer_value.customers_by_range(merged).collect()} == rows


def test_history_of_snapshots(spark, scratch):
    day = lambda y: dt.date(y, 1, 1)
    snapshots = {
        day(2020): [(1, "a"), (2, None), (3, "c"), (3, "c"), (4, "d")],
        day(2021): [(1, "a"), (2, "b"), (3, "c")],
        day(2022): [(1, "a"), (2, None), (4, "d"), (5, "")],
    }
    path = f"{scratch}/history"
    for date, rows in snapshots.items():
        frame = spark.createDataFrame(rows, "k int, v string")
        assert merge_snapshot(frame, path, date) > 0
        assert merge_snapshot(frame, path, date) == 0
    history = [tuple(r) for r in read_history(spark, path).collect()]
    assert sorted(history, key=str) == sorted([
        (1, "a", day(2020), None), (2, None, day(2020), day(2021)), (2, "b", day(2021), day(2022)), (2, None, day(2022), None),
        (3, "c", day(2020), day(2022)), (4, "d", day(2020), day(2021)), (4, "d", day(2022), None), (5, "", day(2022), None),
    ], key=str)
    for date, rows in snapshots.items():
        assert {(k, v) for k, v, start, end in history if start <= date and (end is None or date < end)} == set(rows)
    with pytest.raises(SnapshotTooOld):
        merge_snapshot(frame, path, dt.date(2021, 6, 1))
