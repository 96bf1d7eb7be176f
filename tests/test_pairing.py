"""Pre-aggregated pairing equals summing over every (sales line, product row) pair."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.operators.combine import combine_on
from strata.operators.pairing import line_totals, pair_totals, priced_lines

keys = st.one_of(st.none(), st.integers(1, 4))
quantities = st.one_of(st.none(), st.integers(-2, 9))
money = st.one_of(st.none(), st.decimals(min_value=0, max_value=500, places=2, allow_nan=False, allow_infinity=False))
lines_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", None]), keys, quantities), max_size=25)
products_strategy = st.lists(st.tuples(keys, st.sampled_from(["x", "y", None]), money, money), max_size=10)


def _brute(lines, products):
    """Per sales group: lines, quantity over lines, and pairs/quantity/revenue/cost over pairs."""
    out = defaultdict(lambda: {"lines": 0, "quantity": None, "revenue": None, "cost": None})
    pairs = defaultdict(lambda: {"pairs": 0, "quantity": None, "revenue": None, "cost": None})

    def add(acc, key, value):
        if value is not None:
            acc[key] = value if acc[key] is None else acc[key] + value

    for group, key, qty in lines:
        out[group]["lines"] += 1
        add(out[group], "quantity", qty)
        for pkey, pgroup, cost, price in products:
            if key is None or pkey != key:
                continue
            add(out[group], "revenue", None if qty is None or price is None else qty * price)
            add(out[group], "cost", None if qty is None or cost is None else qty * cost)
            p = pairs[pgroup]
            p["pairs"] += 1
            add(p, "quantity", qty)
            add(p, "revenue", None if qty is None or price is None else qty * price)
            add(p, "cost", None if qty is None or cost is None else qty * cost)
    return dict(out), dict(pairs)


def _frames(spark, lines, products):
    sales = spark.createDataFrame(lines, "grp string, ProductKey int, OrderQuantity int")
    prods = spark.createDataFrame(products, "ProductKey int, pgrp string, ProductCost decimal(10,2), ProductPrice decimal(10,2)")
    return sales, prods


def _dec(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=lines_strategy, products=products_strategy)
def test_line_and_pair_totals_equal_brute_force(spark, lines, products):
    sales, prods = _frames(spark, lines, products)
    expected_lines, expected_pairs = _brute(lines, products)

    got = {r.grp: r for r in line_totals(sales, prods, ["grp"]).collect()}
    assert set(got) == set(expected_lines)
    for group, want in expected_lines.items():
        row = got[group]
        assert (row.lines, row.quantity) == (want["lines"], want["quantity"])
        assert (row.revenue, row.cost) == (_dec(want["revenue"]), _dec(want["cost"]))

    got_pairs = {r.pgrp: r for r in pair_totals(sales, prods, product_by=["pgrp"]).collect()}
    assert set(got_pairs) == set(expected_pairs)
    for group, want in expected_pairs.items():
        row = got_pairs[group]
        assert (row.pairs, row.quantity) == (want["pairs"], want["quantity"])
        assert (row.revenue, row.cost) == (_dec(want["revenue"]), _dec(want["cost"]))

    priced = priced_lines(sales, prods).groupBy("grp").agg(F.sum("line_revenue").alias("revenue"))
    for r in priced.collect():
        assert _dec(r.revenue) == _dec(expected_lines[r.grp]["revenue"])


def test_combine_on_keeps_null_keys_and_all_sides(spark):
    left = spark.createDataFrame([(None, 1), ("a", 2)], "k string, x int")
    right = spark.createDataFrame([(None, 10), ("b", 20)], "k string, y int")
    got = sorted((tuple(r) for r in combine_on(["k"], left, right).collect()), key=repr)
    assert got == sorted([(None, 1, 10), ("a", 2, None), ("b", None, 20)], key=repr)
    one_row = combine_on([], left.agg(F.sum("x").alias("x")), right.agg(F.sum("y").alias("y")))
    assert tuple(one_row.first()) == (3, 30)
