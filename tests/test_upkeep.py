"""Keeping tables and customers in order: linked customers, reorder chances, mended values and carried-over changes, on rows the tests make."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from retail_rows import CUSTOMER_SCHEMA, customer, line, product, write_retail
from strata.operators.components import connected_components
from strata.plans import changes, persons, reorders, repair


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100, 160)] + [(7, 7), (3, 2), (2, 3), (None, 2)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {2: 2, 3: 2} | {i: 100 for i in range(100, 161)}


def test_customers_linked_through_others(spark):
    # Made-up people. 1, 2 and 3 are one person through an address and a name; so is a chain of forty.
    mail = lambda row, address: (*row[:7], address, *row[8:])
    rows = [
        mail(customer(1, first="Ann", last="Lee"), " A@mail.example"),
        mail(customer(2, first="Bo", last="Lee"), "a@MAIL.example "),
        mail(customer(3, first=" bo ", last="LEE"), None),
        mail(customer(4, first="Bo", last="Lee", birth="unknown"), ""),
        mail(customer(5, first="Bo", last="Lee", birth="unknown"), " "),
        mail(customer(6, first=None, last="Lee"), None),
        mail(customer(7, first=None, last="Lee"), None),
    ]
    for i in range(40):
        rows.append(mail(customer(100 + i, first=f"N{i // 2}", last="Chain"), f"chain{(i + 1) // 2}@mail.example"))
    found = {tuple(r) for r in persons.same_person(spark.createDataFrame(rows, CUSTOMER_SCHEMA)).collect()}
    assert found == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1), (7, 7, 1)} | {(100 + i, 100, 40) for i in range(40)}


def test_reorder_forecast(spark, scratch):
    proof = reorders.customer_reorder_forecast(spark, data_dir("sf0.001")).where("quarter = '2022-10-01'").select("reorder_probability", F.col("reordered").cast("int").alias("y")).collect()
    share = sum(r.y for r in proof) / len(proof)
    assert sum((r.reorder_probability - r.y) ** 2 for r in proof) / len(proof) < share * (1 - share)

    lines = [line(f"SO{i}", 1, i % 40, "1", date=f"{2020 + i % 3}-{1 + i % 9:02}-05") for i in range(300)]
    found = []
    for name, later in (("plain", []), ("later", [line("SO900", 1, 3, "1", date="2022-11-05"), line("SO901", 1, 900, "1", date="2022-12-05")])):
        write_retail(spark, f"{scratch}/{name}", sales_files={"order_lines_2020": lines, "order_lines_2021": [], "order_lines_2022": later})
        found.append({(r.CustomerKey, r.quarter): r for r in reorders.customer_reorder_forecast(spark, f"{scratch}/{name}").collect()})
    last, following = dt.date(2022, 10, 1), dt.date(2023, 1, 1)
    chance = [{k: r.reorder_probability for k, r in rows.items() if k[1] == last} for rows in found]
    assert len(chance[0]) == 40 and chance[0] == chance[1]
    assert found[1][3, last].reordered and not found[0][3, last].reordered
    assert found[1][900, following].reordered is None and (900, following) not in found[0]


def test_mended_values(spark):
    cases = {
        "date": {"2021-03-04 10:11:12": "2021-03-04", " 2021-03-04 00:00:00.000 ": "2021-03-04", "3/4/2021": "2021-03-04", "12/31/2021": "2021-12-31",
                 "31/12/2021": None, "2021-02-30 00:00:00": None, "2021-03-04 25:00:00": None, " 2021-03-04": None, "unknown": None, "": None},
        "money": {"$1,234.50": "1234.50", "1,234": "1234", " $5 ": "5", "$12,34": None, "1234,5": None, "$": None, "$999999999": None, "x": None},
        "int": {"$90,000": "90000", "9,000,000,000": None, "-1,000": "-1000", "$ 5": None},
    }
    for kind, values in cases.items():
        rows = spark.createDataFrame([(v,) for v in values], "v string")
        assert {r.v: r.m for r in rows.select("v", repair.mended(F.col("v"), kind).alias("m")).collect()} == values


@pytest.mark.parametrize("layout", ["parquet", "landing_csv"])
def test_mending_twice_finds_only_what_is_left(spark, scratch, layout):
    sales = [line("SO1", 1, 1, "2", date="3/4/2021"), line("SO2", 1, 1, "2", date="soon"), line("SO3", 1, 1, "2", date="soon"), line("SO4", 1, 1, None, date=None)]
    source = write_retail(spark, f"{scratch}/raw", sales_files={"order_lines_2020": sales, "order_lines_2021": [], "order_lines_2022": []}, products=[product(1, "$1,000.5", "2")], returns=[])
    if layout == "landing_csv":
        from strata.sources.csv import write_landing_csv
        for table in [f.removesuffix(".parquet") for f in os.listdir(source)]:
            write_landing_csv(spark.read.parquet(f"{source}/{table}.parquet"), f"{scratch}/landed/dbo_{table}.csv")
        source = f"{scratch}/landed"
    first = {tuple(r) for r in repair.repair_landed_values(spark, source, f"{scratch}/mended", layout=layout).collect()}
    left = ("order_lines_2020", "OrderDate", "soon", None, 2)
    assert first == {left, ("order_lines_2020", "OrderDate", "3/4/2021", "2021-03-04", 1), ("product_lookup", "ProductCost", "$1,000.5", "1000.5", 1)}
    assert spark.read.parquet(f"{scratch}/mended/unreadable/order_lines_2020").count() == 2
    assert {tuple(r) for r in repair.repair_landed_values(spark, f"{scratch}/mended", layout=layout).collect()} == {left}


@pytest.mark.parametrize("partition_by", [[], ["day"]])
def test_table_takes_over_changes(spark, scratch, partition_by):
    """Only what differs is written: partitions without changes keep their files."""
    path = f"{scratch}/table"
    table = lambda rows: spark.createDataFrame(rows, "day string, v int").coalesce(1)
    rows = [("a", 1), ("b", 2), ("b", 2), ("c", 3), (None, None)]
    table(rows).write.partitionBy(*partition_by).parquet(path)
    names = lambda: set(os.listdir(f"{path}/day=a" if partition_by else path))
    first = names()
    changed = [("a", 1), ("b", 2), ("c", 4), ("d", 1), (None, None)]
    for wanted, expected in ((rows, (0, 0)), ([*rows, ("b", 2), ("d", 1)], (0, 2)), (changed, (3, 1)), (changed[:-1], (1, 0)), ([], (4, 0))):
        assert changes.carry_over(table(wanted), path, partition_by=partition_by) == expected
        if partition_by and wanted[:1] == rows[:1] and wanted != changed[:-1]:
            assert names() == first
        if wanted:
            assert sorted(map(str, spark.read.parquet(path).select("day", "v").collect())) == sorted(map(str, table(wanted).collect()))


def test_table_written_anew_needs_no_count(spark, scratch):
    path = f"{scratch}/table"
    table = lambda rows: spark.createDataFrame(rows, "a string, b string").coalesce(1)
    rows = [("x", None), ("x", None), ("y", "z"), (None, None)]
    table(rows).write.parquet(path)
    # the first change only moves a value to the other column; the last only adds a row
    for wanted, expected in (([(None, "x"), *rows[1:]], {None, (1, 1)}), (rows[:2], {None}), (rows[:2], {(0, 0)}), ([*rows[:2], ("y", "z")], {(0, 1)})):
        assert changes.carry_over(table(wanted), path, counted=False) in expected
        assert sorted(map(str, spark.read.parquet(path).collect())) == sorted(map(str, table(wanted).collect()))
