"""Streaming ingestion and live measures: arrivals in any order, stops and restarts."""

from __future__ import annotations

import os
import shutil
import uuid

from conftest import normalize
from retail_rows import MEASURE_RETURNS, MEASURE_SALES, RETURNS_SCHEMA, SALES_SCHEMA, line, write_retail
from strata.plans import measures
from strata.plans.tables import RetailTables
from strata.streaming.ingest import ingest_returns, ingest_sales_files, run_until_caught_up
from strata.streaming.measures import StreamMeasures


def _arrive(spark, rows, schema, watch, staging):
    """Write ``rows`` as one new file that appears whole in the watched folder."""
    folder = os.path.join(staging, uuid.uuid4().hex)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(folder)
    os.makedirs(watch, exist_ok=True)
    for name in os.listdir(folder):
        if name.startswith("part-"):
            shutil.copyfile(os.path.join(folder, name), os.path.join(watch, f".{name}.tmp"))
            os.replace(os.path.join(watch, f".{name}.tmp"), os.path.join(watch, f"{uuid.uuid4().hex}.parquet"))


FILES = {
    "order_lines_2021": MEASURE_SALES,
    "order_lines_2020": [line("SO7", 1, 100, "3", date="2020-12-31")] * 2,
    "order_lines_2022": [line("SO8", 3, 102, "1", date="1/5/2022"), line("SO1", 2, 100, " 2")],
}


def test_sales_files_ingest_exactly_once(spark, scratch):
    watch, table, ckpt, staging = (f"{scratch}/{p}" for p in ("in", "table", "ckpt", "staging"))
    for name in ("order_lines_2022", "order_lines_2020", "order_lines_2021"):
        _arrive(spark, FILES[name], SALES_SCHEMA, watch, staging)
        run_until_caught_up(ingest_sales_files(spark, watch, table, ckpt))
        run_until_caught_up(ingest_sales_files(spark, watch, table, ckpt))
    source = write_retail(spark, f"{scratch}/raw", sales_files=FILES)
    expected = RetailTables(spark, source).sales()
    got = spark.read.parquet(table)
    assert got.columns == expected.columns
    assert normalize(got.collect()) == normalize(expected.collect())


def test_returns_ingest_exactly_once(spark, scratch):
    watch, table, ckpt, staging = (f"{scratch}/{p}" for p in ("in", "table", "ckpt", "staging"))
    batches = [MEASURE_RETURNS[:1], MEASURE_RETURNS[1:], [("2023-02-01", None, 9, "1.0")] * 2]
    for rows in batches:
        _arrive(spark, rows, RETURNS_SCHEMA, watch, staging)
        run_until_caught_up(ingest_returns(spark, watch, table, ckpt))
    run_until_caught_up(ingest_returns(spark, watch, table, ckpt))
    got = spark.read.parquet(table)
    assert got.count() == 5
    assert sorted(r.ReturnQuantity for r in got.collect() if r.ReturnQuantity is not None) == [1, 1, 1, 2]


def test_live_measures_follow_arrivals(spark, scratch):
    all_files = dict(FILES)
    returns = MEASURE_RETURNS + [("2021-04-01", 1, 3, "2")]
    source = write_retail(spark, f"{scratch}/raw", sales_files=all_files, returns=returns)
    products = RetailTables(spark, source).products()
    sales_watch, returns_watch, staging = f"{scratch}/in/sales", f"{scratch}/in/returns", f"{scratch}/staging"
    os.makedirs(sales_watch)
    os.makedirs(returns_watch)
    live = StreamMeasures(spark, sales_watch, returns_watch, products, f"{scratch}/lake")
    arrived = {"order_lines_2020": [], "order_lines_2021": [], "order_lines_2022": []}
    for i, name in enumerate(("order_lines_2021", "order_lines_2022", "order_lines_2020")):
        _arrive(spark, all_files[name], SALES_SCHEMA, sales_watch, staging)
        _arrive(spark, returns[i::3], RETURNS_SCHEMA, returns_watch, staging)
        arrived[name] = all_files[name]
        live.catch_up()
        so_far = write_retail(
            spark, f"{scratch}/so_far_{i}", sales_files=arrived,
            returns=[r for j in range(i + 1) for r in returns[j::3]],
        )
        assert live.read_measures().first() == measures.gold_measures(spark, so_far).first()
    live.catch_up()
    assert live.read_measures().first() == measures.gold_measures(spark, source).first()


def test_live_measures_republish_after_each_batch(spark, scratch):
    source = write_retail(spark, f"{scratch}/raw")
    products = RetailTables(spark, source).products()
    sales_watch, returns_watch, staging = f"{scratch}/in/sales", f"{scratch}/in/returns", f"{scratch}/staging"
    os.makedirs(sales_watch)
    os.makedirs(returns_watch)
    live = StreamMeasures(spark, sales_watch, returns_watch, products, f"{scratch}/lake")
    queries = live.start(trigger="continuous", interval="1 second")
    try:
        _arrive(spark, MEASURE_SALES, SALES_SCHEMA, sales_watch, staging)
        _arrive(spark, MEASURE_RETURNS, RETURNS_SCHEMA, returns_watch, staging)
        for q in queries:
            q.processAllAvailable()
        assert live.read_measures().first() == measures.gold_measures(spark, source).first()
    finally:
        for q in queries:
            q.stop()
