"""Landing CSV, write modes, the layer jobs and the full refresh, on folders the tests create."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import normalize
from strata.sources.csv import read_landing_csv, write_landing_csv
from strata.sources.landed import SOURCE_TABLES

# Text that CSV must carry through unchanged (made up for the test).
AWKWARD = ["", None, 'x"y', " sp ", "a,b", "back\\slash", "line\nbreak", '"p""q"', "Ø ß É", "\\"]


def test_landing_csv_round_trip(spark, scratch):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(AWKWARD)], "id bigint, value string").repartition(3)
    path = f"{scratch}/landed.csv"
    assert write_landing_csv(df, path) == len(AWKWARD)
    back = read_landing_csv(spark, path)
    assert back.columns == ["id", "value"]
    assert sorted((int(r.id), r.value) for r in back.collect()) == list(enumerate(AWKWARD))
    # Every value is quoted, NULL is an empty unquoted field, and every part file has the header.
    for part in glob.glob(f"{path}/part-*"):
        text = open(part, encoding="utf-8").read()
        if text:
            assert text.startswith('"id","value"\n')
    texts = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{path}/part-*"))
    assert '"1",\n' in texts and '"0",""\n' in texts


def test_landing_empty_table_keeps_header(spark, scratch):
    df = spark.createDataFrame([], "a string, b string")
    path = f"{scratch}/empty.csv"
    assert write_landing_csv(df, path) == 0
    back = read_landing_csv(spark, path)
    assert back.columns == ["a", "b"] and back.count() == 0


def _source_database(spark, folder, scratch):
    database = f"src_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/catalog'")
    for table in SOURCE_TABLES:
        spark.sql(f"CREATE TABLE {database}.{table} USING parquet LOCATION '{folder}/{table}.parquet'")
    spark.sql(f"CREATE VIEW {database}.some_view AS SELECT * FROM {database}.category_lookup")
    return database


def test_landed_table_is_cut_into_files(spark, scratch):
    df = spark.range(0, 1000, 1, 1).select("id", F.lit("two\nlines").alias("text"))
    assert write_landing_csv(df, f"{scratch}/t.csv", file_rows=300) == 1000
    back = read_landing_csv(spark, f"{scratch}/t.csv")
    assert len(glob.glob(f"{scratch}/t.csv/part-*")) == 4
    assert sorted(int(r.id) for r in back.collect()) == list(range(1000)) and back.where("text != 'two\nlines'").isEmpty()
