"""Remote header-CSV files, read by executors from URLs, and the catalog listing."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql.types import StringType, StructField, StructType
from strata.sources import remote
from strata.sources.csv import read_header_csv, read_landing_csv, write_landing_csv
from strata.sources.remote import read_remote_csv


def _file(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return f"file://{path}"


def test_remote_parts_read_as_text(spark, scratch):
    # Made-up remote parts sharing one header; values must come through unchanged.
    urls = [
        _file(scratch, "p1.csv", 'PersonName,Country,Discipline\n"ØSTBY Kari",Team Anan,Diving\n "A B" ,x,\n'),
        _file(scratch, "p2.csv", 'PersonName,Country,Discipline\n"ROE \\"Jo\\"",Team Rentor,"Long\nJump"\n'),
    ]
    df = read_remote_csv(spark, urls)
    assert df.columns == ["PersonName", "Country", "Discipline"]
    assert df.rdd.getNumPartitions() == 2
    rows = {tuple(r) for r in df.collect()}
    assert rows == set([("ØSTBY Kari", "Team Anan", "Diving"), (' "A B" ', "x", None), ('ROE "Jo"', "Team Rentor", "Long\nJump")])


def test_remote_parts_must_share_header(spark, scratch):
    urls = [_file(scratch, "a.csv", "x,y\n1,2\n"), _file(scratch, "b.csv", "x,z\n1,2\n")]
    with pytest.raises(Exception, match="header"):
        read_remote_csv(spark, urls).collect()


def test_header_csv_follows_spark_reading_rules(spark, scratch):
    path = os.path.join(scratch, "records.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write('a,b\n"1",""\n"2",\n"3","x\\"y"\n"9","p""q"\n5\n6,7,8\n"10","two\nlines"\n')
    rows = [tuple(r) for r in read_header_csv(spark, path).collect()]
    assert ("1", None) in rows and ("2", None) in rows
    assert ("3", 'x"y') in rows and ("5", None) in rows and ("6", "7") in rows
    assert ("9", '"p""q"') in rows
    assert ("10", "two") in rows
    whole = [tuple(r) for r in read_header_csv(spark, path, multi_line=True).collect()]
    assert ("10", "two\nlines") in whole


def test_landing_keeps_rows_under_a_session_file_limit(spark, scratch):
    previous = spark.conf.get("spark.sql.files.maxRecordsPerFile")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 4)
    try:
        write_landing_csv(spark.range(10).coalesce(1), f"{scratch}/limited.csv")
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", previous)
    assert {r.id for r in read_landing_csv(spark, f"{scratch}/limited.csv").collect()} == {str(i) for i in range(10)}


def test_remote_records_longer_than_a_block(tmp_path):
    rows = [("1", "a")] * 300_000 + [("2", "x" * (9 << 20)), ("3", "b")]
    file = tmp_path / "long.csv"
    file.write_text("id,note\n" + "".join(f"{i},{note}\n" for i, note in rows))
    schema = StructType([StructField(n, StringType()) for n in ("id", "note")])
    reader = remote.RemoteCsvReader([file.as_uri()], schema, {})
    found = [tuple(r.values()) for batch in reader.read(reader.partitions()[0]) for r in batch.to_pylist()]
    assert found == rows
