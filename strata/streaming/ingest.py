"""Incremental ingestion of arriving sales files and return batches into silver tables.

Files land in a watched folder; a Structured Streaming query reads new ones with a declared raw
schema (no inference), types them with the silver rules and appends them to a Parquet table.
The query's checkpoint records which files were processed and the file sink's commit log
records which output files belong to the table, so a query stopped at any point and started
again with the same checkpoint neither loses nor repeats a file. Readers of the table see only
committed output.

``trigger="available_now"`` processes everything that has arrived and stops (incremental batch
runs); ``trigger="continuous"`` keeps polling every ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strata.functions.parse import apply_cast_spec
from strata.plans.silver import RETURNS_SPEC, SALES_SPEC

# Raw layouts of the arriving files.
SALES_RAW_SCHEMA = (
    "OrderDate string, StockDate string, OrderNumber string, ProductKey bigint, CustomerKey bigint, "
    "TerritoryKey bigint, OrderLineItem string, OrderQuantity string"
)
RETURNS_RAW_SCHEMA = "ReturnDate string, TerritoryKey bigint, ProductKey bigint, ReturnQuantity string"


def arrivals(
    spark: SparkSession, folder: str, schema: str, *, fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """New files in ``folder`` as a stream, read with the declared ``schema``."""
    reader = spark.readStream.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True).option("escape", "\\")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def typed_sales_stream(
    spark: SparkSession, folder: str, *, fmt: str = "parquet", schema: str = SALES_RAW_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    return apply_cast_spec(arrivals(spark, folder, schema, fmt=fmt, max_files_per_trigger=max_files_per_trigger), SALES_SPEC)


def typed_returns_stream(
    spark: SparkSession, folder: str, *, fmt: str = "parquet", schema: str = RETURNS_RAW_SCHEMA
) -> DataFrame:
    return apply_cast_spec(arrivals(spark, folder, schema, fmt=fmt), RETURNS_SPEC)


def _start(stream: DataFrame, table: str, checkpoint: str, trigger: str, interval: str, name: str) -> StreamingQuery:
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .queryName(name)
    )
    writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=interval)
    return writer.start(table)


def ingest_sales_files(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    trigger: str = "available_now",
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append arriving yearly sales files, typed as silver sales, to the table at ``table``."""
    stream = typed_sales_stream(spark, folder, fmt=fmt)
    return _start(stream, table, checkpoint, trigger, interval, "silver_sales_ingest")


def ingest_returns(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    *,
    fmt: str = "parquet",
    trigger: str = "available_now",
    interval: str = "1 minute",
) -> StreamingQuery:
    """Append arriving return batches, typed as silver returns, to the table at ``table``."""
    stream = typed_returns_stream(spark, folder, fmt=fmt)
    return _start(stream, table, checkpoint, trigger, interval, "silver_returns_ingest")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
