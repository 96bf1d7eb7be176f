"""The nine gold measures kept current while sales files and returns arrive.

Three streaming queries hold the running state in their checkpoints:

* distinct keys: order numbers and customer keys of every arrived line, de-duplicated across all
  arrivals by a stateful ``dropDuplicates`` (state partitioned by key across the shuffle
  partitions; use the RocksDB state store for large key sets), counted per kind;
* sales totals: units, and revenue and cost from a stream-static join of lines with the per-key
  product sums of the (fixed) product table;
* returns totals: rows with a quantity and units.

Each aggregate runs in complete mode and its micro-batch overwrites a one- or two-row state
table, so replaying a batch after a failure rewrites the same values. The nine measure tables
are republished from the three state tables: after every batch when the queries run
continuously, or once per catch-up when they run as incremental batches. State writes and
publishes are serialized, so the last publish always reflects every state.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata.operators.combine import combine_on
from strata.operators.pairing import product_sums
from strata.plans.measures import MEASURE_COLUMNS, MEASURE_TABLES, finish_measures
from strata.session import materialize
from strata.sources.sinks import path_exists, read_table, write_table
from strata.streaming.ingest import run_until_caught_up, typed_returns_stream, typed_sales_stream

_publish_lock = threading.Lock()

STATE_TABLES = ("distinct_keys", "sales_totals", "returns_totals")


class StreamMeasures:
    """Streaming maintenance of the gold measure tables under ``lake``.

    ``lake`` receives ``state/<table>``, ``checkpoints/<query>`` and ``gold/<Measure_Table>``.
    """

    def __init__(self, spark: SparkSession, sales_folder: str, returns_folder: str, products: DataFrame, lake: str):
        self.spark = spark
        self.sales_folder = sales_folder
        self.returns_folder = returns_folder
        self.products = products
        self.lake = lake.rstrip("/")

    # Paths ---------------------------------------------------------------------------------
    def state(self, name: str) -> str:
        return f"{self.lake}/state/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.lake}/checkpoints/{name}"

    def gold(self, name: str) -> str:
        return f"{self.lake}/gold/{name}"

    # Streams -------------------------------------------------------------------------------
    def _distinct_keys(self) -> DataFrame:
        sales = typed_sales_stream(self.spark, self.sales_folder)
        orders = sales.select(F.lit("order").alias("kind"), F.col("OrderNumber").alias("key"))
        customers = sales.select(F.lit("customer").alias("kind"), F.col("CustomerKey").cast("string").alias("key"))
        keys = orders.union(customers).where(F.col("key").isNotNull())
        return keys.dropDuplicates(["kind", "key"]).groupBy("kind").agg(F.count(F.lit(1)).alias("keys"))

    def _sales_totals(self) -> DataFrame:
        sales = typed_sales_stream(self.spark, self.sales_folder).select("ProductKey", "OrderQuantity")
        sums = product_sums(self.products).select("ProductKey", "price_sum", "cost_sum")
        priced = sales.join(sums, "ProductKey", "left")
        return priced.groupBy().agg(
            F.sum("OrderQuantity").alias("quantitysold"),
            F.sum(F.col("OrderQuantity") * F.col("price_sum")).alias("totalrevenue"),
            F.sum(F.col("OrderQuantity") * F.col("cost_sum")).alias("totalcost"),
        )

    def _returns_totals(self) -> DataFrame:
        returns = typed_returns_stream(self.spark, self.returns_folder)
        return returns.groupBy().agg(
            F.count("ReturnQuantity").alias("totalreturns"), F.sum("ReturnQuantity").alias("quantityreturned")
        )

    def _sink(self, name: str, publish: bool):
        def write_batch(batch: DataFrame, batch_id: int) -> None:
            with _publish_lock:
                write_table(batch, self.state(name), mode="overwrite")
                if publish:
                    self.publish()

        return write_batch

    def start(self, trigger: str = "available_now", interval: str = "1 minute") -> list[StreamingQuery]:
        """Start the three queries. Continuous runs republish the measures after every batch;
        available-now runs leave publishing to ``catch_up``."""
        publish = trigger != "available_now"
        queries = []
        for name, stream in (
            ("distinct_keys", self._distinct_keys()),
            ("sales_totals", self._sales_totals()),
            ("returns_totals", self._returns_totals()),
        ):
            writer = (
                stream.writeStream.outputMode("complete")
                .option("checkpointLocation", self.checkpoint(name))
                .foreachBatch(self._sink(name, publish))
            )
            writer = writer.trigger(availableNow=True) if trigger == "available_now" else writer.trigger(processingTime=interval)
            queries.append(writer.start())
        return queries

    def catch_up(self) -> None:
        """Process everything that has arrived, then stop (an incremental batch run)."""
        for q in self.start("available_now"):
            run_until_caught_up(q)
        with _publish_lock:
            self.publish()

    # Publishing ----------------------------------------------------------------------------
    def _state_or_empty(self, name: str, schema: str) -> DataFrame:
        if path_exists(self.spark, self.state(name)):
            return read_table(self.spark, self.state(name))
        return self.spark.createDataFrame([], schema)

    def current(self) -> DataFrame:
        """The nine measures over everything processed so far, as one row."""
        keys = self._state_or_empty("distinct_keys", "kind string, keys bigint")
        counts = keys.agg(
            F.sum(F.when(F.col("kind") == "order", F.col("keys"))).alias("totalorders"),
            F.sum(F.when(F.col("kind") == "customer", F.col("keys"))).alias("totalcustomers"),
        )
        sales = self._state_or_empty(
            "sales_totals", "quantitysold bigint, totalrevenue decimal(38,2), totalcost decimal(38,2)"
        )
        returns = self._state_or_empty("returns_totals", "totalreturns bigint, quantityreturned bigint")
        return finish_measures(combine_on([], counts, sales, returns))

    def publish(self) -> None:
        row = materialize(self.current())
        for table, column in MEASURE_TABLES.items():
            write_table(row.select(column), self.gold(table), mode="overwrite")

    def read_measures(self) -> DataFrame:
        parts = [read_table(self.spark, self.gold(t)) for t in MEASURE_TABLES]
        return combine_on([], *parts).select(*MEASURE_COLUMNS)
