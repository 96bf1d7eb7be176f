"""Header CSV files behind URLs, read by executors.

A remote table is a list of URLs (one or more parts that share a header). The data source
plans one input partition per URL, so parts are fetched in parallel by executors; each part is
parsed as it downloads by Arrow's streaming CSV reader and handed to Spark as Arrow batches,
so a large part never sits whole in memory. Every column is text and
values are kept exactly (nothing is trimmed, typed or de-duplicated). ``https`` URLs are fetched
anonymously with certificate checks; ``file`` URLs work the same way.

Usage::

    df = read_remote_csv(spark, ["https://host/athletes.csv"])
"""

from __future__ import annotations

import csv
import io
import json
import urllib.request
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StringType, StructField, StructType

FORMAT_NAME = "remote_csv"


def _header(url: str, timeout: float, delimiter: str, escape: str) -> list[str]:
    with urllib.request.urlopen(url, timeout=timeout) as response:
        first = response.readline().decode("utf-8-sig").rstrip("\r\n")
    return next(csv.reader([first], delimiter=delimiter, escapechar=escape or None, doublequote=not escape))


class RemotePart(InputPartition):
    def __init__(self, url: str) -> None:
        super().__init__(url)
        self.url = url


#: Bytes parsed at once, at first and at most.
FIRST_BLOCK, LARGEST_BLOCK = 1 << 22, 1 << 30


class RemoteCsvReader(DataSourceReader):
    def __init__(self, urls: list[str], schema: StructType, options: dict[str, str]) -> None:
        self.urls = urls
        self.names = [f.name for f in schema.fields]
        self.delimiter = options.get("delimiter", ",")
        self.escape = options.get("escape", "\\")
        self.timeout = float(options.get("timeout", "300"))

    def partitions(self) -> Sequence[InputPartition]:
        return [RemotePart(u) for u in self.urls]

    def read(self, partition: InputPartition) -> Iterator:
        import pyarrow as pa
        from pyarrow import csv as pacsv

        parse = pacsv.ParseOptions(
            delimiter=self.delimiter,
            quote_char='"',
            escape_char=self.escape or False,
            double_quote=not self.escape,
            newlines_in_values=True,
        )
        convert = pacsv.ConvertOptions(
            column_types={n: pa.string() for n in self.names}, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False
        )
        # The part is parsed block by block as it downloads, so memory stays bounded. A record longer than a
        # block starts the part again with larger blocks, after the rows that were already read.
        size, done = FIRST_BLOCK, 0
        while True:
            read = pacsv.ReadOptions(use_threads=False, block_size=size)
            try:
                with urllib.request.urlopen(partition.value, timeout=self.timeout) as response:
                    body = io.BufferedReader(response, buffer_size=1 << 20)
                    if not body.peek(1):
                        return
                    reader = pacsv.open_csv(body, read_options=read, parse_options=parse, convert_options=convert)
                    if reader.schema.names != self.names:
                        raise ValueError(f"{partition.value}: header {reader.schema.names} differs from {self.names}")
                    seen = 0
                    for batch in reader:
                        new = batch.slice(min(max(done - seen, 0), batch.num_rows))
                        seen += batch.num_rows
                        if new.num_rows:
                            done = seen
                            yield new
                return
            except pa.ArrowInvalid as error:
                if "straddling" not in str(error) or size >= LARGEST_BLOCK:
                    raise
                size *= 4


class RemoteCsvDataSource(DataSource):
    """Options: ``urls`` (JSON list), ``delimiter`` (default ``,``), ``escape`` (default ``\\``)."""

    @classmethod
    def name(cls) -> str:
        return FORMAT_NAME

    def _urls(self) -> list[str]:
        urls = json.loads(self.options["urls"])
        if not urls:
            raise ValueError("no URLs given")
        return urls

    def schema(self) -> StructType:
        names = _header(
            self._urls()[0],
            float(self.options.get("timeout", "300")),
            self.options.get("delimiter", ","),
            self.options.get("escape", "\\"),
        )
        return StructType([StructField(n, StringType(), True) for n in names])

    def reader(self, schema: StructType) -> DataSourceReader:
        return RemoteCsvReader(self._urls(), schema, dict(self.options))


def read_remote_csv(spark: SparkSession, urls: Sequence[str] | str, **options: str) -> DataFrame:
    """All parts of one remote header-CSV table as a text-only DataFrame."""
    spark.dataSource.register(RemoteCsvDataSource)
    urls = [urls] if isinstance(urls, str) else list(urls)
    reader = spark.read.format(FORMAT_NAME).option("urls", json.dumps(urls))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()
