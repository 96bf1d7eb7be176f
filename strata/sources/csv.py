"""CSV dialects used by the landing and silver layers.

* Landing files (``write_landing_csv``): a header line, comma delimiter, every value in double
  quotes, backslash as the escape character, NULL as an empty unquoted field and no trimming.
  Spark's CSV writer quotes NULL as ``""`` when every value is quoted, which would make NULL and
  the empty string indistinguishable, so lines are rendered with built-in expressions and written
  with the text writer. Each part file starts with the header, so a folder reads back like one file. Files are
  cut after ``FILE_ROWS`` records: a record may span lines, so a reader can't split a file itself.
* Silver CSV (``write_header_csv``): Spark's header CSV with default quoting, spaces kept.
* Reading (``read_header_csv``): every value as text, with Spark's defaults for short and long
  records. ``exact_nulls`` keeps ``""`` as the empty string and only an empty unquoted field NULL,
  which is how landing folders round-trip.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.sources.sinks import check_targets, write_mode

# Text no landed value contains, so that only an empty unquoted field reads back as NULL.
NULL_SENTINEL = "\u0000"

# Records per landed file: a table read over one connection is still read back by many tasks.
FILE_ROWS = 500_000

# Bits of monotonically_increasing_id() that count records within a partition.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def _quoted(text: Column) -> Column:
    escaped = F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def _quote_name(name: str) -> str:
    return '"' + name.replace("\\", "\\\\").replace('"', '\\"') + '"'


def landing_lines(df: DataFrame, file_rows: int) -> DataFrame:
    """One text column holding each row as a landing CSV record, after a header every ``file_rows`` rows."""
    fields = [
        F.when(F.col(f"`{c}`").isNull(), F.lit("")).otherwise(_quoted(F.col(f"`{c}`").cast("string")))
        for c in df.columns
    ]
    header = ",".join(_quote_name(c) for c in df.columns)
    line = F.concat_ws(",", *fields)
    first_in_file = F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_IN_PARTITION_MASK)) % file_rows == 0
    value = F.when(first_in_file, F.concat(F.lit(header + "\n"), line)).otherwise(line)
    return df.select(value.alias("value"))


def write_landing_csv(df: DataFrame, path: str, mode: str = "errorifexists", file_rows: int = FILE_ROWS, compression: str = "none") -> int:
    """Write ``df`` as a landing CSV folder and return the number of rows written.

    ``compression`` names a codec of Spark's text writer; files are read back whole, so a compressed one costs no parallel tasks.

    The count comes from an observation on the write itself, so the data is read once.
    """
    spark = df.sparkSession
    mode = write_mode(mode)
    check_targets(spark, [path], mode)
    obs = Observation(f"landed-{uuid.uuid4().hex}")
    lines = landing_lines(df.observe(obs, F.count(F.lit(1)).alias("rows")), file_rows)
    written = {"compression": compression, "zlib.compress.level": "BEST_SPEED"}
    lines.write.mode(mode).options(**written).option("maxRecordsPerFile", file_rows).text(path)
    rows = int(obs.get["rows"])
    if rows == 0:
        # An empty table still lands its header so that the folder keeps its column names.
        header = ",".join(_quote_name(c) for c in df.columns)
        spark.createDataFrame([(header,)], "value string").write.mode("append").options(**written).text(path)
    return rows


def read_header_csv(
    spark: SparkSession,
    path: str,
    *,
    exact_nulls: bool = False,
    multi_line: bool = False,
    escape: str = "\\",
) -> DataFrame:
    """Read header CSV with every column as text."""
    reader = spark.read.option("header", True).option("escape", escape).option("multiLine", multi_line)
    if exact_nulls:
        reader = reader.option("nullValue", NULL_SENTINEL).option("emptyValue", "")
    return reader.csv(path)


def read_landing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing folder back with its exact text: ``""`` is empty, an empty field is NULL."""
    return read_header_csv(spark, path, exact_nulls=True, multi_line=True)


def write_header_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Silver CSV: header, Spark's default quoting, dates as yyyy-MM-dd, NULL as a missing value.

    Spaces around values are kept (Spark's writer would trim them by default).
    """
    mode = write_mode(mode)
    check_targets(df.sparkSession, [path], mode)
    (
        df.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


