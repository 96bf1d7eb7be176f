"""Mending landed values that typing would lose only for the way they are written."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parse import parse_date, parse_integer, parse_money
from strata.plans.jobs import run_all
from strata.plans.quality import PARSED_COLUMNS
from strata.plans.reference_sql import sql_date, sql_int, sql_money
from strata.session import scratch_path
from strata.sources.csv import write_landing_csv
from strata.sources.landed import SOURCE_TABLES, Landing
from strata.sources.sinks import check_targets, write_table

PARSERS = {"money": parse_money, "int": parse_integer, "bigint": lambda c: parse_integer(c, "bigint"), "date": parse_date}

# Shapes that can be mended, once surrounding spaces are gone: a day with a time, month/day/year, and
# numbers with a dollar sign, with commas between groups of three digits, or with both.
DAY_AND_TIME = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?\z"
MONTH_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
MARKED_NUMBER = r"^(\$[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|\$?[+-]?\d{1,3}(,\d{3})+(\.\d*)?)\z"


def unreadable(value: Column, kind: str) -> Column:
    """Is there a value that typing turns into NULL?"""
    return value.isNotNull() & PARSERS[kind](value).isNull()


def mended(value: Column, kind: str) -> Column:
    """``value`` in a form that typing reads, or NULL where its shape is none of the known ones or names no real day or number."""
    text = F.trim(value)
    if kind == "date":
        year, month, day = (F.regexp_extract(text, MONTH_FIRST, i) for i in (3, 1, 2))
        iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
        found = F.when(text.rlike(DAY_AND_TIME), F.substring(text, 1, 10)).when(text.rlike(MONTH_FIRST), iso)
    else:
        found = F.when(text.rlike(MARKED_NUMBER), F.translate(text, "$,", ""))
    return F.when(PARSERS[kind](found).isNotNull(), found)


def _repairs(raw: DataFrame, table: str, spec: dict[str, str]) -> DataFrame:
    """One row per column and distinct unreadable value, with its mended form and the number of rows that hold it."""
    found = [
        F.when(unreadable(F.col(c), kind), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"), mended(F.col(c), kind).alias("mended_value")))
        for c, kind in spec.items()
    ]
    each = raw.select(F.explode(F.array_compact(F.array(*found))).alias("x")).select(F.lit(table).alias("table_name"), "x.*")
    return each.groupBy(*each.columns).agg(F.count("*").alias("value_rows"))


def repair_landed_values(spark: SparkSession, source: str, target: str | None = None, *, layout: str = "parquet", schema_label: str = "dbo", mode: str = "errorifexists") -> DataFrame:
    """Write all ten landed tables anew with mended values, and report every value that typing would lose.

    The tables go to ``target`` in the same layout (``parquet`` or ``landing_csv``), by default to a fresh folder under the session's checkpoint
    folder. Rows with a value that nobody can read stay in their table and are also written to ``<target>/unreadable/<table>``. Returns table_name, column_name,
    raw_value, mended_value (NULL if it can't be mended) and value_rows.
    """
    if layout not in ("parquet", "landing_csv"):
        raise ValueError(f"can't write landed tables in layout {layout!r}")
    landing = Landing(spark, source, layout, schema_label)
    out = Landing(spark, target or scratch_path(spark, "mended"), layout, schema_label)
    specs, apart = dict(PARSED_COLUMNS), f"{out.root.rstrip('/')}/unreadable"
    check_targets(spark, [*map(out.path, SOURCE_TABLES), *(f"{apart}/{t}" for t in specs)], mode)
    write = write_landing_csv if layout == "landing_csv" else write_table
    raw = {table: landing.read(table) for table in SOURCE_TABLES}
    tasks = []
    for table, rows in raw.items():
        spec = specs.get(table, {})
        values = {c: F.when(unreadable(F.col(c), kind), F.coalesce(mended(F.col(c), kind), F.col(c))).otherwise(F.col(c)) for c, kind in spec.items()}
        tasks.append(lambda df=rows.withColumns(values) if values else rows, t=table: write(df, out.path(t), mode=mode))
        if spec:
            lost = reduce(Column.__or__, (unreadable(F.col(c), kind) & mended(F.col(c), kind).isNull() for c, kind in spec.items()))
            tasks.append(lambda df=rows.where(lost), t=table: write_table(df, f"{apart}/{t}", mode=mode))
    run_all(tasks)
    return reduce(DataFrame.unionByName, (_repairs(raw[table], table, spec) for table, spec in specs.items()))


_SQL_TYPES = {"money": sql_money, "int": sql_int, "bigint": lambda c: sql_int(c, "BIGINT"), "date": sql_date}


def _sql_repairs(table: str, column: str, kind: str) -> str:
    text = f"trim({column}, ' ')"
    if kind == "date":
        part = lambda i: f"regexp_extract({text}, '{MONTH_FIRST}', {i})"
        form = (f"CASE WHEN regexp_matches({text}, '{DAY_AND_TIME}') THEN {text}[:10] "
                f"WHEN regexp_matches({text}, '{MONTH_FIRST}') THEN {part(3)} || '-' || lpad({part(1)}, 2, '0') || '-' || lpad({part(2)}, 2, '0') END")
    else:
        form = f"CASE WHEN regexp_matches({text}, '{MARKED_NUMBER}') THEN replace(replace({text}, '$', ''), ',', '') END"
    typed = _SQL_TYPES[kind]
    return f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS raw_value,
  CASE WHEN {typed('form')} IS NOT NULL THEN form END AS mended_value, count(*) AS value_rows
FROM (SELECT {column}, {form} AS form FROM {table} WHERE {column} IS NOT NULL AND {typed(column)} IS NULL) GROUP BY ALL"""


REPAIR_LANDED_VALUES_SQL = "\nUNION ALL\n".join(_sql_repairs(table, column, kind) for table, spec in PARSED_COLUMNS for column, kind in spec.items())
