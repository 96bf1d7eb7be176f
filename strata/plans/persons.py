"""Finding people who were entered as several customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.parse import to_date, to_integer
from strata.operators.components import connected_components
from strata.plans.reference_sql import sql_date
from strata.plans.tables import RetailTables
from strata.session import materialize, passing_steps


def same_person(customers: DataFrame) -> DataFrame:
    """CustomerKey, person_key and person_customers for every customer key.

    Customers with the same e-mail address, or the same first name, last name and birth date, are one person, also through others.
    Case and surrounding spaces don't count; a missing or empty value links nobody. Rows without a key are left out.
    Each customer is linked with the smallest key that shares its address or name, not with all others who do.
    """
    plain = {name: F.nullif(F.lower(F.trim(name)), F.lit("")) for name in ("EmailAddress", "FirstName", "LastName")}
    born = to_date(customers, "BirthDate").cast("string")
    marks = F.array(F.array(plain["EmailAddress"]), F.array(plain["FirstName"], plain["LastName"], born))
    keyed = customers.select(to_integer(customers, "CustomerKey", "bigint").alias("CustomerKey"), marks.alias("marks")).where("CustomerKey is not null")
    with passing_steps(customers.sparkSession):
        marked = materialize(keyed.select("CustomerKey", F.explode(F.filter("marks", lambda m: ~F.exists(m, lambda v: v.isNull()))).alias("mark")))
        shared = marked.groupBy("mark").agg(F.min("CustomerKey").alias("a"), F.max("CustomerKey").alias("last")).where("a != last")
        links = marked.join(shared, "mark").select("a", F.col("CustomerKey").alias("b"))
        groups = materialize(connected_components(links), lasting=True)
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    persons = groups.join(sizes, "component").withColumnRenamed("node", "CustomerKey")
    return keyed.select("CustomerKey").distinct().join(persons, "CustomerKey", "left").select(
        "CustomerKey", F.coalesce("component", "CustomerKey").alias("person_key"), F.coalesce("size", F.lit(1)).cast("long").alias("person_customers")
    )


def duplicate_customers(spark: SparkSession, source: str) -> DataFrame:
    """The person behind each row of customer_lookup, incomplete rows included."""
    return same_person(RetailTables(spark, source).raw("customer_lookup"))


def _plain(column: str) -> str:
    return f"nullif(lower(trim({column}, ' ')), '')"


DUPLICATE_CUSTOMERS_SQL = f"""WITH RECURSIVE c AS (
  SELECT CustomerKey AS k, {_plain('EmailAddress')} AS email, {_plain('FirstName')} AS first, {_plain('LastName')} AS last, {sql_date('BirthDate')} AS born
  FROM customer_lookup WHERE CustomerKey IS NOT NULL),
links AS (SELECT a.k AS a, b.k AS b FROM c a JOIN c b USING (email)
          UNION SELECT a.k, b.k FROM c a JOIN c b USING (first, last, born)),
reached AS (SELECT k AS a, k AS b FROM c UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS CustomerKey, min(b) AS person_key, count(*) AS person_customers FROM reached GROUP BY a"""
