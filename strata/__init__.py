"""strata: a PySpark warehouse for a retail seller's raw exports.

The library takes raw landed tables (bronze) to typed silver tables and published gold
measures, and answers reporting and data-quality questions over them. Every step is a
DataFrame plan: Catalyst prunes columns, pushes filters into the scans and picks join
strategies; nothing collects table data on the driver.

Layout:

* ``strata.functions``: column expressions (lenient parsers, calendar columns, name cleaning).
* ``strata.operators``: reusable DataFrame operators (positional stacking, pairing sales with
  products, rates, quarantine of incomplete rows).
* ``strata.sources``: readers and writers (landed tables, CSV dialects, JDBC, remote CSV files,
  table sinks with explicit write modes).
* ``strata.plans``: the retail model: silver tables, gold measures, reports, quality checks and
  the multi-table jobs.
* ``strata.streaming``: incremental ingestion and continuously maintained measures.
"""

__version__ = "0.1.0"
