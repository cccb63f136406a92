"""Department finance and labour analytics on Spark.

The package turns hospital cost-center data (ledger lines, payroll hours, workload statistics,
budgets and the raw spreadsheet cells they come from) into report tables for every report group
and every month in one Spark plan.

Layout:

* ``functions``  Column-level helpers (month keys, FTE-year hours, named periods, money format).
* ``operators``  DataFrame-to-DataFrame building blocks (groups, calendar, statement, metrics, KPIs).
* ``sources``    Table loading, file discovery, workbook decoding and snapshot storage.
* ``plans``      Jobs that read a data folder and return one report table each.
* ``streaming``  Structured Streaming versions of the ingest and report jobs.
"""

from finmart.config import Settings

__all__ = ["Settings"]
