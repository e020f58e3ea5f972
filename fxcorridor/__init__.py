"""Volume-weighted foreign-exchange reporting on Spark.

Reads daily payment extracts, keeps successful payments in configured currency
corridors, and reports volumes and weighted exchange rates by day, hour,
partner and period, with row-level extracts, data-quality checks, payment state
tables and streaming versions of the main reports.
"""

__version__ = "0.1.0"
