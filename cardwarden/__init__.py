"""cardwarden: incremental card-warehouse loading and card-fraud reporting on Spark.

The library turns a bank's daily source snapshots and dropped files into type-2
dimension histories, append-only fact tables and a fraud report, all as DataFrame
operators plus a daily job (``cardwarden.plans.daily``) that ties them together.
"""

__version__ = "0.1.0"
