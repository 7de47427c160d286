"""goldleaf: governed data products on Spark.

Raw landing drops become trusted tables in three layers: bronze keeps every
landed row with lineage, silver keeps one typed and valid row per business key,
and gold publishes per-day metrics that are checked against a declared contract
before they replace the previous version.  Around that core the package offers
reporting, profiling, privacy (pseudonymization, tokens, masking, retention,
erasure), and service-level and access-log analytics.  Every job is a
DataFrame, SQL or Structured Streaming plan; nothing is evaluated row by row in
Python.
"""

__version__ = "0.1.0"
