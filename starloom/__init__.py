"""starloom: raw tabular deliveries to validated, analysis-ready star schemas on Spark.

Subpackages:

* ``functions``: column expressions (missing-value tokens, strict number and
  timestamp parsing, half-to-even rounding, ratios with explicit zero cases).
* ``sources``: parquet tables, headered CSV and JDBC sinks.
* ``operators``: gates, filters, single-pass reports, surrogate keys and
  analytic operators.
* ``plans``: the taxi, COVID-19 and happiness pipelines and their jobs.
* ``streaming``: the same pipelines fed by Structured Streaming.
"""

__version__ = "0.1.0"
