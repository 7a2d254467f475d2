"""cardspend: card-spending analytics on Spark.

The library turns raw landing copies of a card purchase fact and its account, merchant and
customer-segment dimensions into data-quality reports, a cleaned analytic base, monthly KPIs,
recency / frequency / ticket metrics and customer cohort counts.

Layout:

- ``functions``: reusable ``Column`` expressions (age at a date, label matching, rounding).
- ``sources``: declared schemas, raw readers and table / file writers.
- ``operators``: generic DataFrame operators (key checks, consecutive keys, top-k, connected
  components, fixed-size sampling, exact duplicates).
- ``plans``: the analytics themselves, each as a pure DataFrame function plus a job that reads
  the raw tables from a folder and returns the result.
- ``streaming``: Structured Streaming jobs that keep results current as purchase rows land.
"""

__version__ = "0.1.0"
