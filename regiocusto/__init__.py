"""Regional price and cost-of-living analytics on Spark.

The package turns landed survey workbooks (as cell grids), food-basket
workbooks, web pages, statistics API payloads and collection logs into clean
tables, profiles them, and computes monthly price indices, rankings, pivots
and year-over-year changes.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans the work and it
scales with the cluster.
"""

__all__ = ["session", "tables"]
