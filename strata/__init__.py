"""strata: a layered sales lakehouse built on Spark DataFrames.

Raw extracts of a sales database are landed as Bronze Parquet, cleaned into
Silver by declarative rules, modelled as a star schema in Gold and published as
SQL views.  Every step is an ordinary DataFrame transformation, so Catalyst
plans it and the work scales with the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "specs", "streaming"]
