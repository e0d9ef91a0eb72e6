"""DataFrame operators: cleaning, deduplication, quality rules, joins and aggregates.

Each operator takes and returns DataFrames and only builds a logical plan; I/O
lives in strata.sources and whole jobs in strata.plans.
"""
