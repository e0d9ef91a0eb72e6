"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface, and a query
function taking ``(spark, folder)`` that applies it to a whole table.
"""
