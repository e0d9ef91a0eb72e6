"""Column expressions: text standardisation, calendar parts and money arithmetic.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation; none runs Python per row.
"""
