"""Jobs and query entry points: each composes operators into one Spark plan per output."""
