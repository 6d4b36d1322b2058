"""tracklake: a Spark-native music playlist catalog and event analytics library.

The library turns landed playlist and audio-feature JSON files into a validated,
versioned relational catalog, answers catalog questions for every playlist or
artist in one job, and reports on the playlist event log, including a mergeable
daily rollup that Structured Streaming keeps current.

Every operator is a plain function from DataFrames to a DataFrame built from
built-in Spark SQL expressions, so Catalyst plans it and Tungsten runs it.
"""

__all__ = ["session", "schemas"]
