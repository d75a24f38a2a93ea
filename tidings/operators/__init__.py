"""DataFrame operators: each takes DataFrames and returns a DataFrame.

They are lazy transformations built from Spark's own expressions, so the
same operator serves a batch backfill and, where its semantics allow, a
streaming query.
"""
