"""Entry points for every analysis and job. Each takes a Spark session and a data directory and returns a result.

See ``sources.dataset`` for the directory layout. Jobs write to a new lake under ``spark.checkpoint.dir`` and
read their results back from it; the data directory is never modified.

Each ``_SQL`` constant is the DuckDB reference query for the adjacent function, written against views named
after the tables. The tests compare each function's output with its reference query.
"""
