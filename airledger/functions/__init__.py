"""Row-level expression builders.

Functions accept and return Spark SQL strings, so the same definition works in ``selectExpr``, ``where`` and
raw SQL, and a thirty-column projection takes one JVM call instead of hundreds.
"""
