"""Structured Streaming jobs.

Each job starts a query and returns it. ``every`` sets a processing-time trigger (such as ``"1 minute"``); if
omitted, the query processes the available data and stops. Checkpoints are stored in the lake, so a restarted
query resumes where it left off. No job drops late data or depends on micro-batch boundaries.
"""
