"""Structured Streaming forms of the feed and rating-log jobs.

Each ``start_*`` function starts a query over a landing folder and returns
it.  Progress lives in the query's checkpoint folder, so stopping and
starting again with the same folders resumes without loss or repeats.  The
default trigger processes what has landed and stops (``availableNow``),
which suits scheduled runs; pass ``trigger={"processingTime": "1 minute"}``
for a continuously running query.
"""
