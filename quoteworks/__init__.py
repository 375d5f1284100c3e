"""Spark batch and streaming analytics for daily stock quotes and rating logs.

The package is a set of DataFrame-in, DataFrame-out functions built from
Spark's own expressions, so that the same code runs on a laptop or on a
cluster:

* ``sources``   -- readers and writers: typed tables, tab-separated text with
  line positions, reports, split files and the warehouse catalog.
* ``functions`` -- column expressions: strict number parsing, date forms,
  report text.
* ``operators`` -- the analytics: volume and price jobs, daily series,
  data-quality checks, dataset splits, rating statistics, models, sketches
  and the landed-feed ingest.
* ``plans``     -- complete jobs that read a data folder and compose the
  operators, one function per job.
* ``streaming`` -- the continuous forms of the feed and rating-log jobs.
"""

__version__ = "0.1.0"
