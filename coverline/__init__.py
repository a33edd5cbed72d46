"""Coverline: Spark pipelines that turn box scores into graded picks against the spread.

``functions``  Scalar SQL expressions: clocks, passing lines, probability-to-spread conversion, HTML parsing.
``operators``  DataFrame transformations: cleaning, weeks, team form, matchups, grading, profiling.
``models``     Scaling, model fitting, tuning and model storage.
``sources``    Table definitions, delimited files, exports and the output store.
``plans``      Batch jobs that take a Spark session and a data directory.
``streaming``  Streaming jobs that update stored tables as data arrives.
"""

__version__ = "0.1.0"
