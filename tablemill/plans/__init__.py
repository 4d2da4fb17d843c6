"""Batch jobs, organized as one package per subject area.

In each package, ``queries`` contains the job entry points, which take a session and a data directory and return a
DataFrame. Jobs that write files also take an ``output`` path, which defaults to the shared scratch directory. ``sql``
contains equivalent DuckDB queries for the tests, and the other modules contain the transformations, which work on any
DataFrame.
"""
