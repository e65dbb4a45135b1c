"""Whole jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads its tables with :func:`tally.sources.tables.read_table` and returns a lazy
DataFrame; jobs that write files take the output folder as a parameter.
"""
