"""Batch jobs. Each takes a SparkSession and a source and returns a DataFrame.

Jobs that write data also take an output directory. If it is omitted, they do a trial run in scratch
space, which exists for the lifetime of the Spark application.
"""
