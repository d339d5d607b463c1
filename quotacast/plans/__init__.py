"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write output take an optional ``output_dir``, which defaults to a new directory under the cluster's
shared checkpoint directory. ``sql/`` contains reference queries for the jobs that have an exact result.
"""
