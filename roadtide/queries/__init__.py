"""Predefined queries over a directory of input tables.

Each query takes a SparkSession and the directory, and returns a DataFrame. Queries that write output
use a new workspace in the shared directory and return the output read back from storage. Dates and
limits are keyword arguments. The underlying jobs in :mod:`roadtide.plans`, :mod:`roadtide.streaming`
and :mod:`roadtide.models` accept arbitrary DataFrames and storage paths.
"""
