"""Batch jobs and analyses. Each takes DataFrames, plus output paths if it writes data."""
