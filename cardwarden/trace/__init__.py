"""Intermediate results of the daily run, for debugging why a row is or is not in the report."""
