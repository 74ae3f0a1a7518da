"""Parsing and validation of one run's inputs before they are loaded into the warehouse."""
