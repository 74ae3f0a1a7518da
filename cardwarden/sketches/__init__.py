"""Compact, mergeable sketches for approximate queries on transaction traffic."""
