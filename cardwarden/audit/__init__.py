"""Data-quality audits of the feeds and the warehouse."""
