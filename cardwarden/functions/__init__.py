"""Column expressions for the bank's text, time, amount and file-name conventions."""
