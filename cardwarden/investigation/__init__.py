"""Evidence, rankings and backtests for analysts investigating fraud hits."""
