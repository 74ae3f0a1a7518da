"""The four fraud rules and the report built from their hits."""
