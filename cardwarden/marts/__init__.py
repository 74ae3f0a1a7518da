"""Turnover, client and card activity data marts that provide context for alerts."""
