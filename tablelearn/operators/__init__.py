"""Reusable operators that take DataFrames and column names and are independent of any data feed."""
