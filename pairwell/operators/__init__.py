"""Reusable operators that take and return DataFrames."""
