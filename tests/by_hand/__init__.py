"""Naive Python reference implementations of queries that SQL cannot express. Each takes the input table directory."""
