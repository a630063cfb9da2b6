"""Structured Streaming jobs that keep store tables up to date.

Each `start_*` function takes a streaming DataFrame and a store, and returns its running queries. Late data is never
dropped, so no stream has a watermark. All jobs resume after a restart without data loss or duplicates.
"""
