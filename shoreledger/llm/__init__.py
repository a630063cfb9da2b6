"""Operators that turn crawled pages and raw documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Operators read only their documented columns, so extra columns
may have any name; filter operators return all columns unchanged. README.md in this folder describes each operator.
"""
