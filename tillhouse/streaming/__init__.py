"""Structured Streaming jobs that keep tables up to date as changes and files arrive.

Late changes must never be dropped, so there is no watermark, and without one Spark's state store
would grow without bound. These jobs therefore keep their state in warehouse tables, and each
micro-batch reads and rewrites only the affected partitions.
"""
