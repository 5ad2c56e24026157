"""Streaming jobs that incrementally update stored tables as new Parquet files arrive.

Each run processes the files that arrived since the previous run and then stops, so it can be scheduled at any
interval. No watermark is set, because late-arriving rows must always be counted.
"""
