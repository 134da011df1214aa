"""Structured Streaming jobs that incrementally update stored tables.

Late-arriving rows are always processed, so there is no watermark. Rows are deduplicated by ID in the state store, and
each micro-batch is merged into its table tagged with its batch ID, which makes replays idempotent.
"""
