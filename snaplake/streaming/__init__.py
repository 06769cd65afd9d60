"""Structured Streaming jobs that keep the lake's tables up to date.

Late data is never dropped. Every batch is idempotent, because a restart replays the batch that
was interrupted.
"""
