"""Structured Streaming versions of the lake's jobs.

Exports can arrive arbitrarily late, so no job uses a watermark. Each job checkpoints to the
lake and writes every micro-batch idempotently, so it can be stopped and restarted at any point.
"""
