"""Structured Streaming jobs.

Rows may be duplicated or arrive weeks late. Late rows must still be counted, so no stream uses a
watermark. Writes are versioned by batch ID, which makes replays after a restart idempotent.
"""
