"""Streaming jobs that update tables incrementally, using the same operators as the batch jobs.

No job uses a watermark: entries arrive up to fifteen months late and must still be included. State
is kept per account, position, month or file, never per row.
"""
