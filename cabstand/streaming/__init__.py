"""Structured Streaming jobs that update tables as files arrive, with exactly-once semantics across restarts.

No job sets a watermark: trips arrive weeks late, and one bad meter timestamp could permanently close every window.
"""
