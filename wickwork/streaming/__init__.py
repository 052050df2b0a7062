"""Streaming jobs whose results are unaffected by late arrival, micro-batch boundaries or restarts.

Market data corrections arrive days late, so no watermark is safe, and without one Spark's state
store would grow without bound. These jobs keep their state in the lake instead: each micro-batch reads
and idempotently rewrites only the affected partitions, so it can be retried after a failure.
"""
