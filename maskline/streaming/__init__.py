"""Structured Streaming jobs. Each takes a streaming DataFrame, starts its queries and returns them, upstream first.

No job uses a watermark, because rows can arrive days late and must not be dropped. Restarting a job with the
same folders resumes it without losing or duplicating rows.
"""
