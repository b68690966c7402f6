"""Structured Streaming jobs that keep stored tables up to date.

No job sets a watermark, because late data must always be processed. Each job stores its checkpoint
alongside its table and resumes from it without losing or duplicating rows.
"""
