"""Structured Streaming jobs that incrementally update tables as ratings arrive.

Late ratings are always accepted, so there are no watermarks. Each job stores its checkpoint alongside its tables
and labels its writes by micro-batch, so it can restart without losing or duplicating rows.
"""
