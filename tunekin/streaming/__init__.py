"""Structured Streaming jobs that incrementally update stored tables.

Each job takes streaming DataFrames and an output directory, and returns a writer for the caller to start with a
trigger of their choice. No watermarks are set, because late events must always be processed. Each job can be stopped
at any point and restarted on the same directory without losing or duplicating rows.
"""
