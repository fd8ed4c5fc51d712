"""Structured Streaming jobs.

Each ``start_*`` function takes its input streams, a folder for its output and checkpoint, and a
trigger ``interval``. With ``interval=None`` it processes the available data and stops. When
restarted on the same folder, it resumes without losing or duplicating rows.
"""
