"""Structured Streaming jobs over the ping feed.

Each job stores its output and checkpoints in one folder and resumes from there. Each also has a
query that replays the stored pings through it, one load at a time, and returns the final result.
"""
