"""Scheduled jobs that maintain stored tables. Each is safe to interrupt at any point and rerun.

Each job has a companion query that runs it end to end in a new directory under the session's
shared directory and returns the stored result.
"""
