"""Structured Streaming jobs.

Each job processes the available input in a data directory or, given an ``interval``, runs until
stopped, and then returns its output table. Rerunning a job with the same ``output`` directory
resumes from its checkpoint.
"""
