"""Structured Streaming jobs that keep stored tables up to date.

Each job stores its checkpoint and tables in one output folder. When restarted on that folder, it
resumes from the checkpoint without losing or double-counting input. Late rows are never dropped.
"""
