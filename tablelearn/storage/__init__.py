"""Sinks for job results, models and incrementally updated tables.

Existing data is never overwritten or deleted. New data goes to a new folder and becomes visible
only once a commit marker is written, so a job can be interrupted at any point and safely rerun.
"""
