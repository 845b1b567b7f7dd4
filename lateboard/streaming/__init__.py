"""Streaming jobs. Each processes the files that have arrived since its last run, and then stops.

Rerun a job with the same ``out_dir`` to resume from its checkpoint. Every record takes effect
exactly once, regardless of arrival order, micro-batch boundaries or where a previous run stopped.
"""
