"""Structured Streaming jobs.

Each job takes ``every``: a trigger interval such as ``"30 seconds"`` to run until stopped, or None
to process the available data and exit. Either way, it resumes from its checkpoint on restart.
"""
