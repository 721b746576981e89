"""Streaming jobs. Like the batch jobs, each takes a session, an input directory and an optional output directory.

By default, a job processes all available files and returns the table it maintains. When restarted with the same output
directory, it resumes from its checkpoint. With an ``interval`` such as ``"30 seconds"``, it runs until stopped.
"""
