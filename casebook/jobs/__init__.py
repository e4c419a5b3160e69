"""Batch jobs that compose operators and handle output writes, reporting and restarts.

Most return the published `Version`, which provides access to its tables and metadata.
"""
