"""Structured Streaming jobs. Each takes a stream, output directories and a checkpoint directory.

Without a trigger `interval`, a job processes all available data and returns; with one, it keeps running.
In both modes it resumes from its checkpoint, and replaying a micro-batch is idempotent.
"""
