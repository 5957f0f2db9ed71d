"""Structured Streaming jobs.

Each job is a class backed by one output folder, which holds its tables and checkpoints.
``writer(stream)`` returns a ``DataStreamWriter`` that can be started with any trigger, and
``read()`` returns the current result.
"""
