"""Structured Streaming job execution, and operators that Spark does not support on streams.

Uses Spark's built-in watermarks and state stores. Order-dependent logic runs per micro-batch using
the batch operators, which split hot keys; a keyed state function would process a key in one task.
"""
