"""Keyed, order-sensitive analytics over line-delimited feeds, in batch and Structured Streaming."""

__version__ = "0.1.0"
