"""Pipelines for person records and location reports."""
