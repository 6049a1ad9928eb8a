"""Numeric feeds: count windows, time windows and label-based routing."""
