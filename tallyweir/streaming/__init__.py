"""Structured Streaming jobs over feeds.

Jobs built on `ordered` parse each micro-batch once, quarantine invalid or out-of-order rows, and
apply the sliced batch operators to the rest, keeping small aggregates as state between batches.

Jobs built on `native` write the rows accepted by that first step to a log and run a second query
over it. That query uses Spark's built-in watermarks, joins and state store, which suits state
that grows with the input volume.
"""
