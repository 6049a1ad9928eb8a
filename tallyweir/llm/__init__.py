"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with `doc_id` BIGINT and `text` STRING. All operators follow these rules:

- Null texts are treated as empty, and texts are never truncated.
- Ids may be null or duplicated. A duplicate row counts as a separate document.
- An empty corpus produces an empty result with the usual schema.
- Extra columns may have any name. If an operator passes them through, its documented output
  columns overwrite any with the same name.

The modules here define the Spark jobs; `kernels` contains the vectorized code their tasks run.
"""
