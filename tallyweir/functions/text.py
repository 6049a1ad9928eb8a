"""Column expressions for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    format_string,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
)


def words(line: Column | str) -> Column:
    """Lowercase the line and tokenize it into runs of ASCII letters, digits and underscores."""
    return regexp_extract_all(lower(line), lit(r"\w+"), 0)


def format_tuple(*values: Column | str) -> Column:
    """Format the values like `(7,Ada,Lisbon)`, rendering null values as `null`."""
    return format_string(f"({','.join(['%s'] * len(values))})", *values)


def to_safe_dir_name(text: Column | str) -> Column:
    """Return a readable, unique directory name for `text` that is valid on every file system."""
    sanitized_prefix = regexp_replace(substring(text, 1, 40), "[^A-Za-z0-9_-]", "_")
    return concat_ws("-", sanitized_prefix, substring(sha2(text, 256), 1, 32))
