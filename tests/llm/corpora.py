"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit

CORPUS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    _ticket __ticket _size _bucket _axis _middle _placement _epoch _shard _part _rank _ends
    _receiver _digest _winner _identity _signatures _both _file _directory _own _inherited _salt
    _parts Size shard slot digest key fingerprint component count words name example toxic toxicity
    score signature token_ids decoded part offset license similarity directory odd.name
""".split()

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lowercase_ascii(text):
    """Lowercase the ASCII letters in `text`, treating None as an empty string."""
    return (text or "").translate(_TO_LOWER)


def words(text):
    """Split `text` on ASCII whitespace into lowercased words."""
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def generate_text(seed, num_words, vocabulary=500):
    """Generate a text of `num_words` synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    ranks = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return " ".join(
        "".join("bdgkmnprtv"[int(digit)] + "a" for digit in str(n)) for n in ranks
    )


EDGE_CASE_ROWS = [
    (1, None, "web"),
    (2, "", "web"),
    (3, " \t\r\n", None),
    (4, "One", "books"),
    (5, "oNE", "books"),
    (6, "Ünï two", "Ünï"),
    (7, "ünï two", ""),
    (
        8,
        "no\N{NO-BREAK SPACE}break \0 e\N{COMBINING ACUTE ACCENT} \N{GRINNING FACE} İ\x1c",
        "web",
    ),
    (9, generate_text(9, 30_000), "web"),
    (10, "z" * 20_000, "books"),
    (None, generate_text(1, 40), "web"),
    (None, None, None),
    (-(2**63), generate_text(2, 25), None),
    (2**63 - 1, generate_text(2, 25), "web"),
    (11, generate_text(3, 30), "books"),
    (11, generate_text(3, 30), "books"),
    (11, generate_text(4, 30), "books"),
]


def corpus(spark, rows, partitions=3):
    """Create a DataFrame from `(doc_id, text)` or `(doc_id, text, source)` tuples."""
    table = pa.Table.from_pylist(
        [dict(zip(CORPUS_SCHEMA.names, row)) for row in rows], CORPUS_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_conflicting_columns(docs):
    """Add each column in `CONFLICTING_COLUMNS`, with its own name as its value."""
    return docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result, *overwritten):
    """Assert unique column names, and that conflicting columns not `overwritten` are unchanged."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    row = result.first()
    assert all(
        row[name] == name
        for name in CONFLICTING_COLUMNS
        if name.lower() not in overwritten
    )


def to_sorted_tuples(rows):
    """Return rows as sorted tuples, keeping duplicates, for order-insensitive comparison."""
    return sorted(map(tuple, rows), key=repr)
