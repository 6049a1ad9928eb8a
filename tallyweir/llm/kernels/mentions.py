"""Finds mentions of lexicon terms in texts and extracts context features for each."""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyweir.llm.kernels.arrays import to_list_array, lengths_to_offsets
from tallyweir.llm.kernels.lexicon import Automaton, Term

MENTIONS_TYPE = (
    "ARRAY<STRUCT<word: STRING, position: BIGINT, term: BIGINT, edits: BIGINT,"
    " is_quoted: BOOLEAN, is_reported: BOOLEAN, is_addressed: BOOLEAN>>"
)

# Cue words for reported or discussed speech and for direct address, in English, German, French
# and Spanish.
REPORTING_WORDS = """
    said says wrote writes called calling quote quoted quoting word words term phrase slur
    sagte schrieb nannte zitat wort begriff
    écrit cité citation terme
    dijo escribió llamó palabra término
""".split()
SECOND_PERSON_WORDS = (
    "you your yourself dich dein deine bist toi vous eres usted".split()
)

_QUOTATION_MARKS = "\"'«»‘’‚“”„‹›"
# Characters that replace a letter inside an obfuscated word.
_MASKING_CHARS = "!$*@"
_LETTER, _MASK, _QUOTE = 1, 2, 3


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    char_classes = np.strings.isalnum(all_chars).astype(np.uint8)
    char_classes[[ord(char) for char in _MASKING_CHARS]] = _MASK
    char_classes[[ord(char) for char in _QUOTATION_MARKS]] = _QUOTE
    return char_classes


def _is_quoted(
    char_classes: np.ndarray, positions: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Check whether the nearest quotation marks enclose each position within [start, end)."""
    quotes = np.flatnonzero(char_classes == _QUOTE)
    is_opening = char_classes[quotes + 1] == _LETTER
    is_apostrophe = is_opening & (char_classes[quotes - 1] == _LETTER)
    quotes = np.concatenate([[-1], quotes[~is_apostrophe], [len(char_classes)]])
    is_opening = np.concatenate([[False], is_opening[~is_apostrophe], [True]])
    right = np.searchsorted(quotes, positions)
    return (
        is_opening[right - 1]
        & (quotes[right - 1] >= start)
        & ~is_opening[right]
        & (quotes[right] < end)
    )


class MentionFinder:
    """Finds mentions of `terms`, excluding similar words in the `harmless` allowlist.

    The context of a mention is the `window` words on either side of it, within the same text.
    """

    def __init__(
        self, terms: Sequence[Term], harmless: Sequence[str], window: int
    ) -> None:
        extra_words = [*REPORTING_WORDS, *SECOND_PERSON_WORDS, *harmless]
        self._automaton = Automaton([*terms, *map(Term, extra_words)])
        self._ranges = lengths_to_offsets(
            [len(terms), len(REPORTING_WORDS), len(SECOND_PERSON_WORDS)]
        )
        self._window = window

    def find(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's mentions as `MENTIONS_TYPE`, with zero-based code point positions."""
        lowered = pc.utf8_lower(texts).to_pylist()
        joined = "\n".join(["", *lowered, ""])
        text_starts = 1 + lengths_to_offsets([len(text) + 1 for text in lowered])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        char_classes = _build_char_class_table()[code_points]

        in_word = char_classes == _LETTER
        mask_positions = np.flatnonzero(char_classes == _MASK)
        in_word[mask_positions] = (
            in_word[mask_positions - 1] & in_word[mask_positions + 1]
        )
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T
        )
        term_ids, edits = self._automaton.match(code_points, starts, ends)
        hits, reporting_hits, address_hits = (
            np.flatnonzero((term_ids >= low) & (term_ids < high))
            for low, high in zip(self._ranges, self._ranges[1:])
        )

        word_offsets = np.searchsorted(starts, text_starts)
        text_ids = np.searchsorted(word_offsets, hits, side="right") - 1
        first = np.maximum(hits - self._window, word_offsets[text_ids])
        end = np.minimum(hits + self._window + 1, word_offsets[text_ids + 1])
        window_end = np.minimum(
            np.append(starts, len(code_points))[end], text_starts[text_ids + 1]
        )
        columns = {
            "word": pa.array(
                [joined[starts[hit] : ends[hit]] for hit in hits], pa.string()
            ),
            "position": starts[hits] - text_starts[text_ids],
            "term": term_ids[hits],
            "edits": edits[hits],
            "is_quoted": _is_quoted(
                char_classes, starts[hits], starts[first] - 1, window_end
            ),
            "is_reported": np.searchsorted(reporting_hits, end)
            > np.searchsorted(reporting_hits, first),
            "is_addressed": np.searchsorted(address_hits, end)
            > np.searchsorted(address_hits, first),
        }
        mentions = pa.StructArray.from_arrays(list(columns.values()), list(columns))
        return to_list_array(np.searchsorted(hits, word_offsets), mentions)
