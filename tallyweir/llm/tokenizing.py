"""Tokenizer file utilities and a cache that lets a task encode each distinct word only once."""

import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from tallyweir.llm.kernels.arrays import to_list_array, flatten_lists
from tallyweir.llm.kernels.words import split_words
from tallyweir.storage import read_bytes, size_in_bytes

# Maps texts to lists of token ids.
Encoder = Callable[[pa.Array], pa.ListArray]

# Tokenizers are broadcast, so their file size is limited.
MAX_TOKENIZER_BYTES = 64 * 1024**2

_CACHED_WORDS = 1_000_000
_WORDS_PER_CALL = 16_384

# Normalizers that never operate across whitespace, and pre-tokenizers that discard it.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_LETTER_RUNS = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_WORDWISE_SPLITTERS = [
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    _LETTER_RUNS,
]
_BYTE_LEVEL_CONFIG = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": False,
}
# Latin-1 letters followed by punctuation. These behave the same in every Unicode version.
_PLAIN_WORD_PATTERN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,:;!?]*)")

# In a byte-level vocabulary these bytes map to themselves; the rest map to U+0100 and above.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(0x100)) - set(_PRINTABLE_BYTES))
BYTE_TO_SYMBOL = {byte: chr(byte) for byte in _PRINTABLE_BYTES} | {
    byte: chr(0x100 + i) for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return f"{tokenizer_dir}/{name}"


def read_tokenizer(spark: SparkSession, path: str) -> str:
    """Read a `tokenizer.json` from local disk, falling back to the cluster's file system."""
    if os.path.isfile(path):
        path = f"file://{os.path.abspath(path)}"
    if size_in_bytes(spark, path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is larger than {MAX_TOKENIZER_BYTES} bytes")
    return read_bytes(spark, path).decode()


def get_tokenizer_steps(config: dict | None, key: str) -> list[dict]:
    """Return a tokenizer component's steps as a list, whether it is a sequence or a single step."""
    return config.get(key, [config]) if config else []


def supports_wordwise_encoding(tokenizer_json: str) -> bool:
    """Return whether encoding word by word is known to match encoding the full text."""
    config = json.loads(tokenizer_json)
    normalizers = get_tokenizer_steps(config["normalizer"], "normalizers")
    first_step, *remaining_steps = get_tokenizer_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [None]
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and first_step in _WORDWISE_SPLITTERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


class FastPreTokenizer:
    """Fast path for normalizing and pre-tokenizing plain Latin-1 words, the most common case."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        pre_tokenizers = get_tokenizer_steps(config["pre_tokenizer"], "pretokenizers")
        self._applies = (
            supports_wordwise_encoding(tokenizer_json)
            and pre_tokenizers[:-1] == [_LETTER_RUNS]
            and _BYTE_LEVEL_CONFIG.items() <= pre_tokenizers[-1].items()
            and not any(
                _PLAIN_WORD_PATTERN.fullmatch(token["content"])
                for token in config["added_tokens"]
            )
        )
        should_lowercase = {"type": "Lowercase"} in get_tokenizer_steps(
            config["normalizer"], "normalizers"
        )
        chars = (
            chr(code_point).lower() if should_lowercase else chr(code_point)
            for code_point in range(0x100)
        )
        self._symbols = [
            "".join(map(BYTE_TO_SYMBOL.get, char.encode())) for char in chars
        ]

    def __call__(self, text: str) -> list[str] | None:
        """Return the pre-tokenized pieces of `text`, or None if the fast path does not apply."""
        if self._applies and (match := _PLAIN_WORD_PATTERN.fullmatch(text)):
            return [piece.translate(self._symbols) for piece in match.groups() if piece]
        return None


def _to_binary_array(id_lists: pa.ListArray) -> pa.Array:
    """Convert each list to a single binary value, which Arrow copies much faster."""
    offsets, ids = flatten_lists(id_lists)
    buffers = [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids.to_numpy())]
    return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers)


class WordCache:
    """Encodes texts word by word, keeping each word's token ids in an LRU cache."""

    def __init__(self, encode: Encoder, capacity: int = _CACHED_WORDS) -> None:
        self._encode, self._capacity = encode, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        offsets, words = split_words(texts)
        dict_encoded = words.dictionary_encode()
        _, offsets_buffer, data_buffer = (
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices).buffers()
        )
        token_offsets = (
            np.frombuffer(offsets_buffer, np.int64, len(words) + 1)[offsets] // 4
        )
        return to_list_array(
            token_offsets, np.frombuffer(data_buffer, np.int32, token_offsets[-1])
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        # Keep the hash table small: build it from the incoming words and probe with the larger cache.
        match_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_hit = match_indices >= 0
        take_indices = np.full(len(words), -1)
        take_indices[match_indices[is_hit]] = np.arange(is_hit.sum())
        misses = np.flatnonzero(take_indices < 0)
        take_indices[misses] = np.arange(len(words) - len(misses), len(words))
        encoded = [
            _to_binary_array(
                self._encode(words.take(misses[start : start + _WORDS_PER_CALL]))
            )
            for start in range(0, len(misses), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self._ids.filter(is_hit), *encoded]).take(take_indices)

        remaining_capacity = max(self._capacity - len(words), 0)
        self._words = pa.concat_arrays(
            [words, self._words.filter(~is_hit)[:remaining_capacity]]
        )
        self._ids = pa.concat_arrays(
            [ids, self._ids.filter(~is_hit)[:remaining_capacity]]
        )
        return ids
