"""Byte-pair encoding and decoding, with merges vectorized across words in NumPy.

Results match the `tokenizers` library for a byte-level BPE `tokenizer.json`, without added special
tokens, truncation or padding. That library, loaded with no vocabulary, normalises and pre-tokenizes
everything except plain Latin words, so the same Unicode tables apply. No shuffle is required.
"""

import json
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Tokenizer

from tallyweir.llm.corpus import make_temp_column_names
from tallyweir.llm.kernels.arrays import (
    to_list_array,
    flatten_lists,
    concat_lists,
    lengths_to_offsets,
)
from tallyweir.llm.kernels.merges import MergeTable
from tallyweir.llm.tasks import apply_kernel, valid_text
from tallyweir.llm.tokenizing import (
    BYTE_TO_SYMBOL,
    Encoder,
    FastPreTokenizer,
    WordCache,
    supports_wordwise_encoding,
    read_tokenizer,
    get_tokenizer_steps,
)

_SYMBOL_TO_BYTE = {symbol: byte for byte, symbol in BYTE_TO_SYMBOL.items()}
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "ignore_merges",
    "unk_token",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    steps = get_tokenizer_steps(config["pre_tokenizer"], "pretokenizers")
    if model.get("type") != "BPE" or not steps or steps[-1]["type"] != "ByteLevel":
        raise ValueError("the tokenizer is not a byte-level BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"the decoder {config['decoder']['type']} is not supported")
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    for token in config["added_tokens"]:
        unsupported += [
            option for option in _UNSUPPORTED_TOKEN_OPTIONS if token[option]
        ]
    if unsupported:
        raise ValueError(
            f"the tokenizer uses unsupported options: {sorted(set(unsupported))}"
        )


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_SYMBOL_TO_BYTE.get, token))
        if set(token) <= _SYMBOL_TO_BYTE.keys()
        else token.encode()
    )


class BpeCodec:
    """BPE encoder and decoder. Each Python worker reuses its instance and cache across tasks."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        model = config["model"]
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            [vocabulary[token] for token in (*pair, "".join(pair))] for pair in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int64).reshape(-1, 3))
        alphabet = [
            chr(code_point) for code_point in range(ord(max(_SYMBOL_TO_BYTE)) + 1)
        ]
        self._inner_ids = np.array([vocabulary.get(symbol, -1) for symbol in alphabet])
        self._final_ids = np.array(
            [vocabulary.get(symbol + suffix, -1) for symbol in alphabet]
        )
        if not all(
            symbol in vocabulary and symbol + suffix in vocabulary
            for symbol in _SYMBOL_TO_BYTE
        ):
            raise ValueError("the vocabulary lacks some of the 256 bytes")

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._is_wordwise = supports_wordwise_encoding(tokenizer_json)
        self._split_plain = FastPreTokenizer(tokenizer_json)
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitter_definition = json.dumps(config | overrides)

        self._restores_bytes = config["decoder"] is not None
        to_bytes = _token_to_bytes if self._restores_bytes else str.encode
        bytes_by_id = {
            id_: to_bytes(token) for token, id_ in (vocabulary | self._added).items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()
        )

    @cached_property
    def _splitter(self) -> Tokenizer:
        return Tokenizer.from_str(self._splitter_definition)

    @cached_property
    def encode(self) -> Encoder:
        """The encoder from texts to token ids, cached per word if the tokenizer allows it."""
        return WordCache(self._encode) if self._is_wordwise else self._encode

    def _split(self, text: str) -> list[str]:
        if normalizer := self._splitter.normalizer:
            text = normalizer.normalize_str(text)
        return [word for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(text)]

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        """Split `texts` into added tokens and words, and apply merges once per distinct word."""
        added_index = {content: i for i, content in enumerate(self._added)}
        word_index: dict[str, int] = {}
        indices, offsets = [], [0]
        for text in texts.to_numpy(zero_copy_only=False):
            for i, segment in enumerate(self._added_pattern.split(text)):
                if i % 2:
                    indices.append(added_index[segment])
                elif segment:
                    for word in self._split_plain(segment) or self._split(segment):
                        indices.append(
                            word_index.setdefault(
                                word, len(added_index) + len(word_index)
                            )
                        )
            offsets.append(len(indices))
        added_ids = pa.array(
            [[id_] for id_ in self._added.values()], pa.list_(pa.int32())
        )
        id_lists = pa.concat_arrays([added_ids, self._merged(list(word_index))])
        return concat_lists(
            np.array(offsets), id_lists.take(np.array(indices, np.int64))
        )

    def _merged(self, words: list[str]) -> pa.ListArray:
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._inner_ids[code_points]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._final_ids[code_points[last_indices]]
        return to_list_array(*self._merges.apply(offsets, symbols))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        offsets, ids = flatten_lists(id_lists)
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings)))
        tokens = self._spellings.take(pc.if_else(in_range, ids, None))
        if tokens.null_count:
            offsets = lengths_to_offsets(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        token_lists = to_list_array(offsets, tokens.drop_null())
        if not self._restores_bytes:
            return pc.binary_join(token_lists, b" ").cast(pa.string())
        contents = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in contents], pa.string()
        )


def _broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    return spark.sparkContext.broadcast(BpeCodec(read_tokenizer(spark, tokenizer_path)))


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `token_ids` using the tokenizer at `tokenizer_path`. Null or empty texts yield no ids.

    Added tokens found in a text map to their own ids. Pairs of equal rank merge left to right.
    """
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> pa.Array:
        return codec.value.encode(texts)

    ids = apply_kernel(docs.sparkSession, encode, valid_text(), "ARRAY<INT>")
    return docs.withColumn("token_ids", ids)


def decode_ids(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids` into a `decoded` text column, preserving special tokens.

    If the tokenizer defines no decoder, tokens are joined with spaces. A null list decodes to an
    empty string, and null or unknown ids are skipped.
    """
    codec = _broadcast_codec(df.sparkSession, tokenizer_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        return codec.value.decode(id_lists)

    ids = coalesce("token_ids", array())
    return df.withColumn(
        "decoded", apply_kernel(df.sparkSession, decode, ids, "STRING")
    )


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Combine `encode_texts` and `decode_ids` in a single Python UDF pass."""
    codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["token_ids", "decoded"]
        )

    [temp_col] = make_temp_column_names(docs, "both")
    result_type = "STRUCT<token_ids: ARRAY<INT>, decoded: STRING>"
    result = apply_kernel(docs.sparkSession, round_trip, valid_text(), result_type)
    return (
        docs.withColumn(temp_col, result)
        .withColumns(
            {"token_ids": col(temp_col).token_ids, "decoded": col(temp_col).decoded}
        )
        .drop(temp_col)
    )
