"""Serialises integer tables as compressed packets to avoid shuffling one row per token."""

from collections.abc import Iterable, Sequence

import numpy as np
import zstandard

from tallyweir.llm.kernels.arrays import mark_run_starts, compute_sort_keys

Columns = Sequence[np.ndarray]

_ROWS_BEFORE_MERGING = 4_000_000


def pack_columns(columns: Columns) -> list[bytes]:
    """Compress each non-empty column by byte plane, which works well for small integers."""
    compressor = zstandard.ZstdCompressor(level=1)
    packet = []
    for column in columns:
        unsigned = column.astype("<u8")
        byte_width = max((int(unsigned.max()).bit_length() + 7) // 8, 1)
        stream = compressor.compressobj(size=byte_width * len(column))
        blocks = [
            stream.compress(plane.tobytes())
            + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
            for plane in unsigned.view(np.uint8).reshape(-1, 8).T[:byte_width]
        ]
        packet.append(b"".join([bytes([byte_width]), *blocks, stream.flush()]))
    return packet


def unpack(packet: Sequence[bytes]) -> list[np.ndarray]:
    """Decompress a packet into int64 columns."""
    decompressor = zstandard.ZstdDecompressor()
    columns = []
    for payload in packet:
        planes = np.frombuffer(decompressor.decompress(payload[1:]), np.uint8)
        column = np.zeros(len(planes) // payload[0], "<i8")
        for byte_index, plane in enumerate(planes.reshape(payload[0], -1)):
            column.view(np.uint8)[byte_index::8] = plane
        columns.append(column)
    return columns


def concat_tables(tables: Iterable[Columns]) -> list[np.ndarray]:
    """Concatenate the rows of `tables` into a single table."""
    return [np.concatenate(chunks) for chunks in zip(*tables)]


def sum_by_key(table: Columns) -> list[np.ndarray]:
    """Sum the last column of a non-empty table, grouped and sorted by the other columns."""
    *key_columns, counts = table
    key = compute_sort_keys(key_columns)
    order = np.argsort(key)
    starts = np.flatnonzero(mark_run_starts(key[order]))
    first_rows = order[starts]
    return [
        *(column[first_rows] for column in key_columns),
        np.add.reduceat(counts[order], starts),
    ]


def aggregate_packets(packets: Iterable[Sequence[bytes]]) -> list[np.ndarray]:
    """Aggregate one or more packets incrementally with `sum_by_key`.

    Memory usage scales with the number of distinct keys rather than the total row count.
    """
    tables = []
    num_rows = 0
    merge_threshold = _ROWS_BEFORE_MERGING
    for packet in packets:
        tables.append(unpack(packet))
        num_rows += len(tables[-1][0])
        if num_rows > merge_threshold:
            tables = [sum_by_key(concat_tables(tables))]
            num_rows = len(tables[0][0])
            merge_threshold = max(merge_threshold, 2 * num_rows)
    combined = concat_tables(tables)
    tables.clear()
    return sum_by_key(combined)
