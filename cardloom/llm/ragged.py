"""Utilities for ragged arrays: variable-length sequences stored as a flat array plus `offsets`.

Sequence `i` is `values[offsets[i]:offsets[i + 1]]`, as in Arrow's string and list layouts.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# UTF-8 characters guaranteed not to be whitespace: visible ASCII, characters whose lead byte is not
# shared with any whitespace character, and Chinese and Japanese punctuation.
_VISIBLE_CHAR_PATTERN = rb"[!-~]|[\xc3-\xe0\xe4-\xf4][\x80-\xbf]+|\xe3\x80[\x81-\xbf]"
_BEFORE_SPACE_PATTERN = re.compile(rb"(?:%b)(?=[ \n])" % _VISIBLE_CHAR_PATTERN)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    starts = run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def flatten_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the offsets of a null-free Arrow string or binary array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one sequence."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode UTF-8 bytes and return the code points and their byte offsets."""
    points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32)
    return points, np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def iter_batch_bounds(
    offsets: np.ndarray, max_values: int
) -> Iterator[tuple[int, int]]:
    """Yield `[start, stop)` ranges of consecutive sequences holding at most `max_values` values.

    A sequence that exceeds the limit gets its own batch.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, stop
        start = stop


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of about `chunk_bytes` bytes as (bytes, offsets, text indices).

    Longer texts are split into segments that share a text index. Splits fall between a visible
    character and a following space or newline, which is always a word boundary.
    """
    data, offsets = flatten_to_bytes(texts)
    split_offsets = []
    for text_index in np.flatnonzero(np.diff(offsets) > chunk_bytes):
        position, end = offsets[text_index : text_index + 2]
        while match := _BEFORE_SPACE_PATTERN.search(
            data.data, position + chunk_bytes, end
        ):
            split_offsets.append(position := match.end())
    split_offsets = np.array(split_offsets, np.int64)
    insert_indices = np.searchsorted(offsets, split_offsets)
    text_indices = np.insert(np.arange(len(texts)), insert_indices, insert_indices - 1)
    offsets = np.insert(offsets, insert_indices, split_offsets)
    for start, stop in iter_batch_bounds(offsets, chunk_bytes):
        chunk_offsets = offsets[start : stop + 1]
        yield data[chunk_offsets[0] : chunk_offsets[-1]], chunk_offsets - chunk_offsets[
            0
        ], text_indices[start:stop]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting directly is faster than `numpy.unique`."""
    values = np.sort(values)
    return values.take(run_starts(values))
