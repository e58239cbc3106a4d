r"""Vectorized pre-tokenization of text batches for byte-level BPE. Finds the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

by comparing the classes of adjacent characters.
"""

from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from cardloom.llm.ragged import code_points

OTHER, LETTER, NUMBER, SPACE = range(4)
# Contraction suffixes that form a single word with the preceding apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_UNICODE_PLANE_SIZE = 0x10000


@cache
def character_classes() -> np.ndarray:
    """Return the class of every code point, using the Unicode version `tokenizers` was built with.

    Python's Unicode version differs from it on a few thousand rare characters.
    """
    points = np.arange(17 * _UNICODE_PLANE_SIZE, dtype="<u4")
    points[0xD800:0xE000] = 0
    class_table = np.full(len(points), OTHER, np.uint8)
    for plane, plane_classes in zip(
        points.reshape(-1, _UNICODE_PLANE_SIZE),
        class_table.reshape(-1, _UNICODE_PLANE_SIZE),
    ):
        characters = str(plane, "utf-32-le")
        for char_class, negated_pattern in (
            (LETTER, r"\P{L}+"),
            (NUMBER, r"\P{N}+"),
            (SPACE, r"\S+"),
        ):
            for _, (start, stop) in Split(
                Regex(negated_pattern), "removed"
            ).pre_tokenize_str(characters):
                plane_classes[start:stop] = char_class
    return class_table


def word_starts(
    data: np.ndarray, text_offsets: np.ndarray, class_table: np.ndarray
) -> np.ndarray:
    """Return a mask of word starts over the UTF-8 bytes, with an extra entry for the end offset.

    `text_offsets` holds the byte offsets of text boundaries. Words never cross a boundary.
    """
    points, byte_offsets = code_points(data)
    char_classes = class_table.take(points)
    is_boundary = np.zeros(len(points) + 1, bool)
    is_boundary[np.searchsorted(byte_offsets, text_offsets)] = True

    is_start = is_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word, and attach it if it is a plain space.
    is_space = char_classes == SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (points == ord("'")))
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True

    byte_start_mask = np.zeros(len(data) + 1, bool)
    byte_start_mask[byte_offsets] = is_start
    return byte_start_mask
