"""Word tokenization: split texts into lowercased runs of Unicode letters, marks and digits."""

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm import ragged

_CHUNK_BYTES = 1 << 17


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, all words in order as indices into it, and each text's word count."""
    parts = [pa.array([], pa.large_binary())]
    counts = np.zeros(len(texts), np.int64)
    for data, offsets, text_ids in ragged.iter_text_chunks(
        pc.utf8_lower(texts), _CHUNK_BYTES
    ):
        code_points, byte_offsets = ragged.code_points(data)
        in_word = _word_character_mask().take(code_points)
        continues_word = np.zeros(len(code_points) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[np.searchsorted(byte_offsets, offsets)] = False
        starts = byte_offsets[:-1].compress(in_word & ~continues_word[:-1])
        ends = byte_offsets[1:].compress(in_word & ~continues_word[1:])
        segments = ragged.binary_array(
            data, np.append(np.column_stack([starts, ends]), len(data))
        )
        parts.append(segments.take(np.arange(0, len(segments), 2)))
        np.add.at(counts, text_ids, np.diff(np.searchsorted(starts, offsets)))
    words = pa.concat_arrays(parts).dictionary_encode()
    return words.dictionary.cast(pa.string()), words.indices.to_numpy(), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers, using the SplitMix64 constants."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


@cache
def _word_character_mask() -> np.ndarray:
    code_points = np.arange(0x110000, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    characters = ragged.binary_array(data, ragged.code_points(data)[1]).cast(
        pa.large_string()
    )
    return pc.match_substring_regex(characters, r"[\pL\pM\pN]").to_numpy(
        zero_copy_only=False
    )
