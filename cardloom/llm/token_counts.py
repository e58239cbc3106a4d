"""Exact SentencePiece token counts, computed by tokenizing each text one chunk at a time.

Overlapping chunks are encoded with offsets and merged after a token that spans the same characters
in both. The merge is provably exact: a token sequence is the BPE encoding of its text if and only
if every adjacent pair is the encoding of its own text, since the first BPE merge across a boundary
would also occur in that pair alone. Every adjacent pair in the merged sequence comes from one of
the two chunks' encodings. If the chunks share no token, the overlap is doubled.
"""

from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cardloom.llm.expressions import valid_utf8_text
from cardloom.llm.workers import with_arrow_columns

CHUNK_CHARACTERS = 4096
OVERLAP_CHARACTERS = 32

# The model prepends a space to every input, which is only correct for a text's first chunk.
# This private-use character never merges, so it separates that space from the chunk's tokens.
_GUARD = "\U0010fffd"


class _Chunk(NamedTuple):
    """The token ids of a span of text, with each token's end offset in characters.

    An out-of-vocabulary character yields one token per byte, all with the same end offset.
    """

    start: int
    ids: np.ndarray
    ends: np.ndarray

    def borders(self, low: int, high: int) -> list[int]:
        """Return the token boundary offsets between `low` and `high`, inclusive."""
        in_range = self.ends[
            self.ends.searchsorted(low) : self.ends.searchsorted(high, "right")
        ]
        return [self.start] * (low <= self.start) + list(
            dict.fromkeys(in_range.tolist())
        )

    def border_up_to(self, place: int) -> int:
        count = self.ends.searchsorted(place, "right")
        return int(self.ends[count - 1]) if count else self.start

    def split(self, boundary: int) -> tuple["_Chunk", "_Chunk"]:
        count = self.ends.searchsorted(boundary, "right")
        head = _Chunk(self.start, self.ids[:count], self.ends[:count])
        return head, _Chunk(boundary, self.ids[count:], self.ends[count:])

    def followed_by(self, other: "_Chunk") -> "_Chunk":
        return _Chunk(
            self.start, np.append(self.ids, other.ids), np.append(self.ends, other.ends)
        )


class ChunkedEncoder:
    """Chunked encoder for a SentencePiece BPE model with byte fallback and no normalization."""

    def __init__(
        self,
        model: bytes,
        chunk_size: int = CHUNK_CHARACTERS,
        overlap: int = OVERLAP_CHARACTERS,
    ):
        if min(chunk_size, overlap) < 1:
            raise ValueError("Chunks and overlaps need at least one character")
        self._chunk, self._overlap = chunk_size, overlap
        self._processor = SentencePieceProcessor(model_proto=model)
        self._prefix = " " * (len(self._processor.normalize("a")) - 1)
        self._guard_tokens = len(self._processor.encode(_GUARD))
        self._widths = np.array(
            list(map(self._width, range(len(self._processor)))), np.int32
        )
        probe = f"  ﬁA\n{_GUARD} "
        if self._processor.decode(self._processor.encode(probe)) != probe:
            raise ValueError(
                "Offsets need a model with byte fallback that does not rewrite text"
            )

    def encode(self, text: str) -> np.ndarray:
        """Return the same token ids as encoding the whole text at once."""
        return np.concatenate([chunk.ids for chunk in self._spliced_chunks(text)])

    def count(self, text: str) -> int:
        return sum(len(chunk.ids) for chunk in self._spliced_chunks(text))

    def _spliced_chunks(self, text: str) -> list[_Chunk]:
        text = text and self._prefix + text
        chunks = [self._encode(text, 0, self._chunk)]
        for offset in range(self._chunk, len(text), self._chunk):
            self._extend(chunks, text, offset)
        return chunks

    def _extend(self, chunks: list[_Chunk], text: str, offset: int) -> None:
        """Extend the encoding of the first `offset` characters by one chunk, in place."""
        left, overlap = chunks.pop(), self._overlap
        while True:
            while chunks and left.start > offset - overlap:
                left = chunks.pop().followed_by(left)
            right = self._encode(
                text, left.border_up_to(offset - overlap), offset + self._chunk
            )
            if right.start == 0:
                chunks.append(right)
                return
            if (merge_point := _seam(left, right, offset)) is not None:
                chunks += [left.split(merge_point)[0], right.split(merge_point)[1]]
                return
            overlap *= 2

    def _encode(self, text: str, start: int, stop: int) -> _Chunk:
        ids_with_guard = self._processor.encode(_GUARD + text[start:stop])
        ids = np.array(ids_with_guard, np.int32)[self._guard_tokens :]
        return _Chunk(start, ids, start + self._widths.take(ids).cumsum())

    def _width(self, token_id: int) -> int:
        """Count the characters that start in a token. Byte tokens have the form `<0xE2>`."""
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_byte(token_id):
            return int(int(piece[1:-1], 16) & 0xC0 != 0x80)
        return len(piece)


def _seam(left: _Chunk, right: _Chunk, overlap_end: int) -> int | None:
    """Return the end offset of the first token both chunks share, or None if there is none."""
    left_pos, right_pos = (
        chunk.borders(right.start, overlap_end) for chunk in (left, right)
    )
    shared_spans = set(zip(left_pos, left_pos[1:])) & set(zip(right_pos, right_pos[1:]))
    return min(shared_spans)[1] if shared_spans else None


_get_encoder = lru_cache(maxsize=2)(ChunkedEncoder)


def _count_batch(
    texts: pa.Array, model: bytes, chunk_size: int, overlap: int
) -> pa.Array:
    encoder = _get_encoder(model, chunk_size, overlap)
    return pa.array([encoder.count(text.as_py()) for text in texts], pa.int64())


def count_tokens(
    documents: DataFrame,
    model_path: str,
    chunk_size: int = CHUNK_CHARACTERS,
    overlap: int = OVERLAP_CHARACTERS,
) -> DataFrame:
    """Add `n_tokens`, the SentencePiece BPE token count of each row's full `text`.

    BOS and EOS tokens are not counted, and a literal `<s>` is treated as plain text. Null and empty
    texts have zero tokens, and duplicate rows are preserved. `chunk_size` and `overlap` are in
    characters and do not affect the counts. The model file is read on the driver and broadcast.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def count(texts: pa.Array) -> list[pa.Array]:
        return [_count_batch(texts, model_bc.value, chunk_size, overlap)]

    return with_arrow_columns(documents, count, [valid_utf8_text()], "n_tokens long")
