"""Byte-level BPE encoding and decoding, vectorized across words with numpy.

The symbols of a batch's distinct words are stored in one flat array. In each round, every word
merges its lowest-ranked pair, with ranks found by binary search over the sorted merge keys, and
fully merged words are dropped from the array. Token ids are packed into one binary value per text
as little-endian unsigned 32-bit integers. Read them with `numpy.frombuffer(ids, "<u4")`.
"""

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, length, lit

from cardloom.llm import ragged
from cardloom.llm.expressions import valid_utf8_text
from cardloom.llm.pretokenizer import character_classes, word_starts
from cardloom.llm.workers import with_arrow_columns

ID_TYPE = np.dtype("<u4")
# Words are deduplicated within chunks of this size, then merged in batches that fit the CPU cache.
PORTION_BYTES = 4 << 20
LOT_SIZE = 1 << 16

_NO_MERGE = np.iinfo(np.int32).max


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 is unchanged; others start at U+0100."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): b for i, b in enumerate(remapped)
    }


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or " " in token["content"]
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError("Only plain byte-level BPE vocabularies are supported")


class BytePairCodec:
    """An array-backed codec for a byte-level BPE vocabulary in the `tokenizers` format."""

    def __init__(self, config: dict):
        _check_supported(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        self._added = {t["content"].encode(): t["id"] for t in config["added_tokens"]}
        tokens = {token_id: text for text, token_id in self._added.items()}
        tokens |= {
            i: bytes(map(alphabet.get, text))
            for text, i in vocab.items()
            if i not in tokens
        }
        self.size = max(tokens) + 1
        token_bytes = [tokens.get(token_id, b"") for token_id in range(self.size)]
        self._token_lengths = np.array(list(map(len, token_bytes)))
        self._token_starts = ragged.lengths_to_offsets(self._token_lengths)
        self._token_bytes = np.frombuffer(b"".join(token_bytes), np.uint8)
        self._byte_ids = np.array(
            [vocab[c] for c in sorted(alphabet, key=alphabet.get)], np.int32
        )
        self._classes = character_classes()

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        rank_by_token = np.full(self.size, -1)
        rank_by_token[self._merged] = np.arange(len(pairs))
        if (
            np.maximum(rank_by_token[left], rank_by_token[right])
            >= np.arange(len(pairs))
        ).any():
            raise ValueError("A merge must rank behind those that make its two parts")
        keys = left * self.size + right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], self.size**2)
        self._ranks = np.append(order, _NO_MERGE).astype(np.int32)

        # For each byte pair, store its rank and whether words can split there (no token spans it).
        self._byte_ranks = self._rank(
            np.repeat(self._byte_ids, 256), np.tile(self._byte_ids, 256)
        )
        self._parts_words = np.ones(1 << 16, bool)
        is_within_token = np.diff(ragged.segment_ids(self._token_lengths)) == 0
        self._parts_words[_byte_pairs(self._token_bytes)[is_within_token]] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        id_chunks = [np.empty(0, ID_TYPE)]
        counts = np.zeros(len(texts), np.int64)
        for data, offsets, text_indices in ragged.iter_text_chunks(
            texts, PORTION_BYTES
        ):
            ids, id_offsets = self._encode_portion(data, offsets)
            id_chunks.append(ids)
            np.add.at(counts, text_indices, np.diff(id_offsets))
        return ragged.binary_array(
            np.concatenate(id_chunks), ragged.lengths_to_offsets(counts)
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        data, offsets = ragged.flatten_to_bytes(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("Packed ids take four bytes each")
        offsets_with_unknown = np.append(self._token_starts, len(self._token_bytes))
        token_bytes = ragged.binary_array(self._token_bytes, offsets_with_unknown)
        decoded, byte_offsets = ragged.flatten_to_bytes(
            token_bytes.take(data.view(ID_TYPE).clip(max=self.size))
        )
        texts = np.split(decoded, byte_offsets[offsets[1:] // ID_TYPE.itemsize])[:-1]
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())

    def _encode_portion(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the token ids of the texts concatenated in `data`, and each text's id offset."""
        starts = []
        for start, stop in ragged.iter_batch_bounds(offsets, 2 * LOT_SIZE):
            batch = offsets[start : stop + 1]
            starts.append(
                batch[0]
                + self._word_starts(data[batch[0] : batch[-1]], batch - batch[0])
            )
        word_offsets = np.concatenate([*starts, offsets[-1:]])
        words = ragged.binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(words.dictionary)
        ids, id_offsets = ragged.flatten_to_bytes(encoded.take(words.indices))
        first_words = np.searchsorted(word_offsets, offsets)
        return ids.view(ID_TYPE), id_offsets[first_words] // ID_TYPE.itemsize

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start offsets of spans that no merge crosses. Each added token is one span."""
        added_spans = self._added_spans(data, offsets)
        is_start = word_starts(data, np.append(offsets, added_spans), self._classes)
        is_start[1:-1] |= self._parts_words.take(_byte_pairs(data))
        is_start[
            ragged.concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_start[:-1])

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        content, spans = data.tobytes(), []
        if present := [token for token in self._added if token in content]:
            pattern = re.compile(
                b"|".join(map(re.escape, sorted(present, key=len, reverse=True)))
            )
            for start, end in zip(offsets, offsets[1:]):
                spans += [
                    match.span() for match in pattern.finditer(content, start, end)
                ]
        return np.array(spans, np.int64).reshape(-1, 2)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word as packed token ids."""
        data, offsets = ragged.flatten_to_bytes(words)
        # Each token id is stored at the offset of the token's first byte.
        tokens = np.full(len(data), -1, np.int32)
        for start, stop in ragged.iter_batch_bounds(offsets, LOT_SIZE):
            batch = slice(offsets[start], offsets[stop])
            self._merge(data[batch], np.diff(offsets[start : stop + 1]), tokens[batch])
        for token_bytes, token_id in self._added.items():
            if (index := words.index(token_bytes).as_py()) >= 0:
                tokens[offsets[index] : offsets[index + 1]] = [token_id] + [-1] * (
                    len(token_bytes) - 1
                )
        is_token = tokens >= 0
        ids = tokens.compress(is_token).astype(ID_TYPE)
        return ragged.binary_array(ids, ragged.lengths_to_offsets(is_token)[offsets])

    def _merge(self, data: np.ndarray, lengths: np.ndarray, tokens: np.ndarray) -> None:
        """Apply BPE merges to words of the given `lengths`, writing the result into `tokens`."""
        tokens[:] = self._byte_ids.take(data)
        positions, word_ids = np.arange(len(data)), ragged.segment_ids(lengths)
        # Merge rank of each symbol paired with the next symbol in the same word.
        ranks = np.append(self._byte_ranks.take(_byte_pairs(data)), np.int32(_NO_MERGE))
        ranks[np.cumsum(lengths) - 1] = _NO_MERGE
        while len(positions):
            min_ranks = np.full(len(lengths), _NO_MERGE, np.int32)
            np.minimum.at(min_ranks, word_ids, ranks)
            min_ranks = min_ranks.take(word_ids)
            is_active = min_ranks != _NO_MERGE
            pairs = np.flatnonzero(is_active & (ranks == min_ranks))
            # Pairs overlap in a run like `aaaa`, so merge every other one.
            if (np.diff(pairs) == 1).any():
                pairs = pairs[
                    ragged.positions_in_runs(pairs - np.arange(len(pairs))) & 1 == 0
                ]
            tokens[positions.take(pairs)] = self._merged.take(ranks.take(pairs))
            tokens[positions.take(pairs + 1)] = -1

            is_active[pairs + 1] = False
            ranks[pairs] = -1
            active = np.flatnonzero(is_active)
            positions, word_ids, ranks = (
                positions.take(active),
                word_ids.take(active),
                ranks.take(active),
            )
            is_merged = ranks == -1
            stale = np.flatnonzero(
                (is_merged[:-1] | is_merged[1:]) & (word_ids[:-1] == word_ids[1:])
            )
            np.putmask(ranks, is_merged, _NO_MERGE)
            ranks[stale] = self._rank(
                *(
                    tokens.take(positions.take(indices))
                    for indices in (stale, stale + 1)
                )
            )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each symbol pair, or `_NO_MERGE` if it has none."""
        keys = left.astype(np.int64) * self.size + right
        # Searching is much faster with sorted keys. Pack each original index into the low bits.
        index_bits = len(keys).bit_length()
        packed_keys = np.sort(keys << index_bits | np.arange(len(keys)))
        keys = packed_keys >> index_bits
        starts = ragged.run_starts(keys)
        unique_keys = keys.take(starts)
        indices = np.searchsorted(self._keys, unique_keys)
        key_ranks = np.where(
            self._keys.take(indices) == unique_keys,
            self._ranks.take(indices),
            _NO_MERGE,
        )
        ranks = np.empty(len(keys), np.int32)
        ranks[packed_keys & ((1 << index_bits) - 1)] = np.repeat(
            key_ranks, np.diff(starts, append=len(keys))
        )
        return ranks


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


@lru_cache(maxsize=2)
def _parse_codec(content: bytes) -> BytePairCodec:
    return BytePairCodec(json.loads(content))


def load_codec(vocabulary_path: str) -> BytePairCodec:
    return _parse_codec(Path(vocabulary_path).read_bytes())


def encode(documents: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokenize each `text` in full, adding the packed token `ids` and their count `n_tokens`.

    No special tokens are inserted, but any that appear in the text are encoded as their ids. Null
    and empty texts produce no ids, and duplicate rows are kept. The vocabulary is broadcast.
    """
    codec = documents.sparkSession.sparkContext.broadcast(load_codec(vocabulary_path))

    def encode_texts(texts: pa.Array) -> list[pa.Array]:
        return [codec.value.encode(texts).cast(pa.binary())]

    encoded_df = with_arrow_columns(
        documents, encode_texts, [valid_utf8_text()], "ids binary"
    )
    return encoded_df.withColumn(
        "n_tokens", (length("ids") / ID_TYPE.itemsize).cast("long")
    )


def decode(encoded_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Decode each row's packed `ids` into a `decoded` text column, including special tokens.

    Null ids produce an empty string. Unknown ids are skipped, and invalid UTF-8, such as at the
    ends of a truncated sequence, is replaced with U+FFFD.
    """
    codec = encoded_df.sparkSession.sparkContext.broadcast(load_codec(vocabulary_path))

    def decode_ids(ids: pa.Array) -> list[pa.Array]:
        return [codec.value.decode(ids)]

    return with_arrow_columns(
        encoded_df, decode_ids, [coalesce("ids", lit(b""))], "decoded string"
    )
