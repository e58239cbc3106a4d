"""An inverted index stored as size-bounded shards, one per row, built within each input partition.

A shard numbers its documents in length order and stores a posting list per term. Posting lists are
split into blocks at fixed document numbers, and each block records its maximum term frequency.
Together with the length of the block's first document, this gives an upper bound on its scores.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, octet_length

from cardloom.llm import ragged
from cardloom.llm.expressions import valid_utf8_text
from cardloom.llm.words import split_words
from cardloom.llm.workers import map_batches

BLOCK_DOCUMENTS = 256
SHARD_BYTES = 8 << 20
# Shard-local document numbers must fit in 16 bits.
SHARD_DOCUMENTS = 1 << 16

SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, terms array<string>, frequencies array<int>,"
    " postings binary, counts binary, block_sizes binary, block_max_counts binary"
)
_ARRAY_FIELDS = ("doc_ids", "lengths", "frequencies")
_PACKED_FIELD_DTYPES = {
    "postings": "<u2",
    "counts": "<u4",
    "block_sizes": "<u2",
    "block_max_counts": "<u4",
}


class Shard(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    frequencies: np.ndarray  # Document frequency of each term.
    postings: (
        np.ndarray
    )  # Document numbers, grouped by term and ascending within each term.
    counts: np.ndarray  # Term frequency of each posting.
    block_sizes: np.ndarray
    block_max_counts: np.ndarray

    @classmethod
    def of_texts(cls, doc_ids: np.ndarray, texts: pa.Array) -> "Shard":
        terms, term_ids, lengths = split_words(texts)
        order = np.argsort(lengths, kind="stable")
        keys = term_ids.astype(np.int64) * SHARD_DOCUMENTS + np.repeat(
            np.argsort(order), lengths
        )
        keys.sort()
        key_starts = ragged.run_starts(keys)
        posting_keys = keys.take(key_starts)
        counts = np.diff(key_starts, append=len(keys))
        block_starts = ragged.run_starts(posting_keys // BLOCK_DOCUMENTS)
        return cls(
            doc_ids[order],
            lengths[order],
            terms,
            np.bincount(posting_keys // SHARD_DOCUMENTS).astype(np.int32),
            posting_keys % SHARD_DOCUMENTS,
            counts,
            np.diff(block_starts, append=len(posting_keys)),
            np.maximum.reduceat(counts, block_starts),
        )

    @classmethod
    def from_row(cls, row: pa.StructScalar) -> "Shard":
        packed = {
            name: np.frombuffer(row[name].as_py(), dtype)
            for name, dtype in _PACKED_FIELD_DTYPES.items()
        }
        arrays = {name: row[name].values.to_numpy() for name in _ARRAY_FIELDS}
        return cls(terms=row["terms"].values, **arrays, **packed)

    def as_row(self) -> pa.RecordBatch:
        def to_column(name: str, values: np.ndarray) -> pa.Array:
            if name in _PACKED_FIELD_DTYPES:
                return pa.array([values.astype(_PACKED_FIELD_DTYPES[name]).tobytes()])
            return pa.ListArray.from_arrays([0, len(values)], values)

        return pa.record_batch(
            {name: to_column(name, arr) for name, arr in self._asdict().items()}
        )


def build_shards(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Index all rows with a non-null `doc_id` into shards of about `shard_bytes` of text."""

    def build_shard(table: pa.Table) -> pa.RecordBatch:
        return Shard.of_texts(
            table["doc_id"].to_numpy(), table["text"].combine_chunks()
        ).as_row()

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            offsets = ragged.lengths_to_offsets(table["weight"].to_numpy())
            *full_bounds, (remainder_start, _) = ragged.iter_batch_bounds(
                offsets, shard_bytes
            )
            yield from (build_shard(table[start:stop]) for start, stop in full_bounds)
            buffered = table[remainder_start:].to_batches()
        if buffered:
            yield build_shard(pa.Table.from_batches(buffered))

    min_weight = 1 + shard_bytes // SHARD_DOCUMENTS
    texts = documents.select(
        col("doc_id").cast("long"), valid_utf8_text().alias("text")
    )
    weighted = texts.withColumn(
        "weight", greatest(octet_length("text"), lit(min_weight))
    )
    return map_batches(weighted.dropna(subset="doc_id"), index_partition, SHARD_SCHEMA)
