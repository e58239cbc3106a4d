"""Block-max WAND for BM25 (Ding and Suel, SIGIR 2011), vectorized over a batch of queries.

A shard's blocks are scanned in windows. Each query's threshold is its k-th best score so far, and
queries with similar thresholds are evaluated against a window as one group. Pruning has three
stages, each applied to the output of the previous one. Rare terms have short posting lists, so
their scores are used directly instead of upper bounds.

1. A query skips the window if its score upper bound is below its threshold in every block.
2. A document is a pivot if the block maxima of the query terms it contains reach the threshold.
   This weighted AND replaces cursor movement: it is evaluated for many documents at once, with the
   posting lists of the batch's common terms as bitmaps. It skips documents with a low total score
   over all common terms, such as short or foreign-language ones, and bounds them by that total.
3. Pivots are fully scored, first in single precision. Those that reach the threshold update it.
"""

import math
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardloom.llm import ragged
from cardloom.llm.inverted_index import BLOCK_DOCUMENTS, Shard

# Term scores are rounded up to a multiple of this. Sums are then exact in any order, so identical
# documents tie and results do not depend on how the index is sharded.
SCORE_STEP = 2.0**-24
COMMON_TERMS = 1024
GROUP_QUERIES = 256
# Short queries can skip many individual blocks, while long ones rarely can. A window therefore gets
# one block per TERMS_PER_BLOCK terms in the average query, capped at STRETCH_BLOCKS.
TERMS_PER_BLOCK = 8
STRETCH_BLOCKS = 10

# Bounds are summed in single precision. This factor safely covers one rounding error, and each
# query's tolerance allows for one error per term plus a small margin.
_ROUNDING_ALLOWANCE = 1 + 2.0**-22
# A document is low-scoring if its common-term total is below this fraction of the threshold.
_LITTLE = 0.8
# Rare-term posting lists are padded to rows of this many postings, each copied as a unit.
_ROW_POSTINGS = 4
# Number of rows accumulated per batch, sized to fit in the CPU cache.
_PORTION_ROWS = 1 << 14


@dataclass(frozen=True)
class Bm25:
    mean_length: float
    k1: float = 1.2
    b: float = 0.75

    def scores(
        self, idf: np.ndarray, counts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        length_norm = self.k1 * (1 - self.b + self.b * lengths / self.mean_length)
        return (
            np.ceil(idf * (self.k1 + 1) / (1 + length_norm / counts) / SCORE_STEP)
            * SCORE_STEP
        )


class _PostingsWindow(NamedTuple):
    """Postings for a batch's query terms in a range of blocks, with documents in `totals` order."""

    doc_ids: np.ndarray
    totals: (
        np.ndarray
    )  # Each document's total score over all common terms, in descending order.
    maxima: np.ndarray  # Indexed by block and common term.
    ceilings: (
        np.ndarray
    )  # Block maximum per document and common term, or 0 if the term is absent.
    common_scores: dict[type, np.ndarray]  # Indexed by dtype, document and common term.
    first_rows: np.ndarray  # Each rare term's first row in `postings`.
    row_counts: np.ndarray
    postings: np.ndarray
    rare_scores: dict[type, np.ndarray]  # Indexed by dtype and posting.


class QueryBatch:
    """A batch of queries and their running top-k hits.

    `terms` concatenates each query's distinct terms as indices into `vocabulary`, and `sizes` holds
    the term count per query. `vocabulary` lists the terms used by the most queries first.
    `min_scores` holds a known lower bound on each query's k-th best score.
    """

    def __init__(
        self,
        vocabulary: pa.Array,
        idf: np.ndarray,
        terms: np.ndarray,
        sizes: np.ndarray,
        min_scores: np.ndarray,
        k: int,
        bm25: Bm25,
    ):
        self._vocabulary = vocabulary
        self._idf = idf
        self._k = k
        self._bm25 = bm25
        query_indices = ragged.segment_ids(sizes)
        is_common = terms < COMMON_TERMS
        self._has_common = np.zeros((len(sizes), min(len(idf), COMMON_TERMS)), bool)
        self._has_common[query_indices[is_common], terms[is_common]] = True
        self._rare_terms = terms[~is_common]
        self._rare_sizes = sizes - np.count_nonzero(self._has_common, axis=1)
        self._rare_starts = ragged.lengths_to_offsets(self._rare_sizes)
        self._allowances = _ROUNDING_ALLOWANCE ** (np.asarray(sizes) + 8)
        self._most_blocks = min(
            math.ceil(np.mean(sizes) / TERMS_PER_BLOCK), STRETCH_BLOCKS
        )
        # Without lower bounds, thresholds rise quickly at first, so start with small windows.
        self._stretch_blocks = self._most_blocks if min_scores.any() else 1

        self.thresholds = np.maximum(min_scores, SCORE_STEP)
        # Query index, document id and score of each hit, by descending score within each query.
        self.hits = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        # Counts of (query, document) pairs that skipped the weighted AND or were pivots.
        self.pairs = Counter()

    def search(self, shard: Shard) -> None:
        vocab_to_shard = (
            pc.index_in(self._vocabulary, shard.terms).fill_null(-1).to_numpy()
        )
        shard_to_vocab = np.full(len(shard.terms), -1, np.int32)
        shard_to_vocab[vocab_to_shard[vocab_to_shard >= 0]] = np.flatnonzero(
            vocab_to_shard >= 0
        )
        offsets = ragged.lengths_to_offsets(shard.block_sizes)[:-1]
        terms = np.repeat(shard_to_vocab, shard.frequencies).take(offsets)
        is_queried = terms >= 0
        first_docs = shard.postings.take(offsets)
        start = 0
        while start < len(shard.doc_ids):
            stop = start + self._stretch_blocks * BLOCK_DOCUMENTS
            list_ids = np.flatnonzero(
                is_queried & (first_docs >= start) & (first_docs < stop)
            )
            window = self._stretch(
                shard, start, stop, list_ids, terms[list_ids], offsets[list_ids]
            )
            order = np.argsort(self.thresholds, kind="stable")
            groups = np.array_split(order, math.ceil(len(order) / GROUP_QUERIES))
            group_hits = [self._search_stretch(window, group) for group in groups]
            self._admit(*map(np.concatenate, zip(*group_hits)))
            start, self._stretch_blocks = stop, min(
                2 * self._stretch_blocks, self._most_blocks
            )

    def _stretch(
        self,
        shard: Shard,
        start: int,
        stop: int,
        list_ids: np.ndarray,
        terms: np.ndarray,
        offsets: np.ndarray,
    ) -> _PostingsWindow:
        """Build the postings window for documents `[start, stop)`.

        `list_ids`, `terms` and `offsets` give each per-block posting list's index, term and offset.
        """
        doc_ids = shard.doc_ids[start:stop]
        lengths = shard.lengths[start:stop]
        sizes = shard.block_sizes.take(list_ids)
        num_common = self._has_common.shape[1]
        pos = ragged.concat_ranges(offsets, sizes)
        term_ids = terms.astype(np.intp).repeat(sizes)
        docs = shard.postings.take(pos).astype(np.intp) - start
        impacts = self._bm25.scores(
            self._idf.take(term_ids), shard.counts.take(pos), lengths.take(docs)
        )

        common = np.flatnonzero(terms < num_common)
        min_lengths = lengths[::BLOCK_DOCUMENTS]
        blocks = (shard.postings.take(offsets[common]) - start) // BLOCK_DOCUMENTS
        block_maxima = np.zeros((len(min_lengths), num_common), np.float32)
        block_maxima[blocks, terms[common]] = self._bm25.scores(
            self._idf[terms[common]],
            shard.block_max_counts[list_ids[common]],
            min_lengths[blocks],
        )
        is_common = term_ids < num_common
        totals = np.bincount(docs, impacts * is_common, len(doc_ids))
        order = np.argsort(-totals)
        docs = np.argsort(order).take(docs)
        scores = np.zeros((len(doc_ids), num_common))
        scores[docs[is_common], term_ids[is_common]] = impacts[is_common]
        approx_scores = scores.astype(np.float32)
        bounds = block_maxima[order // BLOCK_DOCUMENTS]
        bounds *= approx_scores > 0

        rare = np.flatnonzero(~is_common)
        list_starts = ragged.run_starts(term_ids.take(rare))
        list_sizes = np.diff(list_starts, append=len(rare))
        row_offsets = ragged.lengths_to_offsets(-(-list_sizes // _ROW_POSTINGS))
        spans = np.zeros((2, len(self._idf)), np.int32)
        spans[:, term_ids[rare[list_starts]]] = row_offsets[:-1], np.diff(row_offsets)
        postings = np.zeros((row_offsets[-1], _ROW_POSTINGS), np.uint16)
        rare_scores = np.zeros(postings.shape)
        slots = ragged.concat_ranges(row_offsets[:-1] * _ROW_POSTINGS, list_sizes)
        postings.ravel()[slots], rare_scores.ravel()[slots] = docs.take(
            rare
        ), impacts.take(rare)
        return _PostingsWindow(
            doc_ids[order],
            totals[order],
            block_maxima,
            bounds,
            {np.float32: approx_scores, np.float64: scores},
            *spans,
            postings,
            {np.float32: rare_scores.astype(np.float32), np.float64: rare_scores},
        )

    def _search_stretch(
        self, window: _PostingsWindow, queries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the window's top-k candidates for a group of queries."""
        queries, docs, rare_scores = self._pivots(window, queries)
        approx_scores = (
            self._common_scores(window, queries, docs, np.float32) + rare_scores
        )
        thresholds = self._rough_thresholds(queries)
        exceeds_k = np.count_nonzero(approx_scores >= thresholds, axis=1) > self._k
        if exceeds_k.any():
            kth_scores = np.partition(approx_scores[exceeds_k], -self._k)[:, -self._k]
            lower_bounds = kth_scores / self._allowances[queries[exceeds_k]] ** 2
            thresholds[exceeds_k] = np.maximum(
                thresholds[exceeds_k], lower_bounds[:, None]
            )

        is_candidate = approx_scores >= thresholds
        rows = is_candidate.any(axis=1)
        columns = is_candidate.any(axis=0)
        queries = queries[rows]
        docs = docs[columns]
        is_candidate = is_candidate[rows][:, columns]
        exact_scores = self._common_scores(window, queries, docs, np.float64)
        exact_scores += self._rare_scores(window, queries, np.float64).take(
            docs, axis=1
        )
        row, column = np.nonzero(
            is_candidate & (exact_scores >= self.thresholds[queries, None])
        )
        return queries[row], window.doc_ids[docs[column]], exact_scores[row, column]

    def _pivots(
        self, window: _PostingsWindow, queries: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the unpruned queries and documents, with their approximate rare-term scores."""
        num_pairs = len(queries) * len(window.doc_ids)
        rare_scores = self._rare_scores(window, queries, np.float32)
        has_common = self._has_common[queries].astype(np.float32)
        thresholds = self._rough_thresholds(queries)
        block_bounds = has_common @ window.maxima.T + rare_scores.max(
            axis=1, keepdims=True
        )
        if not (is_active := (block_bounds >= thresholds).any(axis=1)).all():
            queries = queries[is_active]
            has_common = has_common[is_active]
            rare_scores = rare_scores[is_active]
            thresholds = thresholds[is_active]

        cutoff = np.count_nonzero(
            window.totals >= _LITTLE * thresholds.min(initial=np.inf)
        )
        bounds = has_common @ window.ceilings[:cutoff].T
        bounds += rare_scores[:, :cutoff]
        tail_bounds = rare_scores[:, cutoff:] + window.totals[cutoff:].astype(
            np.float32
        )
        is_pivot = np.hstack([bounds >= thresholds, tail_bounds >= thresholds])
        self.pairs.update(
            skipped=num_pairs - bounds.size, pivots=np.count_nonzero(is_pivot)
        )
        docs = np.flatnonzero(is_pivot.any(axis=0))
        return queries, docs, rare_scores.take(docs, axis=1)

    def _rough_thresholds(self, queries: np.ndarray) -> np.ndarray:
        return (self.thresholds[queries] / self._allowances[queries]).astype(
            np.float32
        )[:, None]

    def _common_scores(
        self,
        window: _PostingsWindow,
        queries: np.ndarray,
        docs: np.ndarray,
        dtype: type,
    ) -> np.ndarray:
        scores = window.common_scores[dtype][docs]
        return self._has_common[queries].astype(dtype) @ scores.T

    def _rare_scores(
        self, window: _PostingsWindow, queries: np.ndarray, dtype: type
    ) -> np.ndarray:
        """Return the summed rare-term scores as a query-by-document matrix."""
        counts = self._rare_sizes[queries]
        num_docs = len(window.doc_ids)
        terms = self._rare_terms.take(
            ragged.concat_ranges(self._rare_starts[queries], counts)
        )
        sizes = window.row_counts.take(terms)
        term_offsets = ragged.lengths_to_offsets(counts)
        offsets = ragged.lengths_to_offsets(sizes)[term_offsets]
        posting_counts = np.diff(offsets) * _ROW_POSTINGS
        totals = np.zeros((len(queries), num_docs), dtype)
        for start, stop in ragged.iter_batch_bounds(offsets, _PORTION_ROWS):
            term_span = slice(term_offsets[start], term_offsets[stop])
            rows = ragged.concat_ranges(
                window.first_rows.take(terms[term_span]), sizes[term_span]
            )
            flat_indices = np.repeat(
                np.arange(start, stop) * num_docs, posting_counts[start:stop]
            )
            flat_indices += window.postings.take(rows, axis=0).ravel()
            scores = window.rare_scores[dtype].take(rows, axis=0)
            np.add.at(totals.ravel(), flat_indices, scores.ravel())
        return totals

    def _admit(self, *hits: np.ndarray) -> None:
        queries, doc_ids, scores = map(np.concatenate, zip(self.hits, hits))
        order = np.lexsort((doc_ids, -scores, queries))
        ranks = ragged.positions_in_runs(queries[order])
        top_k = order[ranks < self._k]
        kth = order[ranks == self._k - 1]
        self.hits = queries[top_k], doc_ids[top_k], scores[top_k]
        self.thresholds[queries[kth]] = scores[kth]
