import math
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardloom.llm import packing, queries
from cardloom.llm.corpus import BYTE_VOCABULARY, read_table, vocabulary_path
from cardloom.llm.grouping_ga import Island
from tests.llm.support import collect_by_id, with_conflicting_columns
from tests.support import columns, collect_rows


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    """Assert that sequences are contiguous and within capacity, then return their count."""
    sequence_lengths = defaultdict(int)
    for piece in sorted(packed_rows, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_initial_population_and_offspring_are_valid_packings(lengths):
    lengths = np.array(sorted(lengths, reverse=True))
    island = Island(lengths, 20, np.random.default_rng(0))
    population = island.founders()
    for solution in (
        *population,
        island.cross(*population),
        *island.evolve(population, 5),
    ):
        bin_loads = np.bincount(solution, lengths)
        assert bin_loads.min() > 0 and bin_loads.max() <= 20


def test_genetic_algorithm_uses_fewer_bins_than_best_fit():
    rng = np.random.default_rng(3)
    island = Island(np.sort(rng.integers(20, 60, 120))[::-1], 150, rng)
    best_fit = island.founders()[0]
    assert island.cost(island.evolve([best_fit], 1500)[0])[0] < island.cost(best_fit)[0]


def test_query_matches_reference_tokenizer_and_packs_near_optimally(
    spark, small_tables
):
    tokenizer = Tokenizer.from_file(vocabulary_path(BYTE_VOCABULARY))
    expected = []
    for doc_id, text in collect_by_id(
        read_table(spark, small_tables, "documents"), "text"
    ).items():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            start = max(0, end - 2048)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    result_df = queries.packed_pieces(spark, small_tables)
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint", "int"] + [
        "bigint"
    ] * 5
    packed_rows = result_df.collect()
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        validate_and_count_sequences(packed_rows, 2048)
        <= math.ceil(sum(row[3] for row in expected) / 2048) + 1
    )


def test_sequences_contain_each_token_exactly_once(spark):
    ids = [None, b"", *(np.arange(1, n, dtype="<u4").tobytes() for n in (4, 5, 10))]
    pieces_df = packing.split_into_pieces(
        columns(spark, doc_id=[None, 1, 2, 3, 4], ids=ids), 0, 4
    )
    assert collect_rows(
        pieces_df.filter("doc_id > 1"), "doc_id", "piece", "start", "length"
    ) == [
        *[(2, 0, 0, 4), (3, 0, 0, 1), (3, 1, 1, 4)],
        *[(4, 0, 0, 2), (4, 1, 2, 4), (4, 2, 6, 4)],
    ]
    sequences = packing.assemble_sequences(
        packing.pack(pieces_df, 4, epochs=1)
    ).collect()
    token_ids = [np.frombuffer(row.ids, "<u4").tolist() for row in sequences]
    assert len(token_ids) == 6 and [7, 8, 9, 0] in token_ids
    assert sorted(sum(token_ids, [])) == sorted(
        [0, 0, *range(4), *range(5), *range(10)]
    )


def test_packs_duplicate_rows_across_pools_and_preserves_columns(spark):
    df = with_conflicting_columns(
        columns(spark, length=[3] * 300), "offset", "pool", "piece", "number"
    )
    packed_rows = packing.pack(df, 10, pool_size=60, islands=2, epochs=2).collect()
    assert (
        len(packed_rows) == 300
        and 100 <= validate_and_count_sequences(packed_rows, 10) <= 104
    )
    assert {(row.pool, row.piece, row.number) for row in packed_rows} == {
        ("extra",) * 3
    }
    assert packing.pack(df.limit(0), 10).isEmpty()


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack(columns(spark, length=[None, 0, 5, 11]), 10)
