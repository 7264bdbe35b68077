import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martkit.llm import packing
from martkit.llm.queries import PACKING_TOKENIZER, best_fit_packing
from martkit.sources.schemas import create_literal_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.llm.test_tokenizing import load
from tests.support import assert_same_rows, get_sample_data_dir


def expected_pieces(documents, capacity):
    for doc_id, text in documents:
        token_ids = [
            *load(PACKING_TOKENIZER)[1]
            .encode(text or "", add_special_tokens=False)
            .ids,
            2,
        ]
        stops = range((len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity)
        for piece_index, stop in enumerate(stops):
            start = max(0, stop - capacity)
            yield doc_id, piece_index, start, stop - start, np.array(
                token_ids[start:stop], "<u4"
            ).tobytes()


def count_valid_sequences(packed_rows, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 20), max_size=9), st.integers(0, 40))
def test_subset_sum_matches_brute_force(lengths, capacity):
    selected = packing.solve_subset_sum(Counter(lengths), capacity)
    sums = {sum(subset) for size in range(10) for subset in combinations(lengths, size)}
    assert selected <= Counter(lengths)
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)


@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**12)))
def test_patterns_are_bounded_and_use_each_piece_once(histogram):
    patterns = list(packing.minimum_slack_patterns(histogram, 64))
    used_counts = Counter()
    for pattern, repeats in patterns:
        assert sum(pattern.elements()) <= 64
        used_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert used_counts == histogram
    assert len(patterns) <= 8 * len(histogram)


def test_finds_optimal_packing_missed_by_best_fit_decreasing(spark):
    pieces_df = create_literal_df(
        spark, [(size,) for size in [5, 4, 3, 3, 3, 2] * 50], "length bigint"
    )
    assert (
        count_valid_sequences(packing.pack_pieces(pieces_df, 10).collect(), 10) <= 101
    )
    small_df = create_literal_df(
        spark, [(size,) for size in [5, 4, 3, 3, 3, 2]], "length bigint"
    )
    assert count_valid_sequences(packing.pack_pieces(small_df, 10).collect(), 10) == 2


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="1 to 10"):
        packing.pack_pieces(create_literal_df(spark, [(length,)], "length bigint"), 10)


def test_edge_case_rows_are_preserved_in_packed_sequences(spark):
    documents_df = create_documents_df(spark, make_edge_case_documents())
    packed_df = packing.pack_pieces(
        packing.split_documents(documents_df, load(PACKING_TOKENIZER)[0], 64), 64
    )
    rows = packed_df.collect()
    assert_same_rows(
        [row[:5] for row in rows], expected_pieces(make_edge_case_documents(), 64)
    )
    sequences = {
        row.sequence_id: row for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_valid_sequences(rows, 64)
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert (row.offset, row.doc_id, row.piece) in sequence.parts


def test_empty_input_returns_no_pieces(spark):
    pieces_df = packing.split_documents(
        create_documents_df(spark, []), load(PACKING_TOKENIZER)[0]
    )
    assert packing.pack_pieces(pieces_df).count() == 0


def test_sample_packing_is_within_one_percent_of_lower_bound(spark):
    rows = best_fit_packing(spark, get_sample_data_dir("sf0.01")).collect()
    expected = [
        (*row, zlib.crc32(token_ids))
        for *row, token_ids in expected_pieces(load_sample_documents(), 1024)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    lower_bound = max(
        sum(row.length for row in rows) / 1024, sum(row.length > 512 for row in rows)
    )
    assert count_valid_sequences(rows, 1024) <= 1.01 * lower_bound
