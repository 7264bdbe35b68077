import hashlib
import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm import substrings
from martkit.llm.queries import substring_dedup
from martkit.llm.recompression import (
    Symbols,
    compute_anchor_hashes,
    compress_pairs,
    compress_runs,
)
from martkit.llm.substrings import remove_repeated_passages
from martkit.llm.words import hash_pairs
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import assert_same_rows, get_sample_data_dir


def brute_force_substring_dedup(documents, width=13):
    def iter_windows(text):
        words = split_words(text)
        return enumerate(
            zip(*(words[offset:] for offset in range(width)), strict=False)
        )

    def sort_key(doc_id):
        return math.inf if doc_id is None else doc_id

    min_doc_ids = {}
    for doc_id, text in documents:
        for _, window in iter_windows(text):
            min_doc_ids[window] = min(
                min_doc_ids.get(window, math.inf), sort_key(doc_id)
            )
    for doc_id, text in documents:
        duplicate_starts = [
            start
            for start, window in iter_windows(text)
            if min_doc_ids[window] < sort_key(doc_id)
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        retained_words = [
            word
            for i, word in enumerate(split_words(text))
            if i not in removed_positions
        ]
        yield doc_id, len(retained_words) + len(removed_positions), len(
            removed_positions
        ), " ".join(retained_words)


def run_substring_dedup(spark, documents, width=13, partitions=3):
    result_df = remove_repeated_passages(
        create_documents_df(spark, documents, partitions), width
    )
    return result_df.select("doc_id", "n_words", "n_removed", "text")


def named(symbols) -> np.ndarray:
    return hash_pairs(np.array(symbols, np.uint64), 7)


@settings(max_examples=300, deadline=None)
@given(st.integers(0, 2**32), st.sampled_from([2, 3, 6, 1000]), st.integers(1, 30))
def test_window_anchor_is_independent_of_context(seed, alphabet_size, width):
    rng = random.Random(seed)

    def generate_words(size):
        return rng.choices(range(alphabet_size), k=size)

    passage = (generate_words(rng.randint(1, 40)) * 40)[:40]
    words = [
        word for _ in range(8) for word in generate_words(rng.randint(0, 9)) + passage
    ]
    anchors = {}
    for start, anchor in enumerate(compute_anchor_hashes(named(words), width)):
        assert anchors.setdefault(tuple(words[start : start + width]), anchor) == anchor


def test_runs_and_pairs_compress_to_one_hash_each():
    word_hashes = named([1, 1, 1, 2, 1, 1, 1, 3, 1, 1])
    positions = np.arange(11, dtype=np.int32)
    runs = compress_runs(
        Symbols(word_hashes, positions, positions[:-1], positions[1:]), word_hashes
    )
    assert runs.bounds.tolist() == [0, 3, 4, 7, 8, 10]
    assert runs.names[0] == runs.names[2] != runs.names[4]
    # In the first round, a symbol is a left symbol if the lowest bit of its hash is set.
    symbol_hashes = np.array([1, 2, 1, 2, 2, 1, 1, 4, 4, 1], np.uint64)
    pairs = compress_pairs(
        Symbols(symbol_hashes, positions, positions[:-1], positions[1:]), 0
    )
    assert pairs.bounds.tolist() == [0, 2, 4, 5, 6, 8, 9, 10]
    assert pairs.names[0] == pairs.names[1] != pairs.names[4]


def test_most_windows_share_anchor_with_adjacent_window():
    assert len(set(compute_anchor_hashes(named(range(20_000)), 13))) < 10_000


@pytest.mark.parametrize("width", [1, 4, 13, 25])
def test_repetitive_texts_match_brute_force(spark, width):
    rng = random.Random(width)
    passages = [
        rng.choices("abc", k=30),
        ["a"] * 30,
        ["a", "b"] * 15,
        generate_text(1, 30).split(),
    ]

    def generate_repetitive_text():
        parts = rng.choices(passages, k=rng.randint(0, 4))
        slices = [part[rng.randint(0, 9) : rng.randint(15, 30)] for part in parts]
        return " ".join(word for part in slices for word in part)

    documents = [(rng.randint(0, 150), generate_repetitive_text()) for _ in range(200)]
    assert_same_rows(
        run_substring_dedup(spark, documents, width, 7),
        brute_force_substring_dedup(documents, width),
    )


def test_removes_thirteen_word_duplicate_but_keeps_twelve(spark):
    words = generate_text(1, 40).split()
    documents = [
        (1, " ".join(words)),
        (2, " ".join(["x", *words[:12], "y"])),
        (3, "x\n" + "\t".join(words[20:33]) + "  y"),
    ]
    result = (
        remove_repeated_passages(create_documents_df(spark, documents))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_removed for row in result] == [0, 0, 13]
    assert (result[2].text, result[2].removed) == ("x y", [(1, 14)])


@pytest.mark.parametrize("partitions", [1, 5])
def test_edge_cases_match_brute_force(spark, partitions):
    assert_same_rows(
        run_substring_dedup(spark, make_edge_case_documents(), 13, partitions),
        brute_force_substring_dedup(make_edge_case_documents()),
    )


def test_passage_in_every_batch_does_not_cause_skew(spark, monkeypatch):
    rows = [(n, f"{generate_text(n, 5)} {generate_text(0, 20)}") for n in range(1, 400)]
    rows = [*rows, (None, rows[0][1]), rows[0]]
    max_group_sizes = []
    original_stretches = substrings._stretches

    def record_max_group_size(reports_df, is_marked):
        max_group_sizes.append(
            reports_df.groupBy("name").count().agg({"count": "max"}).first()[0]
        )
        return original_stretches(reports_df, is_marked)

    monkeypatch.setattr(substrings, "_stretches", record_max_group_size)
    monkeypatch.setattr(substrings, "_SAMPLED_SHARE", 0.5)
    assert_same_rows(
        run_substring_dedup(spark, rows, partitions=16),
        brute_force_substring_dedup(rows),
    )
    assert max(max_group_sizes) < 8


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(spark, []).count() == 0


def test_sample_data_matches_brute_force(spark):
    expected = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in brute_force_substring_dedup(load_sample_documents())
    ]
    assert_same_rows(substring_dedup(spark, get_sample_data_dir("sf0.01")), expected)
