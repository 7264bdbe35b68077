import hashlib
import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm import suffix_dedup
from martkit.llm.bucket_pointers import build_suffix_array
from martkit.llm.gram_buckets import iter_fragments
from martkit.llm.queries import suffix_array_dedup
from martkit.llm.suffix_dedup import remove_repeated_bytes, strip_repeated_text
from martkit.llm.workers import sizes_to_offsets
from martkit.plans.skew import HOT_KEY_ROWS_SETTING
from martkit.session import session_settings
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import assert_same_rows, get_sample_data_dir

SMALL_ALPHABET_BYTES = st.text("ab\0", max_size=120).map(str.encode)


def brute_force_suffix_dedup(rows, width):
    texts = [(text or "").encode() for _, text in rows]

    def iter_window_hashes(text):
        return (
            hash(text[start : start + width]) for start in range(len(text) - width + 1)
        )

    window_counts = Counter(
        window_hash for text in texts for window_hash in iter_window_hashes(text)
    )
    for (doc_id, _), text in zip(rows, texts, strict=True):
        is_removed = np.zeros(len(text), bool)
        for start, window_hash in enumerate(iter_window_hashes(text)):
            if window_counts[window_hash] > 1:
                is_removed[start : start + width] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(range(len(text)), is_removed.item)
            if is_duplicate
        ]
        removed_spans = [{"start": run[0], "stop": run[-1] + 1} for run in runs]
        retained_bytes = np.frombuffer(text, np.uint8)[~is_removed].tobytes()
        yield doc_id, len(text), int(is_removed.sum()), removed_spans, retained_bytes


@settings(deadline=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 40))
def test_suffixes_share_bucket_iff_prefixes_match_to_depth(text, depth):
    suffixes, pointers = build_suffix_array(np.frombuffer(text, np.uint8), depth)
    assert sorted(suffixes) == list(range(len(text)))
    full_depth_starts = [start for start in suffixes if start + depth <= len(text)]
    prefixes = [text[start : start + depth] for start in full_depth_starts]
    assert prefixes == sorted(prefixes)
    buckets = set(zip(pointers[full_depth_starts], prefixes, strict=True))
    assert len(buckets) == len(set(prefixes)) == len(set(pointers[full_depth_starts]))


@settings(deadline=None)
@given(st.lists(SMALL_ALPHABET_BYTES, max_size=4), st.integers(1, 6), st.integers(0, 9))
def test_each_window_is_in_one_fragment_and_equal_windows_share_bucket(
    texts, gram_size, extra_width
):
    width = gram_size + extra_width
    data = np.frombuffer(b"".join(texts), np.uint8)
    positions, buckets = [], {}
    for fragments in iter_fragments(
        data, sizes_to_offsets(list(map(len, texts))), gram_size, width
    ):
        runs = zip(
            fragments.text,
            fragments.start,
            fragments.windows,
            fragments.bucket,
            strict=True,
        )
        for text_index, fragment_start, n_windows, bucket in runs:
            assert n_windows <= width
            for start in range(fragment_start, fragment_start + n_windows):
                positions.append((text_index, start))
                assert (
                    buckets.setdefault(texts[text_index][start : start + width], bucket)
                    == bucket
                )
    window_counts = enumerate(len(text) - width + 1 for text in texts)
    assert positions == [
        (text_index, start)
        for text_index, count in window_counts
        for start in range(count)
    ]


def test_edge_cases_and_duplicate_boundaries_match_brute_force(spark):
    at_width = generate_text(20, 90)[:400]
    below_width = generate_text(21, 90)[:399]
    repeated = generate_text(22, 70)
    rows = [
        *make_edge_case_documents(),
        *enumerate(
            [f"<{at_width}>", f"[{at_width}]", f"<{below_width}>", f"[{below_width}]"],
            20,
        ),
        (30, f"{repeated} and again {repeated}"),
        (31, "x" * 400),
        (32, "y" * 401),
        (33, "z" * 200_000),
        (34, at_width[:200]),
        (35, at_width[200:]),
        (36, f"{at_width}{repeated}"),
        (37, f"{generate_text(23, 70)}é"),
        (38, f"{generate_text(23, 70)}è"),
        (39, generate_text(6, 60_000)[65_000:66_000]),
    ]
    assert_same_rows(
        remove_repeated_bytes(create_documents_df(spark, rows)),
        brute_force_suffix_dedup(rows, 400),
    )


def join_retained_spans(text, removed_spans):
    if text is None:
        return None
    removed_offsets = {
        offset
        for span in removed_spans
        for offset in range(span["start"], span["stop"])
    }
    char_offsets = accumulate(
        (len(character.encode()) for character in text), initial=0
    )
    retained_mask = [
        removed_offsets.isdisjoint(range(*span)) for span in pairwise(char_offsets)
    ]
    runs = (
        run
        for is_retained, run in groupby(range(len(text)), retained_mask.__getitem__)
        if is_retained
    )
    return "|".join("".join(text[i] for i in run) for run in runs)


def test_strip_repeated_text_preserves_schema_and_creates_no_new_characters(spark):
    shared_text = generate_text(23, 70)
    # The first byte of Ã and the last of 京 are outside the duplicate span; joined, they would decode as ì.
    rows = [
        *make_edge_case_documents(),
        (20, f"one Ã{shared_text}京 two"),
        (21, f"Ń{shared_text}亭"),
        (22, shared_text),
    ]
    documents_df = create_documents_df(spark, rows).selectExpr(
        "*", "1 AS _repeats", "2 AS ranges"
    )
    cleaned_df = strip_repeated_text(documents_df, joiner="|")
    expected = [
        (doc_id, join_retained_spans(text, removed_spans), "mine", 1, 2)
        for (doc_id, text), (*_, removed_spans, _) in zip(
            rows, brute_force_suffix_dedup(rows, 400), strict=True
        )
    ]
    assert cleaned_df.dtypes == documents_df.dtypes and expected[-3][1] == "one | two"
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "`a.b`", "_repeats", "ranges"), expected
    )
    assert strip_repeated_text(create_documents_df(spark, [])).count() == 0


def test_oversized_buckets_are_split_until_within_limit(spark, monkeypatch, any_skew):
    rng = random.Random(1)
    shared_text = generate_text(1, 30)
    max_bucket_sizes = []
    texts = (
        f"{generate_text(seed, 3)}{shared_text[: rng.randint(25, 45)]}{generate_text(-seed - 500, 3)}"
        for seed in range(2, 300)
    )
    rows = list(enumerate(texts))
    original_sort_buckets = suffix_dedup._sort_buckets

    def record_max_bucket_size(fragments_df, width):
        max_bucket_sizes.append(
            fragments_df.groupBy("bucket")
            .sum("size")
            .agg({"sum(size)": "max"})
            .first()[0]
        )
        return original_sort_buckets(fragments_df, width)

    monkeypatch.setattr(suffix_dedup, "_sort_buckets", record_max_bucket_size)
    cleaned_df = remove_repeated_bytes(
        create_documents_df(spark, rows), 40, max_bucket_bytes=500
    )
    assert_same_rows(cleaned_df, brute_force_suffix_dedup(rows, 40))
    assert len(max_bucket_sizes) == 3 and max(filter(None, max_bucket_sizes)) <= 500


def test_skewed_bucket_is_spread_across_partitions_without_aqe(spark):
    spark_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS_SETTING: "1000",
    }
    occurrences_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id AS text_id",
        "if(id % 3 = 0, -1, id div 3) AS bucket",
        "1 AS anchors",
        "1 AS copies",
    )
    with session_settings(spark, spark_conf):
        shared_df = suffix_dedup._filter_shared_buckets(occurrences_df)
    rows_per_file = [
        count for _, count in shared_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 30_000 and max(rows_per_file) < 30_000 / 4


def test_empty_input_returns_no_rows_and_zero_width_raises(spark):
    assert remove_repeated_bytes(create_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="one byte"):
        remove_repeated_bytes(create_documents_df(spark, []), 0)


def test_sample_data_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            n_bytes,
            n_removed,
            len(removed_spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_removed, removed_spans, retained_bytes in brute_force_suffix_dedup(
            load_sample_documents(), 400
        )
    ]
    assert_same_rows(suffix_array_dedup(spark, get_sample_data_dir("sf0.01")), expected)
    assert any(0 < n_removed < n_bytes for _, n_bytes, n_removed, _, _ in expected)
