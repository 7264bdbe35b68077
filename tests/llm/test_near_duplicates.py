import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martkit.llm import near_duplicates
from martkit.llm.alignment import banded_edit_distance, is_within_edit_distance
from martkit.llm.components import connected_components
from martkit.llm.near_duplicates import keep_originals, cluster_near_duplicates
from martkit.llm.order_minhash import OrderMinHash, hash_words
from martkit.llm.word_overlap import find_overlapping_pairs, select_rarest_positions
from martkit.llm.word_parity import find_candidate_pairs
from martkit.sources.schemas import create_literal_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for left_token in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_token != right_token),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def find_similar_pairs(documents) -> list[tuple]:
    def is_similar(left, right):
        max_length = max(len(left), len(right))
        overlap = (Counter(left) & Counter(right)).total()
        return (
            5 * (max_length - overlap) <= max_length
            and 5 * edit_distance(left, right) <= max_length
        )

    words_by_id = {doc_id: split_words(text.lower()) for doc_id, text in documents}
    return [
        (a, b)
        for a, b in combinations(words_by_id, 2)
        if is_similar(words_by_id[a], words_by_id[b])
    ]


def brute_force_clusters(documents) -> dict:
    return find_connected_components(dict(documents), find_similar_pairs(documents))


@pytest.fixture
def alignments(monkeypatch) -> list[int]:
    """Record the number of candidate pairs passed to each alignment round."""
    pair_counts = []
    original_aligned = near_duplicates._aligned

    def spy_aligned(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_aligned(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", spy_aligned)
    return pair_counts


def replace_random_words(text: str, fraction: float, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), round(fraction * len(words))):
        words[i] = f"w{rng.random()}"
    return " ".join(words)


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"w{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


@settings(max_examples=500, deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=30)] * 2, st.integers(0, 30))
def test_banded_edit_distance_is_exact_within_band(left, right, band):
    expected = edit_distance(left, right)
    actual = banded_edit_distance(left, right, band)
    assert actual == expected if expected <= band else actual >= expected
    assert is_within_edit_distance(np.array(left), np.array(right), band) == (
        expected <= band
    )


def test_band_widens_to_detect_long_shift():
    left = np.arange(6000)
    right = np.arange(400, 6400)
    assert is_within_edit_distance(left, right, 800) and not is_within_edit_distance(
        left, right, 799
    )


@pytest.mark.parametrize(("share", "recall"), [(0.04, 1), (0.12, 0.99), (0.2, 0.88)])
def test_lsh_and_bag_filter_meet_recall_up_to_threshold(share, recall):
    rng, minhash = random.Random(1), OrderMinHash()
    originals = [generate_text(seed, 300) for seed in range(500)]
    copies = [replace_random_words(text, share, rng) for text in originals]
    left, right = (minhash.sketch(pa.array(texts)) for texts in (originals, copies))
    distance = np.bitwise_count((left.bags ^ right.bags).view(np.uint64)).sum(axis=1)
    is_close = distance <= minhash.max_bag_distance()
    assert ((left.buckets == right.buckets).any(axis=1) & is_close).mean() >= recall


def test_sketch_is_sensitive_to_order_and_repetition():
    blocks = [generate_text(seed, 100) for seed in range(12)]
    texts = [" ".join(blocks), " ".join(reversed(blocks)), " ".join(blocks * 6)]
    original, *variants = (
        OrderMinHash(samples=4, bands=32).sketch(pa.array(texts)).buckets
    )
    assert all((original == variant).sum() <= 1 for variant in variants)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *((node, node + 1) for node in range(60)),
        *((100, leaf) for leaf in range(101, 300)),
        *((rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(110)),
    ]
    actual = dict(
        connected_components(
            create_literal_df(spark, edges, "left int, right int")
        ).collect()
    )
    assert find_connected_components(
        actual, actual.items()
    ) == find_connected_components({*sum(edges, ())}, edges)


def test_clusters_near_threshold_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        apply_random_edits(generate_text(seed % 6, 80), rng.randint(1, 5), rng)
        for seed in range(120)
    ]
    texts += [
        f"{generate_text(50, 60)} {generate_text(seed, rng.randint(5, 40))}"
        for seed in range(60, 80)
    ]
    texts += [generate_text(0, 80).upper()] * 40
    for _ in range(6):
        texts.append(apply_random_edits(texts[-1], 3, rng))
    documents = list(enumerate(texts))
    clusters_df = cluster_near_duplicates(create_documents_df(spark, documents))
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"),
        brute_force_clusters(documents).items(),
    )


def test_large_related_clusters_need_few_alignments(spark, alignments):
    words = generate_text(1, 200).split()
    # The second version is a near-duplicate of the first. The third overlaps with both
    # but falls below the similarity threshold.
    versions = [
        words,
        words[:180] + generate_text(2, 20).split(),
        generate_text(3, 60).split() + words[60:],
    ]
    texts = [" ".join([*versions[i % 3], f"w{i}"]) for i in range(900)]
    texts += [
        f"{generate_text(4, 100)} {generate_text(seed, 60)}"
        for seed in range(900, 1200)
    ]
    clusters_df = cluster_near_duplicates(create_documents_df(spark, enumerate(texts)))
    expected = [(n, n if n >= 900 else 2 * (n % 3 == 2)) for n in range(1200)]
    assert_same_rows(clusters_df.select("doc_id", "class_id"), expected)
    assert alignments[0] < len(texts) and sum(alignments[1:]) < len(texts)


def test_cluster_generates_about_one_pair_per_near_duplicate(spark, monkeypatch):
    pair_counts = []
    original_nodes_of = near_duplicates._nodes_of

    def spy_nodes_of(pairs_df):
        pair_counts.append(pairs_df.count())
        return original_nodes_of(pairs_df)

    monkeypatch.setattr(near_duplicates, "_nodes_of", spy_nodes_of)
    texts = [f"{generate_text(1, 150)} w{i}" for i in range(300)]
    clusters_df = cluster_near_duplicates(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"), [(n, 0) for n in range(300)]
    )
    assert sum(pair_counts) < 1.1 * len(texts)


def test_detects_copies_with_up_to_20_percent_of_words_replaced(spark):
    rng = random.Random(4)
    originals = [generate_text(seed, 150) for seed in range(150)]
    copies = [
        replace_random_words(text, (n % 25 + 1) / 100, rng)
        for n, text in enumerate(originals)
    ]
    documents = list(enumerate(originals + copies))
    clusters_df = cluster_near_duplicates(create_documents_df(spark, documents))
    actual = {
        (row.class_id, row.doc_id)
        for row in clusters_df.collect()
        if not row.is_original
    }
    expected = set(find_similar_pairs(documents))
    assert actual <= expected and len(actual) >= 0.95 * len(expected) > 100


def test_alignment_count_scales_linearly_for_reordered_texts(spark, alignments):
    rng = random.Random(5)
    paragraphs = [generate_text(seed, 20) for seed in range(10)]
    totals = []
    for num_docs in (300, 600):
        texts = ["\n".join(rng.sample(paragraphs, 10)) for _ in range(num_docs)]
        texts.append(replace_random_words(texts[0], 0.03, rng))
        clusters_df = cluster_near_duplicates(
            create_documents_df(spark, enumerate(texts))
        )
        assert clusters_df.where(f"doc_id = {num_docs}").first().class_id == 0
        totals.append(sum(alignments) - sum(totals))
    assert totals[1] < min(2.5 * totals[0], 600 * OrderMinHash.bands)


def test_shared_boilerplate_causes_no_false_negatives(spark):
    rng, suffixes = random.Random(7), [
        generate_text(seed, 60) for seed in range(100, 200)
    ]
    suffixes += [replace_random_words(suffix, 2 / 3, rng) for suffix in suffixes]
    texts = [f"{generate_text(4, 140)} {suffix}" for suffix in suffixes]
    clusters_df = cluster_near_duplicates(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"), [(n, n % 100) for n in range(200)]
    )


def test_oversized_buckets_are_paired_by_content_not_boilerplate(spark, monkeypatch):
    pair_counts = []
    original_passing = near_duplicates._passing

    def spy_passing(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_passing(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_passing", spy_passing)
    monkeypatch.setattr(near_duplicates, "_SCREENED_BUCKET", 8, raising=False)
    monkeypatch.setattr(OrderMinHash, "max_bag_distance", lambda _: -1)
    # Use a vocabulary small enough that any two suffixes have several words in common.
    rng = random.Random(9)
    vocabulary = generate_text(9, 600).split()
    texts = [
        " ".join([generate_text(4, 90), *rng.choices(vocabulary, k=110)])
        for _ in range(200)
    ]
    texts += [replace_random_words(text, 0.05, rng) for text in texts[:20]]
    clusters_df = cluster_near_duplicates(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"), [(n, n % 200) for n in range(220)]
    )
    assert max(pair_counts) < len(texts)


@pytest.mark.parametrize("tenths", [3, 8, 10])
def test_parity_and_overlap_filters_have_no_false_negatives(spark, tenths):
    rng = random.Random(tenths)
    minhash = OrderMinHash(similarity=tenths / 10)
    texts = []
    for length in (1, 2, 5, 16, 33, 64):
        original = " ".join(
            rng.choices(generate_text(length, 1 + length // 2).split(), k=length)
        )
        texts += [apply_random_edits(original, n // 2 % length, rng) for n in range(20)]
    sketches, (word_hashes, offsets) = minhash.sketch(pa.array(texts)), hash_words(
        pa.array(texts)
    )
    hashes_by_doc = np.split(word_hashes, offsets[1:-1])
    parities = sketches.parities.to_pylist()
    buckets = [rng.sample(range(6), 3) for _ in texts]
    rows = [
        (bytes([n]), n % 7, len(hashes), hashes.tobytes(), parities[n], buckets[n])
        for n, hashes in enumerate(hashes_by_doc)
    ]
    columns = ["node", "component", "length", "words", "parity", "buckets"]
    nodes_df = spark.createDataFrame(rows, columns)

    def collect_pairs(pairs_df):
        return [tuple(sorted(node[0] for node in pair)) for pair in pairs_df.collect()]

    def is_similar(left, right):
        return 10 * edit_distance(left, right) <= (10 - tenths) * max(
            len(left), len(right)
        )

    cross_component = {
        (a, b) for a, b in combinations(range(len(texts)), 2) if (a - b) % 7
    }
    similar = {
        (a, b)
        for a, b in cross_component
        if is_similar(texts[a].split(), texts[b].split())
    }
    same_bucket = {(a, b) for a, b in cross_component if {*buckets[a]} & {*buckets[b]}}
    candidates = collect_pairs(find_candidate_pairs(nodes_df, minhash))
    assert similar & same_bucket <= set(candidates) < same_bucket and len(
        candidates
    ) == len(set(candidates))
    overlapping = collect_pairs(
        find_overlapping_pairs(nodes_df.select("node", "component", "words"), minhash)
    )
    assert similar and similar <= set(overlapping) < cross_component


def test_repeated_boilerplate_produces_no_overlapping_pairs(spark):
    texts = [
        f"{generate_text(4, 50)} {generate_text(seed, 45)}" for seed in range(10, 40)
    ]
    word_hashes, offsets = hash_words(
        pa.array(["", *texts, f"{generate_text(4, 50)} {generate_text(4, 50)}"])
    )
    rows = [
        (bytes([n]), n, hashes.tobytes())
        for n, hashes in enumerate(np.split(word_hashes, offsets[1:-1]))
    ]
    nodes_df = spark.createDataFrame(rows, ["node", "component", "words"])
    assert find_overlapping_pairs(nodes_df, OrderMinHash()).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 20))
def test_selected_ngrams_are_disjoint_and_outnumber_max_edits(data, length):
    frequencies = [data.draw(st.integers(1, 4)) for _ in range(2 * length - 1)]
    max_edits = data.draw(st.integers(0, length - 1))
    positions = select_rarest_positions(np.array(frequencies), max_edits)
    bigram_starts = positions[positions >= length] - length
    covered = [*positions[positions < length], *bigram_starts, *(bigram_starts + 1)]
    assert len(positions) > max_edits and len(covered) == len(set(covered))


def test_recovers_pairs_rejected_by_bag_distance_estimate(spark, monkeypatch):
    monkeypatch.setattr(OrderMinHash, "max_bag_distance", lambda _: -1)
    rng = random.Random(8)
    seeds = [0, 0, 1, 1, 1, *[2] * 20, 3]
    documents = list(
        enumerate(
            replace_random_words(generate_text(seed, 80), 0.02, rng) for seed in seeds
        )
    )
    clusters_df = cluster_near_duplicates(create_documents_df(spark, documents))
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"),
        brute_force_clusters(documents).items(),
    )


@settings(max_examples=500, deadline=None)
@given(
    *[st.lists(st.sampled_from([0, 1, 2, 2**32 - 1]), max_size=12)] * 2,
    st.integers(1, 10),
)
def test_similar_texts_always_pass_prefilter(left, right, tenths):
    max_length = max(len(left), len(right))
    minhash = OrderMinHash(similarity=tenths / 10)
    if 10 * edit_distance(left, right) <= (10 - tenths) * max_length:
        assert minhash.may_be_similar(
            np.array(left, np.uint32), np.array(right, np.uint32)
        )


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    long_copy = apply_random_edits(generate_text(6, 60_000), 30, random.Random(3))
    documents_df = create_documents_df(
        spark, [*make_edge_case_documents(), (20, long_copy), (21, "ONE")]
    )
    clusters_df = cluster_near_duplicates(documents_df)
    singletons = [(doc_id, doc_id, 1) for doc_id in (5, 7, None, -(2**63), 2**63 - 1)]
    groups = [(1, 2, 3, None), (4, 21), (6, 20), (7, 7, 9, None)]
    expected = [(doc_id, group[0], len(group)) for group in groups for doc_id in group]
    assert_same_rows(
        clusters_df.select("doc_id", "class_id", "class_size"), [*singletons, *expected]
    )
    deduplicated_df = keep_originals(documents_df, clusters_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id"), [row[:1] for row in (*singletons, *groups)]
    )


def test_empty_input_returns_no_rows(spark):
    documents_df = create_documents_df(spark, [])
    assert (
        keep_originals(documents_df, cluster_near_duplicates(documents_df)).count() == 0
    )


def test_rejects_invalid_similarity_threshold():
    with pytest.raises(ValueError, match="similarity"):
        OrderMinHash(similarity=0)
