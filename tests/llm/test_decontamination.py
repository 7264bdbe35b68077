"""Tests for benchmark decontamination. All benchmark questions here are synthetic."""

import random
import re
from collections import defaultdict
from itertools import groupby, product

import pytest

from martkit.llm import decontamination
from martkit.llm.corpus import read_corpus_table
from martkit.llm.decontamination import (
    build_contamination_report,
    find_contamination,
    remove_contaminated,
)
from martkit.llm.queries import benchmark_decontamination
from martkit.llm.templates import UNITS
from martkit.session import session_settings
from martkit.sources.schemas import create_literal_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import assert_same_rows, get_sample_data_dir

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market while {} rides twice as far. "
    "After {} rests, how many {} are left of the {} planned?"
)
ITEM = QUESTION_TEMPLATE.format("Alice", 12, "miles", "Bob", "Alice", "miles", 12)
SHORT_ITEM = "Which planet has green rings?"
SHOPPING_TEMPLATE = "{} has {} apples and buys {} more for {}. How many apples are in the basket at the end?"
UNSPACED_ITEM = "小明有三个苹果又买了五个，他现在一共有多少个苹果？"
INSTRUCTION = (
    "read the following question with care and give only the letter of the best answer."
)
ITEMS = [
    (1, ITEM),
    (2, ITEM),
    (3, SHORT_ITEM),
    (4, " ".join(map(str, range(20)))),
    (5, generate_text(5, 60)),
    (6, "one"),
    (7, ""),
    (8, None),
    (9, SHOPPING_TEMPLATE.format("Tom", 3, 3, "4 dollars")),
    (10, UNSPACED_ITEM),
    (None, generate_text(10, 70)),
]
# (passage, ID of the benchmark item it should match, or None if clean)
CASES = [
    (ITEM, 1),
    (ITEM.upper().replace(" ", "\n "), 1),
    (QUESTION_TEMPLATE.format("Émile", "3.5", "km", "Zoë", "Émile", "km", "3.5"), 1),
    (
        QUESTION_TEMPLATE.format(
            "Bob", "seven", "yards", "Alice", "Bob", "yards", "seven"
        ),
        1,
    ),
    (QUESTION_TEMPLATE.format("Carol", 9, "km", "Dan", "Erin", "km", 9), None),
    (QUESTION_TEMPLATE.format("Carol", 9, "km", "Carol", "Carol", "km", 9), None),
    (QUESTION_TEMPLATE.format("Carol", 9, "km", "Dan", "Carol", "km", 8), 1),
    (QUESTION_TEMPLATE.format(4, "Carol", 5, "km", 4, 5, "Carol"), None),
    (SHOPPING_TEMPLATE.format("Tom", 5, 7, "4 dollars"), 9),
    (SHOPPING_TEMPLATE.format("Mary Ann", "twenty five", 2, "$4"), 9),
    (f"问题：{UNSPACED_ITEM}", 10),
    ("one", None),
    (SHORT_ITEM, 3),
    ("Which planet has red rings?", None),
    (" ".join(map(str, range(20))), 4),
    (" ".join(map(str, range(100, 130))), None),
    (" ".join(generate_text(5, 60).split()[20:33]), 5),
    (" ".join(generate_text(5, 60).split()[20:32]), None),
]


def create_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize("max_keys", [decontamination.MAX_BROADCAST_KEYS, 0])
def test_flags_rewrites_only_when_substitutions_are_consistent(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_KEYS", max_keys)
    texts = [
        f"{generate_text(90, 30)} {passage} {generate_text(91, 5 * max_keys % 7)}"
        for passage, _ in CASES
    ]
    documents_df = create_documents_df(spark, enumerate(texts))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matches_df = find_contamination(documents_df, create_benchmark_df(spark, ITEMS))
    report = (
        build_contamination_report(documents_df, matches_df).orderBy("doc_id").collect()
    )
    assert [row.item_id for row in report] == [item_id for _, item_id in CASES]
    assert report[0][1:] == (True, 1, 1, 25, 25)
    assert report[2][1:] == (True, 1, 1, 25, 0)


def test_edge_case_rows_are_classified_independently_by_text(spark):
    rows = [
        *make_edge_case_documents(),
        (7, ITEM),
        (7, ITEM),
        (8, f"{generate_text(6, 60_000)} {ITEM}"),
    ]
    documents_df = create_documents_df(spark, rows)
    matches_df = find_contamination(documents_df, create_benchmark_df(spark, ITEMS))
    clean_rows = [
        row
        for row in make_edge_case_documents()
        if row[1] not in (generate_text(10, 70), "one")
    ]
    assert_same_rows(
        remove_contaminated(documents_df, matches_df),
        create_documents_df(spark, clean_rows),
    )
    report_df = build_contamination_report(documents_df, matches_df).select(
        "doc_id", "contaminated"
    )
    assert_same_rows(report_df, [(row[0], row not in clean_rows) for row in rows])


def test_shared_boilerplate_is_not_flagged(spark):
    items = [f"{INSTRUCTION} {generate_text(seed, 20)}" for seed in range(100)]
    items += [
        f"{generate_text(200, 15)} add {n} to {n + 1} and then halve what you get"
        for n in range(50)
    ]
    # These items are all distinct, but each of their n-grams is shared by at least five items.
    segments = [
        [generate_text(300 + 10 * segment + n, 8) for n in range(5)]
        for segment in range(3)
    ]
    items += map(" ".join, product(*segments))
    clean = [
        INSTRUCTION,
        generate_text(200, 15),
        " ".join([segments[0][1], segments[1][2]]),
    ] * 30
    contaminated = {7: items[7], 100: items[120].replace("20", "99"), 200: items[200]}
    texts = [
        f"{generate_text(900, 9)} {text} {generate_text(901, 9)}"
        for text in [*contaminated.values(), *clean]
    ]
    matches_df = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    )
    assert_same_rows(matches_df.select("doc_id", "item_id"), enumerate(contaminated))


def count_matched_tokens(document: str, item: str) -> int:
    """Count an item's matched tokens by brute-force comparison of word and template n-grams."""

    def get_slot_type(word):
        return (
            "#"
            if word.isdigit()
            else "N" if word.istitle() else "U" if word in UNITS else None
        )

    def to_template(text):
        runs = groupby(
            enumerate(text.split()), lambda token: get_slot_type(token[1]) or token
        )
        runs = [list(zip(*run, strict=True)) for _, run in runs]
        return [
            (get_slot_type(words[0]) or words[0], words[0], positions)
            for positions, words in runs
        ]

    def find_matching_ngrams(left, right):
        starts = product(range(len(left) - 7), range(len(right) - 7))
        return [(a, b) for a, b in starts if left[a : a + 8] == right[b : b + 8]]

    matched = {
        b + k
        for _, b in find_matching_ngrams(document.split(), item.split())
        for k in range(8)
    }
    doc_template = to_template(document)
    item_template = to_template(item)
    alignments = defaultdict(set)
    for a, b in find_matching_ngrams(
        *([part[0] for part in template] for template in (doc_template, item_template))
    ):
        if sum(part[0] not in "#NU" for part in item_template[b : b + 8]) >= 3:
            alignments[a - b] |= {
                (*item_template[b + k], doc_template[a + k][1]) for k in range(8)
            }
    for bindings in alignments.values():
        conflicts = {
            (slot_type, positions[0])
            for slot_type, old, positions, new in bindings
            for other_type, other_old, _, other_new in bindings
            if slot_type == other_type and (old == other_old) != (new == other_new)
            if slot_type != "#" or old == other_old
        }
        if 2 * sum(slot_type == "N" for slot_type, _ in conflicts) <= sum(
            part[0] == "N" for part in bindings
        ):
            covered = {
                position for _, _, positions, _ in bindings for position in positions
            }
            matched |= covered - {position for _, position in conflicts}
    return len(matched)


def test_template_matching_agrees_with_brute_force(spark):
    rng = random.Random(7)
    slot_values = [["Ann", "Bo", "Cy Lee"], ["1", "2", "3 000"], ["km", "miles"]]

    def fill_slots(template):
        return " ".join(
            rng.choice(part) if isinstance(part, list) else part for part in template
        )

    def make_template(seed):
        words = generate_text(seed, 24).replace(".", "").split()
        return [
            rng.choice(slot_values) if rng.random() < 0.25 else word for word in words
        ]

    templates = list(map(make_template, range(8)))
    items = list(map(fill_slots, templates))
    texts = []
    for template in templates * 25:
        start, corrupt_index = rng.randrange(8), rng.randrange(40)
        texts.append(
            fill_slots(
                "x" if n == corrupt_index else template[n] for n in range(start, 24)
            )
        )
    expected = [
        (n, n % 8, count_matched_tokens(text, items[n % 8]))
        for n, text in enumerate(texts)
    ]
    expected = [row for row in expected if row[2] >= 13]
    matches_df = find_contamination(
        create_documents_df(spark, enumerate(texts)),
        create_benchmark_df(spark, enumerate(items)),
    )
    assert_same_rows(matches_df.select("doc_id", "item_id", "matched_tokens"), expected)
    assert 50 < len(expected) < 190


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(
            create_documents_df(spark, [(1, ITEM)]), create_benchmark_df(spark, [])
        ).count()
        == 0
    )
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, ITEMS)
        ).count()
        == 0
    )


def test_sample_contamination_matches_13_gram_overlap(spark):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13)), strict=False))

    items = read_corpus_table(
        spark, get_sample_data_dir("sf0.01"), "benchmark"
    ).collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    expected = [
        (doc_id, bool(benchmark_ngrams & extract_ngrams(text)))
        for doc_id, text in load_sample_documents()
    ]
    report_df = benchmark_decontamination(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(report_df.select("doc_id", "contaminated"), expected)
    assert any(is_contaminated for _, is_contaminated in expected)
