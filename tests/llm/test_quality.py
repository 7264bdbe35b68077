import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg

from martkit.llm import quality
from martkit.llm.corpus import read_corpus_table
from martkit.llm.lexicon import learn_abusive_words
from martkit.llm.queries import quality_rules
from martkit.sources.schemas import create_literal_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
    split_words,
)
from tests.support import assert_same_rows, get_sample_data_dir

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
WORDS = generate_text(1, 120).split()

# Deliberately low-quality test texts, keyed by the rule that each one violates.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(1, 49),
    "repeated_phrases": f"{generate_text(1, 40)} {generate_text(1, 40)}",
    "repeated_lines": generate_text(1, 120) + "\nRead more" * 4,
    "one_word_dominates": " offer ".join(WORDS),
    "short_words": " ".join(word[:2] for word in WORDS),
    "long_words": " ".join(word * 3 for word in WORDS),
    "many_symbols": " #".join(WORDS),
    "few_letters": " ".join(f"{word} {1000 + i}" for i, word in enumerate(WORDS)),
    "shouting": generate_text(1, 120).upper(),
    "garbled": generate_text(1, 120).replace("u", "\ufffd"),
    "bullet_list": "\n".join(f"- {generate_text(seed, 8)}" for seed in range(12)),
    "teasers": "\n".join(f"{generate_text(seed, 8)}..." for seed in range(12)),
    "abusive": f"You IDIOTS! {generate_text(1, 120)} Stupid.",
}


def brute_force_quality_metrics(documents):
    for doc_id, text in documents:
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        counts = Counter(trigrams)
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        repeated_positions = {start + offset for start in starts for offset in range(3)}
        n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        n_dup_lines = len(lines) - len(set(lines))
        yield doc_id, len(words), sum(map(len, words)), n_symbols, n_dup_lines, len(
            repeated_positions
        )


@pytest.fixture(scope="module")
def spoiled_ledger(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        generate_text(1, 50),
        f"Take out the trash. {generate_text(1, 60)}",
        "BUY $$$",
    ]
    return quality.write_quality_metrics(create_documents_df(spark, enumerate(texts)))


def test_each_rule_flags_only_its_target_text(spoiled_ledger):
    rows = quality.apply_policy(spoiled_ledger).orderBy("doc_id").collect()[:-1]
    assert [row.failed_rules for row in rows] == [*quality.RULES, "", ""]
    assert [row.failures for row in rows] == [
        *(1 << bit for bit in range(len(LOW_QUALITY_TEXTS))),
        0,
        0,
    ]


def test_policies_filter_same_metrics_differently(spoiled_ledger):
    policies = (quality.BASE_POLICY, quality.FORMAT_POLICY, quality.CURRENT_POLICY)
    assert [spoiled_ledger.where(policy.keeps()).count() for policy in policies] == [
        13,
        3,
        2,
    ]


def test_ablations_match_applying_each_modified_policy(spoiled_ledger):
    evaluated_rows = quality.apply_policy(spoiled_ledger).collect()
    failures = [set(row.failed_rules.split(",")) for row in evaluated_rows]
    enabled_rules = set(quality.FORMAT_POLICY.rules)
    expected = [
        (
            rule,
            rule in enabled_rules,
            sum(rule in failed for failed in failures),
            sum(not failed & (enabled_rules | {rule}) for failed in failures),
            sum(not failed & (enabled_rules - {rule}) for failed in failures),
        )
        for rule in quality.RULES
    ]
    assert_same_rows(quality.ablations(spoiled_ledger, quality.FORMAT_POLICY), expected)


def test_edge_case_metrics_match_brute_force(spark):
    documents = [*make_edge_case_documents(), (20, "a\na\r\na \n\n \n \na\nb a a a a")]
    metrics_df = quality.write_quality_metrics(create_documents_df(spark, documents))
    assert_same_rows(
        metrics_df.select(*BASE_COLUMNS), brute_force_quality_metrics(documents)
    )
    blank_df = (
        quality.apply_policy(metrics_df).where("n_words = 0").select("failed_rules")
    )
    assert_same_rows(blank_df, [("too_short",)] * 4)


def test_filter_evaluates_duplicate_ids_per_row_and_preserves_columns(spark):
    valid_rows = [
        (1, generate_text(1, 60)),
        (1, generate_text(1, 60)),
        (None, generate_text(2, 60)),
    ]
    documents_df = create_documents_df(spark, [*valid_rows, (1, "short"), (None, None)])
    filtered_df = quality.filter_by_policy(
        documents_df, quality.write_quality_metrics(documents_df)
    )
    assert filtered_df.columns == documents_df.columns
    assert_same_rows(filtered_df, create_documents_df(spark, valid_rows))


def test_ablation_counts_are_zero_for_empty_input(spark):
    metrics_df = quality.write_quality_metrics(create_documents_df(spark, []))
    assert metrics_df.count() == 0
    assert {row[2:] for row in quality.ablations(metrics_df).collect()} == {(0, 0, 0)}


def test_learned_lexicon_flags_held_out_toxic_documents_across_languages(spark):
    documents_df = read_corpus_table(spark, get_sample_data_dir("sf0.1"), "documents")
    labels_df = read_corpus_table(spark, get_sample_data_dir("sf0.1"), "labels")
    lexicon = learn_abusive_words(documents_df, labels_df.where("doc_id % 4 > 0"))
    held_out_df = documents_df.join(
        labels_df.where("doc_id % 4 = 0 AND quality = 1"), "doc_id"
    )
    metrics_df = quality.write_quality_metrics(held_out_df, abusive_words=lexicon)
    evaluated_df = quality.apply_policy(
        metrics_df.where(quality.FORMAT_POLICY.keeps())
    ).join(labels_df, "doc_id")
    pass_rates = dict(
        evaluated_df.groupBy("toxic").agg(avg(evaluated_df.kept.cast("int"))).collect()
    )
    assert pass_rates[0] >= 0.995 and pass_rates[1] <= 0.15


def test_lexicon_is_empty_for_duplicate_texts_or_single_class_labels(spark):
    duplicates = [(doc_id, generate_text(1, 60)) for doc_id in range(20, 40)]
    documents_df = create_documents_df(
        spark, [*make_edge_case_documents(), *duplicates]
    )
    toxic_labels = [(doc_id, 1) for doc_id, _ in duplicates]
    for labels in (
        [],
        toxic_labels,
        [*toxic_labels, (6, 0), (1, 1), (None, 1), (7, None)],
    ):
        labels_df = create_literal_df(spark, labels, "doc_id bigint, toxic int")
        assert learn_abusive_words(documents_df, labels_df) == []


def test_sample_data_matches_brute_force_and_labels(spark, store):
    evaluated_df = quality_rules(spark, get_sample_data_dir("sf0.01"), store.root)
    assert (
        spark.read.parquet(store.path("ledger")).first().rules_version
        == quality.RULES_VERSION
    )
    ablations_df = spark.read.parquet(store.path("ablations")).select(
        "rule", "kept_with"
    )
    assert_same_rows(
        ablations_df,
        dict.fromkeys(quality.RULES, evaluated_df.where("kept").count()).items(),
    )
    expected_metrics = brute_force_quality_metrics(load_sample_documents())
    expected = [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_metrics]
    assert_same_rows(evaluated_df.select(*BASE_COLUMNS, "base_failed"), expected)
    labels_df = read_corpus_table(spark, get_sample_data_dir("sf0.01"), "labels")
    labelled_rows = (
        evaluated_df.join(labels_df, "doc_id").where("n_words >= 50").collect()
    )
    assert all(row.kept for row in labelled_rows if row.quality and not row.toxic)
    assert not any(row.kept for row in labelled_rows if not row.quality)
