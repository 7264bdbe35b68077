"""Tests for secret detection and redaction. All keys, tokens and passwords here are fake."""

import base64
import builtins
import hashlib
import os
import random
import re
import string
import unittest

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, size

from martkit.llm.queries import secret_findings
from martkit.llm.randomness import (
    RandomnessModel,
    build_training_samples,
    load_or_fit_model,
)
from martkit.llm.secret_scan import MIN_LOG_RATIO, find_secrets, redact_secrets
from martkit.sources.schemas import create_literal_df
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    evaluate,
    get_physical_plan,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
RANDOM_KEY = "q7Zk2XvB9mWp4JtY8cRx3NfL"


def brute_force_secret_spans(text) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def model(spark) -> RandomnessModel:
    return RandomnessModel.train(
        build_training_samples(create_documents_df(spark, load_sample_documents()))
    )


def compute_flagged_fraction(spark, model, strings) -> float:
    return sum(evaluate(spark, model.score(col("x")) >= MIN_LOG_RATIO, strings)) / len(
        strings
    )


def test_flags_held_out_keys_but_not_real_identifiers(spark, model):
    rng = random.Random(1)
    keys = [base64.b64encode(rng.randbytes(18)).decode() for _ in range(200)]
    keys += [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=24)) for _ in keys
    ]
    keys += [rng.randbytes(12).hex().upper() for _ in range(200)]
    identifiers = set().union(
        *map(dir, (F, DataFrame, builtins, os, unittest.TestCase))
    )
    assert compute_flagged_fraction(spark, model, keys) >= 0.95
    assert (
        compute_flagged_fraction(
            spark, model, [name for name in identifiers if len(name) >= 16]
        )
        <= 0.01
    )


def test_uuid_is_flagged_only_after_credential_keyword(spark, model):
    fake_uuid = "3f9c2b7e-81d4-4a6f-b5c0-9e7d1a24c8f3"
    texts = [
        f"order {fake_uuid} and /orders/{fake_uuid}",
        f"Authorization: Bearer {fake_uuid}",
    ]
    findings_df = find_secrets(create_documents_df(spark, enumerate(texts)), model)
    assert_same_rows(findings_df.select("doc_id", size("spans")), [(0, 0), (1, 1)])


def test_markov_chains_learn_from_labelled_samples(spark):
    samples = [
        ("abababab", True),
        ("aaaabbbb", False),
        (None, True),
        ("", False),
        ("bb", None),
    ]
    trained_model = RandomnessModel.train(
        create_literal_df(spark, samples, "sample string, is_random boolean")
    )
    alternating_score, runs_score, empty_score, null_score = evaluate(
        spark, trained_model.score(col("x")), ["abab", "aaabbb", "", None]
    )
    assert alternating_score > 0 > runs_score and (empty_score, null_score) == (0, None)


def test_patterns_match_brute_force_on_fuzzed_and_edge_case_texts(spark, model):
    rng = random.Random(2)
    fragments = [
        "token",
        "ToKen=",
        "api_key",
        "passwd: ",
        '"',
        "'",
        " ",
        "=",
        ":",
        "😀",
        "\n",
        "K",
    ]
    fragments += ["AKIA", "ABCD1234", "0a1b2c3d4e5f", "abcde", "ſecret=", "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(400)]
    documents = [
        *make_edge_case_documents(),
        *enumerate(texts),
        (0, "😀 token=abcdef " * 20_000),
    ]
    findings_df = find_secrets(create_documents_df(spark, documents), model)
    actual = [
        (
            row.doc_id,
            [(s.kind, s.start, s.end) for s in row.spans if s.kind in PATTERNS],
        )
        for row in findings_df.collect()
    ]
    assert_same_rows(
        actual, [(doc_id, brute_force_secret_spans(text)) for doc_id, text in documents]
    )


def test_redaction_masks_only_secret_values(spark, model):
    cases = {
        f'😀 token = "{"a1" * 20}"\ufeff end': '😀 token = "[SECRET]"\ufeff end',
        f"{RANDOM_KEY}, AKIA{'Z' * 16}.": "[SECRET], [SECRET].",
        "password=hunter2.x or password=short": "password=[SECRET] or password=short",
        "getConnectionTimeout 12345678901234567890": "getConnectionTimeout 12345678901234567890",
    }
    documents_df = create_documents_df(
        spark, [*enumerate(cases), *make_edge_case_documents()]
    )
    expected_df = create_documents_df(
        spark, [*enumerate(cases.values()), *make_edge_case_documents()]
    )
    assert_same_rows(redact_secrets(documents_df, model), expected_df)


def test_model_trains_on_empty_corpus(spark):
    empty_df = create_documents_df(spark, [])
    trained_model = RandomnessModel.train(
        build_training_samples(empty_df, max_samples=2000)
    )
    assert (
        compute_flagged_fraction(
            spark, trained_model, [RANDOM_KEY, "default_request_timeout"]
        )
        == 0.5
    )
    assert find_secrets(empty_df, trained_model).count() == 0


def test_sample_data_matches_brute_force_without_python_udf_or_shuffle(spark):
    expected = []
    for doc_id, text in load_sample_documents():
        spans = brute_force_secret_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    findings_df = secret_findings(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(findings_df, expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(findings_df))


def test_saved_model_is_reused_without_reading_corpus(spark, tmp_path):
    path = str(tmp_path / "model.json")
    fitted_model = load_or_fit_model(
        create_documents_df(spark, [(1, "some ordinary words")]), path
    )
    assert (
        load_or_fit_model(
            spark.range(1).select(raise_error("read").alias("text")), path
        )
        == fitted_model
    )
