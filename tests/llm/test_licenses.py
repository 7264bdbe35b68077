import random
import textwrap
from collections import Counter
from itertools import pairwise
from pathlib import Path

import pytest

from martkit.llm.license_templates import (
    LICENSE_NOTICES,
    TEMPLATES,
    LICENSE_TEXTS,
    LicenseTemplate,
    load_license_templates,
)
from martkit.llm.licenses import MIN_DICE, TemplateIndex, normalise_words, scan_licenses
from martkit.llm.queries import license_scan
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_text,
    load_sample_documents,
)
from tests.support import assert_same_rows, get_sample_data_dir

INDEX = TemplateIndex(TEMPLATES, MIN_DICE)

# Debian-based systems ship the full text of these licenses in this directory.
SYSTEM_LICENSE_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    **{
        name: name
        for name in "Apache-2.0 CC0-1.0 GFDL-1.3 LGPL-2.1 MPL-1.1 MPL-2.0".split()
    },
    **{name: f"{name}.0" for name in "GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-3".split()},
    "BSD": "BSD-3-Clause",
}


def find_best_spans(words, template, min_dice):
    """Score every word span against a template and yield the best match per start position."""
    template_bigrams = Counter(pairwise(normalise_words(template.wording)))
    template_size = template_bigrams.total()
    for start, first_bigram in enumerate(pairwise(words)):
        spans, span_bigrams, overlap = [], Counter(), 0
        for size, bigram in enumerate(
            pairwise(words[start:]) if first_bigram in template_bigrams else (), 1
        ):
            span_bigrams[bigram] += 1
            overlap += span_bigrams[bigram] <= template_bigrams[bigram]
            dice = 2 * overlap / (size + template_size)
            spans += [(overlap * dice, dice, start, start + size)] * (dice >= min_dice)
        if spans:
            yield max(spans, key=lambda span: span[0])


def test_detects_every_template_embedded_in_text():
    prefix = f"{generate_text(1, 40)}\n"
    for template in TEMPLATES:
        (match,) = INDEX.find(f"{prefix}{template.wording}\n{generate_text(2, 40)}")
        span = len(prefix), len(prefix + template.wording)
        assert match == (template.license, template.form, 1.0, *span)


@pytest.mark.parametrize("name", [*LICENSE_TEXTS, *LICENSE_NOTICES])
def test_tolerates_formatting_spelling_and_small_edits(name):
    original = (LICENSE_TEXTS | LICENSE_NOTICES)[name]
    edited = (
        original.replace("icense", "icence").replace(" the ", " our own ", 1).swapcase()
    )
    comment = textwrap.indent(textwrap.fill(edited, 50, break_on_hyphens=False), " * ")
    match = INDEX.find(f"/*\n * Copyright 2024 Example\n{comment}\n */")[0]
    assert match.license == name and 0.85 < match.dice < 1


@pytest.mark.parametrize(
    "text",
    [
        "This work is licensed under the Example Public License, version 3.",
        "Licensed under the Apache License, Version 1.1.",
        "They argued that not all rights reserved for the crown were used.",
        "They used all rights reserved for the crown.",
        "This project is **not** licensed under the MIT License.",
        "This project is not licensed under the MIT License.",
        "It isn't currently distributed under the GNU General Public License, version 3.",
        LICENSE_TEXTS["MIT"][:400],
    ],
)
def test_ignores_mentions_and_fragments(text):
    assert INDEX.find(text) == []


@pytest.mark.parametrize(
    ("text", "name"),
    [
        ("// SPDX-License-Identifier: MIT", "MIT"),
        ("# SPDX-License-Identifier: LGPL-2.1-or-later", "LGPL-2.1"),
        (
            "This library is licensed under the MIT License, see the LICENSE file.",
            "MIT",
        ),
        ("Do not edit. Released under CC BY-SA 4.0 by its authors", "CC-BY-SA-4.0"),
    ],
)
def test_detects_spdx_tags_and_inline_statements(text, name):
    assert [match.license for match in INDEX.find(text)] == [name]


@pytest.mark.parametrize("file", SYSTEM_LICENSES)
def test_identifies_name_and_version_of_full_license_texts(file):
    if not (SYSTEM_LICENSE_DIR / file).exists():
        pytest.skip("this system has no copy of the licence")
    assert (
        INDEX.find((SYSTEM_LICENSE_DIR / file).read_text())[0].license
        == SYSTEM_LICENSES[file]
    )


def test_loads_custom_templates_from_directory(tmp_path):
    (tmp_path / "Example-1.0.txt").write_text(generate_text(1, 3000))
    (match,) = TemplateIndex(load_license_templates(tmp_path), MIN_DICE).find(
        generate_text(1, 2700)
    )
    assert match.license == "Example-1.0" and 0.94 < match.dice < 0.95


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_size_bounds_cause_no_false_negatives(min_dice):
    rng = random.Random(1)

    def generate_line(max_words):
        return " ".join(rng.choices("abcd", k=rng.randint(2, max_words)))

    templates = [LicenseTemplate(str(i), "text", generate_line(12)) for i in range(12)]
    index = TemplateIndex(templates, min_dice)
    for _ in range(30):
        words = " ".join(
            generate_line(5).replace("d", "x", 1) for _ in range(8)
        ).split()
        expected = [
            (template.license, "text", dice, 2 * first, 2 * last + 1)
            for template in templates
            for _, dice, first, last in find_best_spans(words, template, min_dice)
        ]
        assert_same_rows(
            [match for _, match in index.passages(" ".join(words))], expected
        )


def test_scan_handles_edge_cases_and_ranks_best_match_first(spark):
    two_licenses = f"(c) Example. All rights reserved.\n{generate_text(1, 60_000)}\n{LICENSE_TEXTS['BSD-3-Clause']}"
    rows = [
        *make_edge_case_documents(),
        (30, two_licenses),
        (31, "All rights reserved. " * 5000),
    ]
    scanned_df = scan_licenses(create_documents_df(spark, rows))
    expected = [(doc_id, None, 0) for doc_id, _ in make_edge_case_documents()]
    expected += [(30, "BSD-3-Clause", 2), (31, "LicenseRef-Proprietary", 5000)]
    assert_same_rows(
        scanned_df.selectExpr("doc_id", "license", "size(matches)"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []


def test_sample_scan_matches_brute_force(spark):
    def find_best_match(text):
        words = normalise_words(text)
        padded_text = f" {' '.join(words)} "
        matches = [
            (score, template.license, dice)
            for template, phrases in required_phrases.items()
            if all(phrase in padded_text for phrase in phrases)
            for score, dice, _, _ in find_best_spans(words, template, MIN_DICE)
        ]
        return max(matches, default=(0, None, None))[1:]

    required_phrases = {
        template: [
            f" {' '.join(normalise_words(phrase))} " for phrase in template.required
        ]
        for template in TEMPLATES
    }
    expected = [
        (doc_id, *find_best_match(text))
        for doc_id, text in load_sample_documents("sf0.001")
    ]
    scanned_df = license_scan(spark, get_sample_data_dir("sf0.001"))
    assert_same_rows(scanned_df.select("doc_id", "license", "dice"), expected)
    assert any(name for _, name, _ in expected)


def test_detects_all_licenses_in_sample(spark):
    license_by_marker = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-Proprietary",
    }
    expected = [
        (
            doc_id,
            next(
                (name for marker, name in license_by_marker.items() if marker in text),
                None,
            ),
        )
        for doc_id, text in load_sample_documents()
    ]
    scanned_df = license_scan(spark, get_sample_data_dir("sf0.01"))
    assert_same_rows(scanned_df.select("doc_id", "license"), expected)
