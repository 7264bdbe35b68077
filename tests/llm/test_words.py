"""Tests for word splitting and hashing, checked against Python's own string handling."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from martkit.llm import recompression
from martkit.llm.words import WordRanges

TEXTS = st.lists(st.text("aab\0é語😀\x1c\xa0 \t\n\x0b\x0c\r", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS)
@example([])
@example(["", " ", "a", "a\0", "\0"])
def test_word_ranges_match_regex_split_and_equal_words_share_hash(texts):
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    word_ranges = WordRanges.of(pa.array(texts, pa.string()))
    words = word_ranges.spellings(np.arange(len(word_ranges.owner))).to_pylist()
    hashes = word_ranges.names().tolist()

    assert word_ranges.counts.tolist() == [len(text_words) for text_words in expected]
    assert words == [word for text_words in expected for word in text_words]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


def test_word_hash_depends_on_every_byte_but_not_on_adjacent_words():
    distinct_words = [
        "a" * i + "b" + "a" * (size - i) for size in range(70) for i in range(size + 1)
    ]
    standalone_hashes = WordRanges.of(pa.array(distinct_words)).names()
    concatenated_hashes = WordRanges.of(
        pa.array(["\n".join(reversed(distinct_words))])
    ).names()

    assert len(set(standalone_hashes.tolist())) == len(distinct_words)
    assert standalone_hashes.tolist() == concatenated_hashes[::-1].tolist()


def test_anchor_hashes_are_independent_of_block_boundaries(monkeypatch):
    text = " ".join(np.random.default_rng(0).choice(list("abc"), 600))
    word_hashes = WordRanges.of(pa.array([text])).names()
    expected = recompression.compute_anchor_hashes(word_hashes, 13)

    monkeypatch.setattr(recompression, "_BLOCK_WINDOWS", 17)

    assert (
        recompression.compute_anchor_hashes(word_hashes, 13).tolist()
        == expected.tolist()
    )
