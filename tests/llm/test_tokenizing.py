import json
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martkit.llm.queries import EXPORT_TOKENIZER, PACKING_TOKENIZER
from martkit.llm.tokenizing import Vocabulary, tokenizer_path

FRAGMENTS = [
    *(
        "the",
        "The",
        "it",
        "'s",
        "'",
        "é",
        "e\u0301",
        "\u0301",
        "ΣΑΣ",
        "İ",
        "東京",
        "😀",
        "42",
        "½",
    ),
    *(
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
    ),
    *(
        "\u2028",
        "\u205f",
        "\u3000",
        "\u200b",
        "—",
        ".",
        ",",
        "!!",
        "$",
        "_",
        "@",
        "<|endoftext|>",
    ),
]


@cache
def load(name: str) -> tuple[Vocabulary, Tokenizer]:
    return Vocabulary.from_file(tokenizer_path(name)), Tokenizer.from_file(
        tokenizer_path(name)
    )


def assert_encodes_like(vocabulary, tokenizer, texts):
    ids, offsets = vocabulary.encode(pa.array(["skipped", *texts])[1:])
    actual = [
        ids[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, EXPORT_TOKENIZER])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join) | st.text())
)
def test_chunked_encoding_matches_reference_tokenizer(name, texts):
    assert_encodes_like(*load(name), texts)


def test_context_dependent_tokenizer_encodes_without_chunking():
    definition = json.loads(load(PACKING_TOKENIZER)[0].definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition_json = json.dumps(definition)
    assert_encodes_like(
        Vocabulary(definition_json),
        Tokenizer.from_str(definition_json),
        ["Well, then.\nNo!", ""],
    )


def test_id_bit_width_accounts_for_end_id():
    definition = load(EXPORT_TOKENIZER)[0].definition
    assert Vocabulary(definition).id_bits() == 16
    assert Vocabulary(definition, end_id=65_536).id_bits() == 17
