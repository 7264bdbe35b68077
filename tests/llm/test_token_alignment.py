import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martkit.llm.byte_tokenizers import ByteLevelTokenizer, SentencePieceTokenizer
from martkit.llm.queries import (
    PACKING_TOKENIZER,
    SENTENCEPIECE_TOKENIZER,
    cross_tokenizer_alignment,
)
from martkit.llm.token_alignment import align_tokens
from martkit.llm.token_links import count_links, explode_links, score_links
from martkit.llm.tokenizing import TOKEN_ID_DTYPE, tokenizer_path
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.support import assert_same_rows, get_sample_data_dir

EDGE_CASE_FRAGMENTS = (
    *(
        " ",
        "  ",
        " " * 20,
        "\n",
        "\r\n",
        "\t",
        " ",
        "　",
        "\0",
        "'s",
        "'",
        "word",
        "Word",
    ),
    *(
        "42",
        ".",
        ",",
        ";\r",
        "?!",
        "é",
        "é",
        "ﬁ",
        "東京",
        "😀",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
    ),
)


@cache
def libraries():
    a_tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    a_tokenizer.encode_special_tokens = True
    return a_tokenizer, SentencePieceProcessor(
        model_file=tokenizer_path(SENTENCEPIECE_TOKENIZER)
    )


@cache
def align_plainly(text):
    """Encode the full text with both reference tokenizers and return the aligned groups and links.

    A link is a pair of token IDs, one from each tokenizer, whose byte ranges overlap.
    """
    if not text or "▁" in text:
        return [], []
    a_tokenizer, b_tokenizer = libraries()
    encoding = a_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = b_tokenizer.encode(text)
    a_ids = encoding.ids
    a_sizes = list(map(len, encoding.tokens))
    b_sizes = [
        (
            1
            if b_tokenizer.is_byte(token_id)
            else len(b_tokenizer.id_to_piece(token_id).replace("▁", " ").encode())
        )
        for token_id in b_ids
    ]
    a_byte_to_token, b_byte_to_token = (
        [token_index for token_index, size in enumerate(sizes) for _ in range(size)]
        + [len(sizes)]
        for sizes in (a_sizes, b_sizes)
    )
    shared_boundaries = sorted({0, *accumulate(a_sizes)} & {0, *accumulate(b_sizes)})
    groups = [
        (
            a_ids[a_byte_to_token[start] : a_byte_to_token[stop]],
            b_ids[b_byte_to_token[start] : b_byte_to_token[stop]],
        )
        for start, stop in pairwise(shared_boundaries)
    ]
    overlapping_pairs = set(
        zip(a_byte_to_token[:-1], b_byte_to_token[:-1], strict=True)
    )
    return groups, [
        (a_ids[a_index], b_ids[b_index]) for a_index, b_index in overlapping_pairs
    ]


def brute_force_alignment(rows):
    alignments = [align_plainly(text) for _, text in rows]
    counts = Counter(link for _, links in alignments for link in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (groups, links) in zip(rows, alignments, strict=True):
        yield (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            *(len(groups), len(links)),
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(counts[link] for link in links),
        )


def run_alignment(documents_df):
    a_tokenizer = ByteLevelTokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    return align_tokens(
        documents_df,
        a_tokenizer,
        SentencePieceTokenizer.from_file(tokenizer_path(SENTENCEPIECE_TOKENIZER)),
    )


@pytest.mark.parametrize("max_broadcast_pairs", [1_000_000, 50, 0])
def test_edge_cases_match_brute_force_for_any_broadcast_limit(
    spark, max_broadcast_pairs
):
    rng = random.Random(5)
    texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 12)))
        for _ in range(1500)
    ]
    rows = [
        *make_edge_case_documents(),
        (10, "a space mark ▁ is lost"),
        *enumerate(texts, 100),
    ]
    scored_df = score_links(
        run_alignment(create_documents_df(spark, rows)), max_broadcast_pairs
    )
    assert_same_rows(scored_df, brute_force_alignment(rows))


def find_overlaps_within_groups(doc_id, text):
    """Yield each pair of A and B tokens whose byte ranges overlap within an aligned group."""
    a_tokenizer, b_tokenizer = libraries()

    def get_b_token_size(token_id):
        return (
            1
            if b_tokenizer.is_byte(token_id)
            else len(b_tokenizer.id_to_piece(token_id).replace("▁", " ").encode())
        )

    a_offset = b_offset = 0
    for group_index, (a_ids, b_ids) in enumerate(align_plainly(text)[0]):
        a_spans = pairwise(
            accumulate(
                (len(a_tokenizer.id_to_token(token_id)) for token_id in a_ids),
                initial=0,
            )
        )
        b_spans = pairwise(accumulate(map(get_b_token_size, b_ids), initial=0))
        for (a_index, a_span), (b_index, b_span) in product(
            enumerate(a_spans), enumerate(b_spans)
        ):
            if a_span[0] < b_span[1] and b_span[0] < a_span[1]:
                yield doc_id, group_index, a_offset + a_index, b_offset + b_index, a_ids[
                    a_index
                ], b_ids[
                    b_index
                ]
        a_offset = a_offset + len(a_ids)
        b_offset = b_offset + len(b_ids)


def test_explode_links_returns_tokens_with_overlapping_bytes(spark):
    rng = random.Random(6)
    texts = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=8)) for _ in range(100)]
    rows = [
        *make_edge_case_documents(),
        (10, "a space mark ▁ is lost"),
        *enumerate(texts, 100),
    ]
    link_columns = (
        explode_links(run_alignment(create_documents_df(spark, rows)))
        .toArrow()
        .to_pydict()
    )
    expected = Counter(
        link for row in rows for link in find_overlaps_within_groups(*row)
    )
    assert Counter(zip(*link_columns.values(), strict=True)) == expected
    for rows_without_tokens in ([], [(1, None), (2, "")]):
        assert (
            explode_links(
                run_alignment(create_documents_df(spark, rows_without_tokens))
            ).count()
            == 0
        )


def test_best_links_include_ties(spark):
    counts = count_links(
        run_alignment(create_documents_df(spark, [(1, "東京 2024")]))
    ).collect()
    expected = Counter(align_plainly("東京 2024")[1])
    assert {(row.a_id, row.b_id): row["count"] for row in counts} == expected
    assert max(Counter(row.b_id for row in counts if row.is_best).values()) > 1


def test_invalid_utf8_produces_no_tokens(spark):
    # The bytes are deliberately invalid UTF-8.
    documents_df = spark.sql("SELECT 1L AS doc_id, string(x'61ff62') AS text")
    assert run_alignment(documents_df).select("n_a", "n_b", "groups").first() == (
        0,
        0,
        "",
    )


def test_added_tokens_are_used_unless_special(spark):
    extended_tokenizer = Tokenizer.from_file(tokenizer_path(PACKING_TOKENIZER))
    extended_tokenizer.add_special_tokens(["<pad>"])
    extended_tokenizer.add_tokens(["東京"])
    b_tokenizer = SentencePieceTokenizer.from_file(
        tokenizer_path(SENTENCEPIECE_TOKENIZER)
    )
    documents_df = create_documents_df(spark, [(1, "to 東京 <pad> and back")])
    row = align_tokens(
        documents_df, ByteLevelTokenizer(extended_tokenizer.to_str()), b_tokenizer
    ).first()
    ids = np.frombuffer(row.a_ids, TOKEN_ID_DTYPE)
    assert (
        extended_tokenizer.token_to_id("東京") in ids
        and extended_tokenizer.token_to_id("<pad>") not in ids
    )


def test_sample_sentencepiece_model_encodes_word_by_word():
    assert (
        SentencePieceTokenizer.from_file(tokenizer_path(SENTENCEPIECE_TOKENIZER))
        .load()[0]
        ._cuts_words
    )


def test_empty_input_returns_no_rows(spark):
    assert score_links(run_alignment(create_documents_df(spark, []))).count() == 0


def test_sample_data_matches_brute_force(spark):
    expected = [
        (
            *counts,
            n_best_links,
            total_link_count,
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for *counts, groups, n_best_links, total_link_count in brute_force_alignment(
            load_sample_documents("sf0.001")
        )
    ]
    assert_same_rows(
        cross_tokenizer_alignment(spark, get_sample_data_dir("sf0.001")), expected
    )
