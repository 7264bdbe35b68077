import math

import pytest

from martkit.functions.text import terms
from martkit.operators.search import Search, build_postings, relevance
from martkit.sources.schemas import create_literal_df
from tests.support import assert_same_rows, evaluate


def documents(spark, texts):
    df = create_literal_df(spark, enumerate(texts), "id int, text string")
    return df.select("id", terms("text").alias("words"))


def test_phrases_match_whole_adjacent_words_and_may_overlap(spark):
    search = Search(phrase=["go", "go"], none_of=["stop"])
    texts = ["Go-go GO", "go on go", "ago go", "go go stop", ""]
    assert evaluate(spark, search.score(terms("x")), texts) == [
        2,
        None,
        None,
        None,
        None,
    ]


def test_postings_do_not_truncate_long_documents(spark):
    postings_df = build_postings(
        documents(spark, ["b a " * 20_000 + "end", "", None]), "id", "words"
    )
    expected = [
        ("b", 0, 20_000, list(range(1, 40_000, 2))),
        ("a", 0, 20_000, list(range(2, 40_001, 2))),
        ("end", 0, 1, [40_001]),
    ]
    assert_same_rows(postings_df, expected)


def test_relevance_is_bm25_over_stems(spark):
    stems_by_text = {
        "The engineers are engineering": ["engin", "engin"],
        "An engineer with abilities and a plan": ["engin", "abil", "plan"],
        "English ability": ["english", "abil"],
        "of the": [],
    }
    average_length = sum(map(len, stems_by_text.values())) / len(stems_by_text)

    def bm25_score(stem: str, stems: list[str]) -> float:
        doc_freq = sum(stem in doc_stems for doc_stems in stems_by_text.values())
        idf = math.log(1 + (len(stems_by_text) - doc_freq + 0.5) / (doc_freq + 0.5))
        term_freq = stems.count(stem)
        return (
            idf
            * term_freq
            * 2.2
            / (term_freq + 1.2 * (0.25 + 0.75 * len(stems) / average_length))
        )

    expected = [
        (
            doc_id,
            sum(bm25_score(stem, stems) for stem in matched_stems),
            len(matched_stems),
        )
        for doc_id, stems in enumerate(stems_by_text.values())
        if (matched_stems := {"engin", "abil"} & set(stems))
    ]
    scored_df = relevance(
        documents(spark, stems_by_text), "id", "words", "the ability to be engineered"
    )
    assert_same_rows(scored_df, expected)


def test_rejects_query_with_only_stop_words(spark):
    with pytest.raises(ValueError, match="stop words"):
        relevance(documents(spark, ["text"]), "id", "words", "to be or not to be")
