import random
import re
from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from martkit.jobs import get_equivalent_sql
from martkit.llm import source_divergence, term_counts
from martkit.llm.queries import source_divergence_audit
from martkit.llm.source_divergence import audit_sources
from martkit.llm.term_counts import count_terms
from martkit.sources.schemas import create_literal_df
from martkit.sources.warehouse import table_path
from tests.llm.support import make_edge_case_documents, generate_text
from tests.support import assert_same_rows, get_sample_data_dir


def create_corpus_df(spark, rows):
    documents_df = create_literal_df(
        spark, rows, "lang string, source string, text string"
    ).repartition(3)
    conflicting_columns = (
        "doc_id",
        "row",
        "term",
        "chunk",
        "count",
        "value",
        "rank",
        "a.b",
    )
    return documents_df.select(
        "*", *(lit("mine").alias(name) for name in conflicting_columns)
    )


def brute_force_divergence(rows, min_documents):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for lang, source, text in rows:
        lowercase_text = (text or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowercase_text)
        counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))

    def compute_scaled_frequencies(count, vocabulary):
        total = sum(count[term] + 2 for term in vocabulary)
        return {term: 1 + 10**9 * (count[term] + 2) // total for term in vocabulary}

    def compute_term_divergences(p, q):
        return {term: (p[term] - q[term]) ** 2 // (p[term] + q[term]) for term in p}

    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, n_documents in doc_frequencies[lang].items()
            if n_documents >= min_documents
        ]
        lang_frequencies = compute_scaled_frequencies(
            sum(sources.values(), Counter()), vocabulary
        )
        source_frequencies = {
            source: compute_scaled_frequencies(count, vocabulary)
            for source, count in sources.items()
        }
        for source, p in source_frequencies.items():
            pairs = {
                item: sum(compute_term_divergences(p, q).values())
                for item, q in source_frequencies.items()
            }
            del pairs[source]
            terms = {
                term: value
                for term, value in compute_term_divergences(p, lang_frequencies).items()
                if sources[source][term] and p[term] > lang_frequencies[term]
            }
            for part, values, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(
                    (-value, item.encode()) for item, value in values.items()
                )
                for rank, (value, item) in enumerate(ranked[:limit], 1):
                    yield lang, source, part, item.decode(), -value, rank


@pytest.mark.parametrize(("tile_sources", "shard_terms"), [(64, 4096), (2, 7)])
def test_edge_cases_match_brute_force_for_any_block_size(
    spark, monkeypatch, tile_sources, shard_terms
):
    monkeypatch.setattr(source_divergence, "TILE_SOURCES", tile_sources)
    monkeypatch.setattr(source_divergence, "SHARD_TERMS", shard_terms)
    rng = random.Random(3)
    words = [
        *generate_text(1, 40).split(),
        *"The the, THE-the É é ß 東京 ～ 😀 a b x_y 42".split(),
    ]
    sources = ["big"] * 5 + ["b", "c", "é", "😀", "～", "", None]
    rows = [
        (rng.choice(["en", "de", "", None]), rng.choice(sources), " ".join(doc_words))
        for doc_words in (rng.choices(words, k=rng.randint(0, 30)) for _ in range(150))
    ]
    rows += [("en", "odd", text) for _, text in make_edge_case_documents()]
    rows += [
        ("en", "one chunk", "the,É;" * 20_000),
        ("en", "mute", None),
        ("en", "quiet", "12"),
    ]
    rows += [
        ("rare", "a", "once"),
        ("rare", "b", "only"),
        *[("alone", "a", "same row")] * 3,
    ]
    assert_same_rows(
        audit_sources(create_corpus_df(spark, rows), min_documents=3),
        brute_force_divergence(rows, 3),
    )


def test_document_frequency_counts_each_document_once_across_chunks(spark):
    texts = ["few Few few. (few) enough", "few! few? Enough", "enough, enough,"]
    counts_df = count_terms(
        create_corpus_df(spark, [("en", "web", text) for text in texts]),
        min_documents=3,
    )
    assert_same_rows(
        counts_df.select("term", "count", "lang_count"), [("enough", 4, 4)]
    )


def test_chunk_is_tokenized_once_when_its_counts_span_batches(monkeypatch):
    tokenized_chunks = []
    original_tokenize = term_counts._tokenize

    def record_and_tokenize(chunks):
        tokenized_chunks.extend(chunks.to_pylist())
        return original_tokenize(chunks)

    monkeypatch.setattr(term_counts, "_tokenize", record_and_tokenize)
    monkeypatch.setattr(term_counts, "_TALLY_POOL_BYTES", 1)
    monkeypatch.setattr(term_counts, "_MERGED_ENTRIES", 5)
    chunks = [*["To-to,É"] * 5, *["42"] * 4, "(to)", "é"]
    base_row = {"lang": "en", "by_source": [{"source": "web", "count": 2}]}
    rows = [
        base_row | {"chunk": chunk, "holders": [row_id]}
        for row_id, chunk in enumerate(chunks)
    ]
    counts = Counter()
    row_ids_by_term = defaultdict(set)
    for batch in term_counts._aggregate_term_counts(
        pa.Table.from_pylist(rows).to_batches(2), 10
    ):
        for row in pa.table(batch).to_pylist():
            counts[row["term"]] += row["by_source"][0]["count"]
            row_ids_by_term[row["term"]].update(row["holders"])
    assert tokenized_chunks == ["To-to,É", "42", "(to)", "é"]
    assert counts == {"to": 22, "É": 10, "é": 2}
    assert row_ids_by_term == {"to": {*range(5), 9}, "É": {*range(5)}, "é": {10}}


def test_scaled_frequency_is_exact_for_counts_in_the_trillions(spark):
    counts_df = create_literal_df(
        spark, [(10**13, 3 * 10**13, 7)], "count long, total long, terms long"
    )
    frequency = counts_df.select(
        source_divergence._scaled_frequency("count", "total")
    ).first()[0]
    assert frequency == 1 + 10**9 * (10**13 + 2) // (3 * 10**13 + 14)


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(create_corpus_df(spark, [])).count() == 0


def test_sample_data_matches_equivalent_sql(spark):
    with duckdb.connect() as connection:
        documents = connection.read_parquet(
            table_path(get_sample_data_dir("sf0.01"), "documents")
        )
        documents.create_view("documents")
        expected = connection.sql(
            get_equivalent_sql(source_divergence_audit)
        ).to_arrow_table()
    audit_df = source_divergence_audit(spark, get_sample_data_dir("sf0.01"))
    assert audit_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert audit_df.columns == expected.column_names
    assert_same_rows(audit_df, expected)
