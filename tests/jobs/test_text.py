import json
from itertools import pairwise

import pytest
import regex

from martkit.jobs import text
from martkit.jobs.text.search import INDEX_STOP_WORDS, look_up_terms
from martkit.operators.search import stem_words
from martkit.sources.warehouse import read_table
from tests.support import (
    assert_same_rows,
    get_sample_data_dir,
    get_physical_plan,
    write_warehouse,
)


def extract_promoted_fields(details: str | None) -> tuple:
    try:
        document = json.loads(details)
    except (TypeError, ValueError):
        document = None
    if not isinstance(document, dict):
        return False, *[None] * 6

    def get_field(obj, key: str, expected_type: type):
        value = obj.get(key) if isinstance(obj, dict) else None
        return value if isinstance(value, expected_type) else None

    skills = get_field(document, "skills", list)
    return (
        True,
        get_field(document, "company_name", str),
        get_field(document.get("location"), "city", str),
        document.get("remote") is True or document.get("remote") == "true",
        "skills" in document,
        None if skills is None else len(skills),
        document | {"reviewed": True},
    )


@pytest.mark.parametrize("sample", [None, "sf0.01"])
def test_promoted_fields_match_reference_json_parser(spark, awkward_dir, sample):
    data_dir = get_sample_data_dir(sample) if sample else awkward_dir
    postings_df = read_table(spark, data_dir, "job_postings_fact").select(
        "job_id", "job_details"
    )
    actual = {
        job_id: (*fields, reviewed and json.loads(reviewed))
        for job_id, *fields, reviewed in text.job_details_fields(
            spark, data_dir
        ).collect()
    }
    assert actual == {
        job_id: extract_promoted_fields(details)
        for job_id, details in postings_df.collect()
    }


def test_term_lookup_uses_predicate_pushdown_and_partition_pruning(
    spark, awkward_dir, store
):
    index_df = text.search_index_build(spark, awkward_dir, store.root)
    matches_df = look_up_terms(store.table("search_index"), ["分析"])
    plan = get_physical_plan(matches_df)
    assert "EqualTo(term,分析)" in plan and "PartitionFilters: [isnotnull(shard" in plan
    assert matches_df.count() > 0
    assert_same_rows(matches_df, index_df.where("term = '分析'"))


def test_stemmed_search_finds_word_forms_and_ranks_full_matches_first(spark, tmp_path):
    descriptions = ["Pipelines", "the of the", "An engineered pipeline", "Pipes", None]
    fact_rows = [
        {"job_id": n, "job_description": description}
        for n, description in enumerate(descriptions)
    ]
    data_dir = write_warehouse(tmp_path, job_postings_fact=fact_rows)
    matches_df = text.stemmed_relevance_search(
        spark, data_dir, query="engineers of the pipelines"
    )
    assert_same_rows(
        matches_df.select("place", "job_id", "matched_terms"), [(1, 2, 2), (2, 0, 1)]
    )


def test_stem_index_search_matches_full_scan(spark):
    data_dir = get_sample_data_dir("sf0.01")
    words_by_job = {
        row.job_id: regex.findall(r"[\p{L}\p{Nd}]+", row.text.lower())
        for row in read_table(spark, data_dir, "job_postings_fact")
        .selectExpr("job_id", "concat_ws(' ', job_title, job_description) AS text")
        .collect()
    }
    stems = stem_words(
        spark, set().union(*words_by_job.values()) - set(INDEX_STOP_WORDS)
    )
    expected = []
    for job_id, words in words_by_job.items():
        job_stems = [stems.get(word) for word in words]
        engineer_count = job_stems.count("engin")
        data_count = job_stems.count("data")
        hits = {
            "term": engineer_count,
            "all_of": engineer_count and data_count and engineer_count + data_count,
            "any_of": job_stems.count("analyst") + job_stems.count("scientist"),
            "phrase": "junior" not in job_stems
            and list(pairwise(job_stems)).count(("machin", "learn")),
        }
        expected += [(name, job_id, count) for name, count in hits.items() if count]
    assert len({name for name, *_ in expected}) == 4
    assert_same_rows(
        text.stemmed_index_search(spark, data_dir).drop("job_title_short"), expected
    )


def test_reused_stem_index_prunes_partitions_and_skips_source_text(
    spark, tmp_path, store
):
    texts = [
        "Machines-LEARNED machine learning",
        "machine of learning",
        "Juniors machine learns",
    ]
    fact_rows = [
        {"job_id": n, "job_description": description}
        for n, description in enumerate(texts)
    ]
    data_dir = write_warehouse(tmp_path / "data", job_postings_fact=fact_rows)
    initial_df = text.stemmed_index_search(spark, data_dir, store.root, shards=64)
    assert_same_rows(initial_df, [("phrase", 0, None, 2)])
    query_terms = {"any_of": ["Learn", "learned", "of"], "none_of": ["junior"]}
    matches_df = text.stemmed_index_search(
        spark, data_dir, store.root, reuse_index=True, **query_terms
    )
    assert_same_rows(matches_df.select("job_id", "hits"), [(0, 2), (1, 1)])
    assert "PartitionFilters: [shard" in get_physical_plan(
        matches_df
    ) and "job_description" not in get_physical_plan(matches_df)
