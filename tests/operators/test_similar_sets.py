import random
from collections import defaultdict

import pytest

from martkit.jobs.market import similar_jobs_by_skills
from martkit.operators import similar_sets
from martkit.operators.similar_sets import find_most_similar
from martkit.sources.schemas import create_literal_df
from martkit.sources.warehouse import read_table
from tests.support import get_sample_data_dir, to_sorted_rows


def compute_similarity_recall(links, result_df):
    """Validate each result row and return total Jaccard similarity as a fraction of the exact top 5's."""
    sets = defaultdict(set)
    neighbours = defaultdict(list)
    for entity, item in links:
        sets[entity].add(item)
    for entity, rank, other, shared_count, similarity in sorted(
        to_sorted_rows(result_df)
    ):
        assert shared_count == len(sets[entity] & sets[other]) and other != entity
        assert similarity == shared_count / len(sets[entity] | sets[other]) >= 0.5
        assert all(
            other != prev_id and similarity <= prev_score
            for prev_id, prev_score in neighbours[entity]
        )
        neighbours[entity].append((other, similarity))
        assert rank == len(neighbours[entity]) <= 5
    exact_total = 0
    for items in sets.values():
        similarities = sorted(
            len(items & other) / len(items | other) for other in sets.values()
        )
        exact_total += sum(
            similarity for similarity in similarities[-6:-1] if similarity >= 0.5
        )
    return (
        sum(similarity for matches in neighbours.values() for _, similarity in matches)
        / exact_total
    )


def test_handles_large_sets_duplicates_and_frequent_item(spark, any_skew):
    rng = random.Random(6)
    sets = [{0, *rng.sample(range(1, 15), rng.randint(0, 5))} for _ in range(200)]
    for _ in range(20):
        sampled_items = rng.sample(range(200), 70)
        sets += [set(sampled_items[:60]), set(sampled_items[10:])]
    sets += [{1, 2}] * 120 + [{999}]
    links = [(entity, item) for entity, items in enumerate(sets) for item in items]
    links_df = create_literal_df(
        spark, [*links, *links[:50], (None, 1), (1, None)], "id int, item int"
    )
    result_df = find_most_similar(links_df, "id", "item", 5, 0.5)
    assert compute_similarity_recall(links, result_df) >= 0.99
    assert result_df.where("shared = 50").count() == 40


def test_candidate_pairs_grow_linearly_with_set_count(spark):
    def count_candidates(num_sets):
        sets_df = spark.range(num_sets).selectExpr(
            "array(-2L, -1L, id) AS items", "array(id) AS members"
        )
        return similar_sets._candidates(
            sets_df, 6, 0.5, similar_sets.NUM_PERMUTATIONS
        ).count()

    assert count_candidates(1000) <= 2.1 * count_candidates(500)


def test_candidates_include_self_pair_once_and_prune_by_set_size(spark):
    sets = [
        ([1, 2, 3, 4], [1]),
        ([1], [2]),
        ([1, 2, 3], [3]),
        (list(range(1, 10)), [4]),
    ]
    sets_df = create_literal_df(spark, sets, "items array<int>, members array<int>")
    pairs_df = similar_sets._candidates(sets_df, 6, 0.5, similar_sets.NUM_PERMUTATIONS)
    sizes = to_sorted_rows(pairs_df.selectExpr("size(items)", "size(other_items)"))
    assert sorted(left for left, right in sizes if left == right) == [1, 3, 4, 9]
    assert {(left, right) for left, right in sizes if left != right} == {(3, 4), (4, 3)}


@pytest.mark.parametrize("item", ["one", "string(one)"])
def test_signatures_hash_prefixes_of_each_permutation(spark, item):
    items_expr = f"sort_array(transform(sequence(1L, id), one -> {item})) AS items"
    sets_df = spark.range(1, 71).selectExpr(items_expr, "array(id) AS members")
    expected_expr = """array_distinct(flatten(transform(sequence(1, 5), seed -> transform(
        sequence(least(int(ceil(size(items) / 2)), 3), least(size(items), 8)),
        n -> xxhash64(sort_array(slice(
            sort_array(transform(items, one -> struct(xxhash64(seed, one), one AS item))).item, 1, n
        )))))))"""
    signatures_df = similar_sets._with_prefix_signatures(sets_df, 0.5, 5)
    assert (
        signatures_df.where(
            f"sort_array(subsets) = sort_array({expected_expr})"
        ).count()
        == 70
    )


def test_achieves_high_recall_on_sample_data(spark):
    links_df = read_table(spark, get_sample_data_dir("sf0.01"), "skills_job_dim")
    result_df = similar_jobs_by_skills(spark, get_sample_data_dir("sf0.01"))
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "int",
        "double",
    ]
    assert compute_similarity_recall(links_df.collect(), result_df) >= 0.99
    assert (
        find_most_similar(links_df.limit(0), "job_id", "skill_id", 5, 0.5).count() == 0
    )
