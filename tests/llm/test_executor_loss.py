"""Results must not change when shuffle output is lost and tasks are retried."""

import pytest

from martkit.llm import queries
from tests.support import assert_same_rows, get_sample_data_dir, to_sorted_rows


@pytest.mark.parametrize(
    "query",
    [
        queries.best_fit_packing,
        queries.substring_dedup,
        queries.bit_packed_tokens,
        queries.near_dedup,
        queries.source_divergence_audit,
        queries.suffix_array_dedup,
        queries.cross_tokenizer_alignment,
    ],
)
def test_results_are_unchanged_after_executor_loss(request, spark, query):
    baseline_rows = to_sorted_rows(query(spark, get_sample_data_dir("sf0.001")))
    request.getfixturevalue("failing_executors")
    assert_same_rows(query(spark, get_sample_data_dir("sf0.001")), baseline_rows)
