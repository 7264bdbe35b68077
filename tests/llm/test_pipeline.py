import numpy as np
import pytest

import corpus_pipeline
from martkit.llm.corpus import SCHEMAS
from martkit.llm.queries import PACKING_TOKENIZER
from martkit.sources.schemas import as_schema, create_literal_df
from martkit.sources.warehouse import table_path
from tests.llm.support import (
    CLASHING_COLUMNS,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)
from tests.llm.test_tokenizing import load
from tests.support import assert_same_rows


def write_corpus(spark, data_dir, documents) -> str:
    rows = [(doc_id, text, None, "test", len(text or "")) for doc_id, text in documents]
    for name, table_rows in {
        "documents": rows,
        "benchmark": [(1, generate_text(99, 30))],
    }.items():
        create_literal_df(spark, table_rows, SCHEMAS[name]).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    # The password is a dummy value for this test.
    text_with_secret = f"{generate_text(33, 60)} password=made-up-123"
    test_documents = [
        (30, generate_text(30, 100).upper()),
        (31, generate_text(30, 100)),
        (32, generate_text(30, 103)),
        (33, text_with_secret),
        (34, f"{generate_text(34, 60)} {generate_text(99, 30)}"),
    ]
    data_dir = write_corpus(
        spark, tmp_path, [*make_edge_case_documents(), *test_documents]
    )
    out_dir = str(tmp_path / "stages")
    pieces_df = corpus_pipeline.run(spark, data_dir, out_dir)

    final_ids = [6, 7, 7, None, 31, 33]
    expected_ids_by_stage = [
        [*final_ids, 34, 7, 9, None, 32],
        [*final_ids, 34],
        final_ids,
        final_ids,
    ]
    for (name, _), ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage, strict=False
    ):
        stage_df = spark.read.parquet(f"{out_dir}/{name}")
        assert stage_df.schema == as_schema(SCHEMAS["documents"])
        valid_length_df = stage_df.where("n_chars = length(text)")
        assert_same_rows(
            valid_length_df.select("doc_id"), [(doc_id,) for doc_id in ids]
        )
    assert_same_rows(
        pieces_df.where("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in final_ids],
    )
    ids = np.frombuffer(pieces_df.where("doc_id = 33").first().ids, "<u4")[:-1]
    assert load(PACKING_TOKENIZER)[1].decode(ids) == text_with_secret.replace(
        "made-up-123", "[SECRET]"
    )

    failing_stages = [
        (name, lambda *_: pytest.fail("ran again"))
        for name, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert corpus_pipeline.run(spark, data_dir, out_dir).count() == pieces_df.count()


def test_fully_filtered_corpus_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [(1, None)])).count()
        == 0
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_column_collisions_and_empty_input(
    spark, tmp_path, name, stage
):
    data_dir = write_corpus(spark, tmp_path, [])
    documents_df = create_documents_df(spark, make_edge_case_documents())
    result_df = stage(spark, documents_df, data_dir)
    if name == "best_fit_packing":
        result_df = result_df.where("piece = 0")
    else:
        assert {
            row[column] for row in result_df.collect() for column in CLASHING_COLUMNS
        } == {"mine"}
    assert result_df.count() == {"quality_rules": 7, "near_dedup": 9}.get(
        name, len(make_edge_case_documents())
    )
    assert stage(spark, create_documents_df(spark, []), data_dir).count() == 0
