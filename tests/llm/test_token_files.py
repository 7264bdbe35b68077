import io
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from martkit.llm.bit_packing import ShardReader, ShardWriter, pack_bits, unpack_bits
from martkit.llm.queries import EXPORT_TOKENIZER, bit_packed_tokens
from martkit.llm.token_files import read_manifest, read_token_files, write_token_files
from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    load_sample_documents,
)
from tests.llm.test_tokenizing import load
from tests.support import assert_same_rows, get_sample_data_dir


def encode_token_ids(text) -> bytes:
    ids = load(EXPORT_TOKENIZER)[1].encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, 2], "<u4").tobytes()


def make_small_shard() -> bytes:
    stream = io.BytesIO()
    writer = ShardWriter(stream, bits=9, block_ids=70)
    writer.add(pa.array([5, None]), np.arange(140, dtype="<u4"), np.array([0, 1, 140]))
    writer.add(pa.array([8]), np.arange(140, 500, dtype="<u4"), np.array([0, 360]))
    writer.finish()
    return stream.getvalue()


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=200))
def test_packed_ids_form_single_little_endian_integer(bits, numbers):
    ids = [number % 2**bits for number in numbers] * 3
    expected_integer = sum(value << i * bits for i, value in enumerate(ids))
    packed = pack_bits(np.array(ids, "<u4"), bits)
    assert packed == expected_integer.to_bytes(-(-len(ids) * bits // 8), "little")
    assert unpack_bits(packed, bits, len(ids)).tolist() == ids


def test_pack_bits_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="3 bits"):
        pack_bits(np.array([8], "<u4"), 3)


@given(st.integers(0, 500), st.integers(0, 500))
def test_shard_reader_reads_any_range(bound_a, bound_b):
    start, stop = sorted([bound_a, bound_b])
    reader = ShardReader(io.BytesIO(make_small_shard()))
    assert reader.read(start, stop).tolist() == list(range(start, stop))
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [5, None, 8],
        [0, 1, 140, 500],
    )


def test_corruption_fails_only_reads_of_affected_block():
    # The first byte is deliberately corrupted for this test.
    reader = ShardReader(io.BytesIO(b"\xff" + make_small_shard()[1:]))
    assert reader.read(70, 72).tolist() == [70, 71]
    with pytest.raises(ValueError, match="block 0"):
        reader.read(69, 72)


def test_edge_cases_round_trip_in_order_across_shards(spark, tmp_path):
    output_dir = str(tmp_path / "token files")
    documents_df = create_documents_df(spark, make_edge_case_documents())
    write_token_files(
        documents_df, load(EXPORT_TOKENIZER)[0], output_dir, shard_tokens=300
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        (doc_id, encode_token_ids(text)) for doc_id, text in make_edge_case_documents()
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    non_null_ids = sorted(
        doc_id for doc_id, _ in make_edge_case_documents() if doc_id is not None
    )
    assert [row.doc_id for row in rows] == [*non_null_ids, None, None, None]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([len(row.ids) // 4 for row in rows[:-1]]),
    ]
    assert read_manifest(spark, output_dir).count() > 3
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, load(EXPORT_TOKENIZER)[0], output_dir)


def test_empty_input_writes_empty_export(spark, tmp_path):
    write_token_files(
        create_documents_df(spark, []), load(EXPORT_TOKENIZER)[0], str(tmp_path)
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_sample_data_round_trips_at_two_bytes_per_id(spark, tmp_path):
    expected, token_offset = [], 0
    for doc_id, text in sorted(load_sample_documents()):
        ids = encode_token_ids(text)
        expected.append((doc_id, token_offset, len(ids) // 4, zlib.crc32(ids)))
        token_offset += len(ids) // 4
    assert_same_rows(
        bit_packed_tokens(spark, get_sample_data_dir("sf0.01"), str(tmp_path)), expected
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*.tokens"))
        < 2.03 * token_offset
    )
