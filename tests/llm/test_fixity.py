"""All pages are synthetic, and the archives are deliberately corrupted for the tests."""

import base64
import gzip
import hashlib
import io
import random
import shutil
import zlib
from datetime import datetime
from pathlib import Path

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from martkit.llm import warc_format
from martkit.llm.fixity import MerkleTree, audit_replicas, build_tree, diff_merkle_trees
from martkit.llm.queries import archive_and_audit
from martkit.llm.warc import read_warc, replicate, write_warc
from martkit.sources.schemas import create_literal_df
from tests.llm.support import make_edge_case_documents
from tests.support import assert_same_rows, get_sample_data_dir

CAPTURED_AT = datetime(2024, 1, 2, 3, 4, 5)


def record(index: int, size: int = 40_000) -> bytes:
    html = random.Random(index).randbytes(size).hex()
    return warc_format.encode_resource(
        "page", f"http://example.org/{index}", html, CAPTURED_AT
    )


def flip_bit(content: bytes, offset: int = 100) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def archive(directory: Path, **records_by_file: list[bytes]) -> str:
    directory.mkdir()
    for name, records in records_by_file.items():
        (directory / f"{name}.warc.gz").write_bytes(b"".join(records))
    return str(directory)


def test_encodes_record_as_standard_gzipped_warc():
    encoded = warc_format.encode_resource(
        "1", "http://example.org/a b\r\n", "é", CAPTURED_AT
    )
    header, block, rest = gzip.decompress(encoded).split(b"\r\n\r\n")
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"WARC-Target-URI: http://example.org/a%20b%0D%0A\r\n" in header
    assert header.endswith(b"Content-Length: 2") and (block, rest) == (
        "é".encode(),
        b"",
    )


def test_validates_uncompressed_records_against_digest():
    digest = base64.b32encode(hashlib.sha1(b"WARC/1.0").digest())
    raw = b"WARC/1.0\r\nNote: two\r\n lines\r\nWARC-Block-Digest: sha1:%s\r\n" % digest
    raw += b"Content-Length: 8\r\n\r\nWARC/1.0\r\n\r\n"
    segments = list(warc_format.scan(io.BytesIO(raw + flip_bit(raw, -9) + raw), False))
    assert [segment.block for segment in segments] == [b"WARC/1.0", None, b"WARC/1.0"]
    assert segments[0].headers["note"] == "two lines"


def test_very_long_header_line_round_trips():
    url = f"http://example.org/{'a' * 3_000_000}\0"
    content = io.BytesIO(warc_format.encode_resource("1", url, "x", CAPTURED_AT))
    (segment,) = warc_format.scan(content, True)
    assert segment.headers["warc-target-uri"] == url.replace("\0", "%00")


def test_reads_and_audits_gzip_member_with_multiple_records(spark, tmp_path):
    member = gzip.compress(b"".join(gzip.decompress(record(i)) for i in range(5)))
    primary = archive(tmp_path / "primary", all=[member, record(5)])
    records_df = read_warc(spark, primary).select("url", "intact")
    assert_same_rows(records_df, [(f"http://example.org/{i}", True) for i in range(6)])
    replica = archive(
        tmp_path / "replica", all=[flip_bit(member, len(member) // 2), record(5)]
    )
    findings_df = audit_replicas(spark, primary, replica).select(
        "offset", "length", "finding"
    )
    assert_same_rows(findings_df, [(0, len(member), "replica_damaged")])


@given(st.integers(0, 250), st.integers(0, 40), st.binary(max_size=20))
def test_scan_covers_corrupt_bytes_and_preserves_adjacent_records(
    offset, num_deleted, inserted
):
    first, middle, last = (record(i, 30) for i in range(3))
    content = first + middle[:offset] + inserted + middle[offset + num_deleted :] + last
    segments = list(warc_format.scan(io.BytesIO(content), True))
    parts = [content[segment.offset :][: segment.length] for segment in segments]
    assert b"".join(parts) == content and (parts[0], parts[-1]) == (first, last)
    assert [segment.sha256 for segment in segments] == [
        hashlib.sha256(p).digest() for p in parts
    ]


def test_edge_case_pages_round_trip(spark, tmp_path):
    rows = [
        (key, f"http://example.org/{key}" if key else None, t)
        for key, t in make_edge_case_documents()
    ]
    pages_df = create_literal_df(spark, rows, "page_id bigint, url string, html string")
    archive_dir = str(tmp_path / "web archive")
    written_df = write_warc(
        pages_df.withColumn("record", lit(1)), archive_dir, CAPTURED_AT, file_bytes=1000
    )
    records = read_warc(spark, archive_dir).collect()
    assert {row.file for row in records} == {row.file for row in written_df.collect()}
    assert written_df.count() > 2 and all(row.intact for row in records)
    actual = [
        (None if row.url in row.record_id else row.url, row.block) for row in records
    ]
    assert_same_rows(actual, [(url, (html or "").encode()) for _, url, html in rows])


def test_audit_locates_every_corruption_type(spark, tmp_path):
    records = [record(i) for i in range(20)]
    a, b, c, d = records[:4]
    primary = archive(
        tmp_path / "primary",
        **dict.fromkeys(["same", "cut", "lost", "gap", "grown", "forged"], [a, b, c]),
        rot=records,
        ours=[flip_bit(a), flip_bit(b)],
    )
    replica = archive(
        tmp_path / "replica",
        same=[a, b, c],
        cut=[a, b[:50]],
        gap=[a, c],
        grown=[a, b, c, d],
        forged=[a, b, d],
        rot=[*records[:15], flip_bit(records[15]), *records[16:]],
        ours=[a, flip_bit(b, 200)],
    )
    findings_by_file = {
        "cut": {1: "replica_damaged", 2: "missing"},
        "lost": dict.fromkeys(range(3), "missing"),
        "gap": {1: "missing", 2: "moved"},
        "grown": {3: "extra"},
        "forged": {2: "altered"},
        "rot": {15: "replica_damaged"},
        "ours": {0: "primary_damaged", 1: "both_damaged"},
    }
    expected = [
        (f"{name}.warc.gz", sum(map(len, records[:i])), len(records[i]), finding)
        for name, file_findings in findings_by_file.items()
        for i, finding in file_findings.items()
    ]
    audit_df = audit_replicas(spark, primary, replica)
    assert_same_rows(audit_df.select("file", "offset", "length", "finding"), expected)
    assert audit_df.where("file = 'rot.warc.gz'").first().url == "http://example.org/15"


def test_diff_skips_matching_subtrees(spark, tmp_path):
    records = [record(i) for i in range(20)]
    tree = build_tree(spark, archive(tmp_path / "a", x=records), str(tmp_path / "tree"))
    corrupt_tree = build_tree(
        spark, archive(tmp_path / "b", x=[flip_bit(records[0]), *records[1:]])
    )
    # Copy the tree, keeping only the leaf nodes of its first byte range.
    leaf_partition = "level=record"
    pruned_dir = shutil.copytree(
        tree.folder, tmp_path / "pruned", ignore=lambda *_: [leaf_partition]
    )
    first_range_df = tree.level("record").where("offset < 256 * 1024").drop("level")
    first_range_df.write.parquet(str(pruned_dir / "nodes" / leaf_partition))
    diff_df = diff_merkle_trees(MerkleTree(spark, str(pruned_dir)), corrupt_tree)
    assert_same_rows(diff_df.select("offset", "finding"), [(0, "replica_damaged")])


def test_empty_archives_have_no_differences(spark, tmp_path):
    pages_df = create_literal_df(spark, [], "page_id bigint, url string, html string")
    assert write_warc(pages_df, str(tmp_path), CAPTURED_AT).count() == 0
    tree = build_tree(spark, str(tmp_path))
    assert len(tree.root()) == 64 and diff_merkle_trees(tree, tree).count() == 0


def test_replicate_preserves_file_names_and_contents(spark, tmp_path):
    (tmp_path / "old archive").mkdir()
    archive(tmp_path / "old archive" / "50% done", first=[record(1), record(2)])
    copied_df = replicate(spark, str(tmp_path / "old archive"), str(tmp_path / "copy"))
    assert_same_rows(copied_df, [("50% done/first.warc.gz",)])
    assert (tmp_path / "copy/50% done/first.warc.gz").read_bytes() == record(
        1
    ) + record(2)


def test_sample_audit_matches_bytewise_comparison(spark, tmp_path, failing_executors):
    def corrupt_chunk(chunk: bytes) -> bytes:
        return bytes(
            byte ^ (offset % 20_011 == 300) for offset, byte in enumerate(chunk)
        )

    findings_df = archive_and_audit(
        spark, get_sample_data_dir("sf0.01"), str(tmp_path), in_transit=corrupt_chunk
    )
    mismatches = set()
    for path in (tmp_path / "primary").glob("*.warc.gz"):
        primary = path.read_bytes()
        replica = (tmp_path / "replica" / path.name).read_bytes()
        start = 0
        while start < len(primary):
            decompressor = zlib.decompressobj(wbits=31)
            decompressor.decompress(primary[start:])
            stop = len(primary) - len(decompressor.unused_data)
            if primary[start:stop] != replica[start:stop]:
                mismatches.add((path.name, start, stop - start))
            start = stop
    assert mismatches
    assert_same_rows(findings_df.select("file", "offset", "length"), mismatches)
