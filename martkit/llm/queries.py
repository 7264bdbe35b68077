"""Queries that run each corpus operator with production settings on the tables in ``data_dir``."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr, length, sha2, size, transform

from martkit.llm import (
    decontamination,
    fixity,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secret_scan,
    source_divergence,
    substrings,
    suffix_dedup,
    token_alignment,
    token_files,
    token_links,
    warc,
)
from martkit.llm.byte_tokenizers import ByteLevelTokenizer, SentencePieceTokenizer
from martkit.llm.corpus import read_corpus_table
from martkit.llm.lexicon import ABUSIVE_WORDS, learn_abusive_words
from martkit.llm.randomness import load_or_fit_model
from martkit.llm.spans import format_spans
from martkit.llm.tokenizing import TOKEN_ID_DTYPE, Vocabulary, tokenizer_path
from martkit.sources.files import exists, create_scratch_folder
from martkit.sources.warehouse import table_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
EXPORT_TOKENIZER = "word_bpe_49k.json"
SENTENCEPIECE_TOKENIZER = "piece_bpe_32k.model"


def best_fit_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the placement of each piece."""
    vocabulary = Vocabulary.from_file(tokenizer_path(PACKING_TOKENIZER, tokenizer_dir))
    pieces = packing.split_documents(
        read_corpus_table(spark, data_dir, "documents"), vocabulary
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 13+ words that occur in an earlier document; hash the remaining text."""
    deduplicated = substrings.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def get_abusive_words(documents: DataFrame, data_dir: str) -> list[str]:
    """Return the built-in abusive words, plus those learned from ``labels`` if the table exists."""
    spark = documents.sparkSession
    if not exists(spark, table_path(data_dir, "labels")):
        return list(ABUSIVE_WORDS)
    labels = read_corpus_table(spark, data_dir, "labels")
    return [*ABUSIVE_WORDS, *learn_abusive_words(documents, labels)]


def quality_rules(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Apply the current quality policy and write the metrics ('ledger') and 'ablations' tables."""
    folder = folder or create_scratch_folder(spark)
    documents = read_corpus_table(spark, data_dir, "documents")
    metrics = quality.write_quality_metrics(
        documents, f"{folder}/ledger", get_abusive_words(documents, data_dir)
    )
    quality.ablations(metrics).write.parquet(f"{folder}/ablations")
    return quality.apply_policy(metrics).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        (~quality.BASE_POLICY.keeps()).alias("base_failed"),
        *("kept", "failures", "failed_rules", "policy_version"),
    )


def bit_packed_tokens(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Export all documents as bit-packed token shards, read them back and checksum the tokens."""
    folder = folder or create_scratch_folder(spark)
    vocabulary = Vocabulary.from_file(tokenizer_path(EXPORT_TOKENIZER, tokenizer_dir))
    documents = read_corpus_table(spark, data_dir, "documents")
    token_files.write_token_files(documents, vocabulary, folder)
    return token_files.read_token_files(spark, folder).select(
        "doc_id",
        "start",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("bigint").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licence and list all spans that resemble a licence template."""
    scanned = licenses.scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    spans = transform("matches", lambda match: match.withField("kind", match.license))
    return scanned.select(
        "doc_id",
        "license",
        "dice",
        size("matches").cast("bigint").alias("n_matches"),
        format_spans(spans).alias("spans"),
    )


def archive_and_audit(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    *,
    captured: datetime = datetime(2024, 3, 31),
    in_transit: Callable[[bytes], bytes] = bytes,
) -> DataFrame:
    """Archive all pages to 'primary', replicate to 'replica' and return the mismatched records."""
    folder = folder or create_scratch_folder(spark)
    primary = f"{folder}/primary"
    replica = f"{folder}/replica"
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), primary, captured)
    warc.replicate(spark, primary, replica, in_transit)
    return fixity.audit_replicas(spark, primary, replica)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, using each cluster's smallest id as its ``class_id``."""
    documents = read_corpus_table(spark, data_dir, "documents")
    clusters = near_duplicates.cluster_near_duplicates(documents)
    return clusters.select("doc_id", "class_id", "is_original")


def secret_findings(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Count and list each document's secrets, using a model fitted to the corpus's languages."""
    documents = read_corpus_table(spark, data_dir, "documents")
    findings = secret_scan.find_secrets(
        documents, load_or_fit_model(documents, model_path)
    )
    return _summarise_spans(findings, secret_scan.PATTERN_KINDS)


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data in each document."""
    findings = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _summarise_spans(findings, personal_data.PATTERN_KINDS)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with changed values."""
    documents = read_corpus_table(spark, data_dir, "documents")
    matches = decontamination.find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return decontamination.build_contamination_report(documents, matches)


def source_divergence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each source's divergence from same-language sources and its top ten overused terms."""
    return source_divergence.audit_sources(
        read_corpus_table(spark, data_dir, "documents")
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of 400-byte substrings repeated in the corpus; hash the remainder."""
    deduplicated = suffix_dedup.remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.selectExpr(
        *("doc_id", "n_bytes", "n_removed"),
        *("bigint(size(removed)) AS n_spans", "sha2(kept, 256) AS kept_sha256"),
    )


def cross_tokenizer_alignment(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score their links."""
    aligned = token_alignment.align_tokens(
        read_corpus_table(spark, data_dir, "documents"),
        ByteLevelTokenizer.from_file(tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)),
        SentencePieceTokenizer.from_file(
            tokenizer_path(SENTENCEPIECE_TOKENIZER, tokenizer_dir)
        ),
    )
    digest = expr("if(n_groups = 0, '', sha2(groups, 256))")
    scored = token_links.score_links(
        aligned.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def _summarise_spans(findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Count and hash the spans of the rule-based ``base_kinds``, and list the spans of all kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
