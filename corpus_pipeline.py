"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last return the
``documents`` columns plus any extra input columns, regardless of their names. Text is never
truncated, and empty input produces empty output.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from martkit.llm import decontamination, near_duplicates, packing, quality, secret_scan
from martkit.llm.corpus import read_corpus_table
from martkit.llm.queries import PACKING_TOKENIZER, get_abusive_words
from martkit.llm.randomness import RandomnessModel, build_training_samples
from martkit.llm.tokenizing import Vocabulary, tokenizer_path
from martkit.sources import files


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty text."""
    metrics = quality.write_quality_metrics(
        docs, abusive_words=get_abusive_words(docs, sf_dir)
    )
    return quality.filter_by_policy(docs, metrics)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Null, empty and blank texts form one cluster. Null ids sort last, and identical rows are
    deduplicated.
    """
    return near_duplicates.keep_originals(
        docs, near_duplicates.cluster_near_duplicates(docs)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Rows with null or empty text are kept. Each row is checked on its own text, regardless of id.
    """
    matches = decontamination.find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.remove_contaminated(docs, matches)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and has a null ``n_chars``.
    """
    redacted_df = secret_scan.redact_secrets(
        docs, RandomnessModel.train(build_training_samples(docs))
    )
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a packed sequence.

    Null or empty text yields one chunk containing only the EOS token. Duplicate rows are packed
    separately.
    """
    chunks_df = packing.split_documents(
        docs, Vocabulary.from_file(tokenizer_path(PACKING_TOKENIZER))
    )
    return packing.pack_pieces(chunks_df).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output under ``out_dir``.

    Rerunning with the same ``out_dir`` resumes after the last completed stage.
    """
    out_dir = out_dir or files.create_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{out_dir}/{name}"
        if not files.exists(spark, path):
            staging_path = f"{out_dir}/_{name}-{uuid.uuid4().hex}"
            stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.move(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs
