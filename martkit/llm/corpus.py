"""Corpus table schemas and helpers for identifying and filtering documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, lit, sha2, substring, unhex

from martkit.functions.columns import all_of
from martkit.sources.warehouse import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read 'documents', 'benchmark', 'labels' or 'pages' with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, the two columns that operators read."""
    return documents.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))


def text_digest() -> Column:
    """Return the first 128 bits of the text's SHA-256, enough to make collisions negligible."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def variant() -> Column:
    """Return a hash that distinguishes different texts with the same ``doc_id``."""
    return F.hash(text_or_empty())


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def filter_by_keys(
    documents: DataFrame, keys_df: DataFrame, keys: Mapping[str, Column], how: str
) -> DataFrame:
    """Keep ('left_semi') or drop ('left_anti') the documents that match a row of ``keys_df``.

    ``keys`` maps each join key in ``keys_df`` to an expression on documents. The join is null-safe.
    """
    aliases = {key: unique_column_name(documents, f"_listed_{key}") for key in keys}
    keys_df = keys_df.select(*(col(key).alias(alias) for key, alias in aliases.items()))
    return documents.join(
        keys_df, all_of(equal_null(keys[key], aliases[key]) for key in keys), how
    )
