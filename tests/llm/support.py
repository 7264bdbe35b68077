"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martkit.sources.schemas import create_literal_df
from martkit.sources.warehouse import table_path
from tests.support import get_sample_data_dir

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    *(
        "variant",
        "name",
        "start",
        "length",
        "ids",
        "kept",
        "n_words",
        "spans",
        "digest",
    ),
    *(
        "class_id",
        "item_id",
        "tokens",
        "sequence_id",
        "_listed_doc_id",
        "_spans",
        "a.b",
    ),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, with little overlap between seeds."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu an er in or el".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def make_edge_case_documents() -> list[Document]:
    """Return documents with nulls, blanks, unusual characters, long text and duplicate IDs/text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (
            5,
            "naïve café 東京 😀 a\u00a0b c\u2003 d \x1c e\x00f İ ǆ \ufeff <|endoftext|> it's",
        ),
        (6, generate_text(6, 60_000)),
        (7, generate_text(7, 80)),
        (7, generate_text(7, 80)),
        (7, generate_text(8, 80)),
        (9, generate_text(7, 80)),
        (None, generate_text(7, 80)),
        (None, generate_text(10, 70)),
        (None, None),
        (-(2**63), "word " * 300),
        (2**63 - 1, "word " * 40),
    ]


def load_sample_documents(scale_factor: str = "sf0.01") -> list[Document]:
    """Load a sample corpus as (doc_id, text) tuples."""
    table = pq.read_table(
        table_path(get_sample_data_dir(scale_factor), "documents"),
        columns=["doc_id", "text"],
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns that collide with internal operator names."""
    documents_df = create_literal_df(
        spark, rows, "doc_id bigint, text string"
    ).repartition(num_partitions)
    return documents_df.select(
        "*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
