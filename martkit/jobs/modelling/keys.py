"""Surrogate keys for postings, whose job IDs may collide across job boards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martkit.functions.dates import timestamp_ntz_literal
from martkit.operators.key_map import KeyMap
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import POSTING_COLUMNS, read_table

NATURAL_KEY = ("job_id", "job_source")


def get_posting_key_map(store: TableStore) -> KeyMap:
    """Return the key map from a job's ID and source to its ``job_posting_pk``."""
    return KeyMap(store.table("posting_key_map"), NATURAL_KEY, "job_posting_pk")


def load_with_surrogate_keys(
    store: TableStore, postings: DataFrame, id_column: str, load_no: int
) -> DataFrame:
    """Add a load's new natural keys to the key map and write its rows with surrogate keys."""
    key_map = get_posting_key_map(store)
    key_map.extend(postings, load_no)
    columns = dict.fromkeys(
        [*NATURAL_KEY, id_column, *POSTING_COLUMNS, "load_timestamp"]
    )
    keyed_postings = key_map.attach(
        postings.select(*columns), spread_by=id_column
    ).select(key_map.key, *columns)
    return store.table(f"keyed_postings/load_{load_no}").overwrite(keyed_postings)


def posting_key_map(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    reload_at: datetime = datetime(2024, 3, 1),
) -> DataFrame:
    """Assign compact surrogate keys to the postings from all sources and return the key map.

    Keys are stable across reloads. Three loads run in order: the fact table, the feed before
    ``reload_at``, and the full feed.
    """
    store = TableStore(spark, out_dir)
    feed = read_table(spark, data_dir, "job_postings_feed")
    loads = [
        (read_table(spark, data_dir, "job_postings_fact"), "job_id"),
        (
            feed.where(col("load_timestamp") < timestamp_ntz_literal(reload_at)),
            "feed_id",
        ),
        (feed, "feed_id"),
    ]
    for load_no, (postings, id_column) in enumerate(loads, 1):
        load_with_surrogate_keys(store, postings, id_column, load_no)
    return get_posting_key_map(store).table.read()
