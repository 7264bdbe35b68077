"""Data Vault model of the postings feed: job and location hubs, their link and a job satellite."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, to_date, zeroifnull

from martkit.functions.columns import all_not_null
from martkit.jobs.common import ARRIVAL_ORDER, SALARY_COLUMN
from martkit.operators.dedup import keep_first, keep_last
from martkit.operators.dimensions import hash_key, build_satellite
from martkit.operators.merge import append_missing
from martkit.plans.lineage import materialise
from martkit.session import run_concurrently
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table

_SATELLITE_COLUMNS = ("job_title_short", SALARY_COLUMN, "job_work_from_home")
_LINEAGE_COLUMNS = ("load_date", "record_source")


@dataclass(frozen=True)
class JobVault:
    """The four Data Vault tables in ``store``. Loads are idempotent."""

    store: TableStore

    def load(self, feed: DataFrame) -> None:
        """Load the latest record for each job and load date."""
        with_lineage = feed.withColumns(
            {"load_date": to_date("load_timestamp"), "record_source": col("job_source")}
        )
        value_columns = ["record_source", "job_location", *_SATELLITE_COLUMNS]
        daily_records = materialise(
            keep_last(
                with_lineage, ["job_id", "load_date"], ARRIVAL_ORDER, value_columns
            )
        )
        records_with_location = daily_records.where(all_not_null("job_location"))
        job_keys = {"job_key": ["job_id"]}
        location_keys = {"location_key": ["job_location"]}
        link_keys = {
            "link_key": ["job_id", "job_location"],
            **job_keys,
            **location_keys,
        }
        run_concurrently(
            self.store.spark,
            lambda: self._add_new("hub_job", daily_records, job_keys),
            lambda: self._add_new("hub_location", records_with_location, location_keys),
            lambda: self._add_new(
                "link_job_location", records_with_location, link_keys
            ),
            lambda: self._version_details(daily_records),
        )

    def current_view(self) -> DataFrame:
        """Return each job with its current satellite attributes and its link and version counts."""
        satellite = self.store.table("sat_job_details").read()
        links = self.store.table("link_job_location").read()
        hub = (
            self.store.table("hub_job")
            .read()
            .withColumnRenamed("load_date", "hub_load_date")
        )
        current_versions = satellite.where("is_current").withColumnRenamed(
            "load_date", "version_load_date"
        )
        version_counts = satellite.groupBy("job_key").agg(
            count("*").alias("satellite_versions")
        )
        link_counts = links.groupBy("job_key").agg(count("*").alias("location_links"))
        return (
            hub.join(current_versions, "job_key")
            .join(version_counts, "job_key")
            .join(link_counts, "job_key", "left")
            .select(
                "job_id",
                "job_key",
                "hub_load_date",
                "record_source",
                zeroifnull("location_links").alias("location_links"),
                "satellite_versions",
                "version_load_date",
                *_SATELLITE_COLUMNS,
            )
        )

    def _add_new(
        self, table_name: str, records: DataFrame, keys: dict[str, list[str]]
    ) -> None:
        """Append rows for new business keys to a hub or link table.

        ``keys`` maps each hash key to its business key columns. The first entry is the primary key.
        """
        primary_key, business_key = next(iter(keys.items()))
        first_seen = keep_first(
            records, business_key, ["load_date", "job_id"], _LINEAGE_COLUMNS
        )
        keyed_records = first_seen.select(
            *(hash_key(columns).alias(key) for key, columns in keys.items()), "*"
        )
        append_missing(self.store.table(table_name), keyed_records, [primary_key])

    def _version_details(self, records: DataFrame) -> None:
        table = self.store.table("sat_job_details")
        keyed_records = records.withColumn("job_key", hash_key(["job_id"]))
        existing_satellite = table.read() if table.exists() else None
        table.overwrite(
            build_satellite(
                keyed_records, existing_satellite, "job_key", _SATELLITE_COLUMNS
            )
        )


def data_vault_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the feed into the Data Vault and return its current view, one row per job."""
    vault = JobVault(TableStore(spark, out_dir))
    vault.load(read_table(spark, data_dir, "job_postings_feed"))
    return vault.current_view()
