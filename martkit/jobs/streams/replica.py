"""Replication of the postings table from a change data capture (CDC) stream."""

from pyspark.sql import DataFrame, SparkSession

from martkit.jobs.common import POSTING_COLUMNS_WITH_ID
from martkit.operators.changelog import ChangeLog
from martkit.operators.merge import KeyedTable, partition_by_id_range
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import POSTING_COLUMNS, SCHEMAS
from martkit.streaming.running import StreamingFlow, run_available_now
from martkit.streaming.sinks import for_each_batch
from martkit.streaming.sources import FILES_PER_BATCH, json_stream

_REPLICA_COLUMNS = (*POSTING_COLUMNS_WITH_ID, "change_id", "changed_at")


def _to_change_log(entries: DataFrame) -> ChangeLog:
    return ChangeLog(entries, ["job_id"], POSTING_COLUMNS)


def apply_changes(changes: DataFrame, table: KeyedTable) -> StreamingFlow:
    """Upsert the latest change for each job, tolerating late and duplicate changes.

    Deletes are kept as tombstones so that an older change cannot restore a deleted job.
    """

    def write_batch(batch: DataFrame, _: int) -> None:
        table.merge(
            batch,
            lambda existing, updates: _to_change_log(
                existing.unionByName(updates)
            ).last_entries(),
        )

    return for_each_batch(
        changes.select(*_REPLICA_COLUMNS, "operation_type"), table, write_batch
    )


def replicate_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    max_files: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply new CDC messages to the postings replica and return its non-deleted rows.

    ``data_dir`` contains JSON Lines files with one change log entry per line. Each run reads only
    the files that have arrived since the previous run.
    """
    options = {
        "path": data_dir,
        "maxFilesPerTrigger": max_files,
        "recursiveFileLookup": True,
    }
    changes = json_stream(spark, "text", options, SCHEMAS["job_change_log"])
    table = KeyedTable(
        TableStore(spark, out_dir), "postings_replica", partition_by_id_range("job_id")
    )
    run_available_now(spark, [apply_changes(changes, table)])
    latest_changes = _to_change_log(table.read())
    return latest_changes.entries.where(~latest_changes.is_delete).select(
        *_REPLICA_COLUMNS
    )
