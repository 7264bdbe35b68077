"""Track delivery to a downstream service and retry only unacknowledged rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from martkit.operators.merge import insert_ignore, upsert
from martkit.plans.lineage import materialise
from martkit.sources.tables import Table

PENDING = "pending"
SYNCED = "synced"
FAILED = "es_failed"

# Sends rows to the service and returns them with a Boolean ``acknowledged`` column. Spark may
# retry a task, so the service must handle duplicate deliveries idempotently.
Sender = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class SyncTracker:
    """Tracks the ``sync_status`` and number of ``attempts`` for each value of ``key``."""

    statuses: Table
    delivered: Table
    key: str

    def sync(self, df: DataFrame, is_ready: Column, send: Sender) -> None:
        """Register new rows as pending, and send unsynced rows that match ``is_ready``."""
        initial_statuses = df.select(self.key).withColumns(
            {"sync_status": lit(PENDING), "attempts": lit(0)}
        )
        table_exists = self.statuses.exists()
        statuses = (
            insert_ignore(self.statuses.read(), initial_statuses, [self.key])
            if table_exists
            else initial_statuses
        )
        rows_to_send = df.where(is_ready).join(
            statuses.where(col("sync_status") != SYNCED), self.key
        )
        # Materialise the responses so that reading them twice does not resend the rows.
        responses = materialise(send(rows_to_send))
        self.delivered.append(responses.where("acknowledged").select(*df.columns))
        status_updates = responses.withColumns(
            {
                "sync_status": when(col("acknowledged"), SYNCED).otherwise(FAILED),
                "attempts": col("attempts") + 1,
            }
        )
        self.statuses.overwrite(upsert(statuses, status_updates, [self.key]))

    def retry_set(self) -> DataFrame:
        """Return the status records of pending and failed rows."""
        return self.statuses.read().where(col("sync_status") != SYNCED)
