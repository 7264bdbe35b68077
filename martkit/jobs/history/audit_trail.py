"""Column-level audit trail of posting changes and the actors who made them."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, equal_null, struct, when

from martkit.functions.numbers import pack_flags
from martkit.jobs.common import SALARY_COLUMN, read_change_log
from martkit.jobs.history.audits import HIGH_SALARY_THRESHOLD
from martkit.operators.changelog import ChangeLog
from martkit.operators.checks import exactly_one_of
from martkit.operators.ordered import OrderedGroups, lead, lag
from martkit.sources.tables import TableStore

logger = logging.getLogger(__name__)

# Maps each actor type to the column that holds the actor's ID.
ACTOR_KEYS = {"company": "company_id", "employee": "employee_id"}


def _pack_posting_flags(row_image: Column) -> Column:
    """Return a bitmask of whether a posting is remote (1), highly paid (2) and senior (4)."""
    is_senior = row_image["job_title_short"].ilike("%senior%")
    return pack_flags(
        row_image["job_work_from_home"],
        row_image[SALARY_COLUMN] > HIGH_SALARY_THRESHOLD,
        is_senior,
    )


def build_audit_trail(log: ChangeLog) -> DataFrame:
    """Return each distinct change with its ``before`` and ``after`` row images and their diff.

    An image is null if the posting did not exist at that point.
    """
    before, after = col("before"), col("after")
    actor_columns = [
        when(col("actor_type") == actor_type, col("actor_id")).alias(id_column)
        for actor_type, id_column in ACTOR_KEYS.items()
    ]
    after_image = when(~log.is_delete, struct(*log.values)).alias("after")
    changes = log.entries.select(
        "change_id", "job_id", "changed_at", *actor_columns, after_image
    ).distinct()
    windowed_changes = OrderedGroups.of(log.entries, log.keys, log.order).scan(
        changes,
        before=lag(after),
        salary_3_back=lag(after[SALARY_COLUMN], offset=3, default=0),
        next_changed_at=lead("changed_at"),
    )
    changed_columns = [
        when(~equal_null(before[name], after[name]), name) for name in log.values
    ]
    return windowed_changes.withColumns(
        {
            "changed_columns": array_compact(array(*changed_columns)),
            "toggled_flags": _pack_posting_flags(before).bitwiseXOR(
                _pack_posting_flags(after)
            ),
        }
    )


def posting_change_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the audit trail, plus a separate table of changes that lack exactly one actor."""
    store = TableStore(spark, out_dir)
    audit_df = store.table("posting_audit").overwrite(
        build_audit_trail(read_change_log(spark, data_dir))
    )
    single_actor_check = exactly_one_of(list(ACTOR_KEYS.values()))
    failures = single_actor_check.failing_rows(audit_df).select(
        "change_id", "job_id", "changed_at"
    )
    if count := store.table("unattributed_changes").overwrite(failures).count():
        logger.info("%d changes lack exactly one actor", count)
    return audit_df.select(
        *("change_id", "job_id", "changed_at", "changed_columns", "toggled_flags"),
        *("salary_3_back", "next_changed_at", *ACTOR_KEYS.values()),
        single_actor_check.condition.alias("attributed"),
    )
