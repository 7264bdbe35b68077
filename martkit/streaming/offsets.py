"""Consumer offset tracking for a partitioned log with ``partition_id`` and ``log_offset`` columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

NO_COMMITTED_OFFSET = -1

# A consumer signals its producers to pause while the backlog exceeds this many batches.
MAX_BACKLOG_BATCHES = 2


def get_committed_offsets(log_df: DataFrame, is_processed: Column) -> DataFrame:
    """Return each partition's ``committed_offset``, the maximum offset of its processed rows."""
    max_offset = F.max(when(is_processed, col("log_offset")))
    return log_df.groupBy("partition_id").agg(
        coalesce(max_offset, lit(NO_COMMITTED_OFFSET)).alias("committed_offset")
    )


def filter_unread(log_df: DataFrame, committed_df: DataFrame) -> DataFrame:
    """Return the rows after the committed offsets. A partition without one is read in full."""
    is_unread = col("log_offset") > coalesce(
        "committed_offset", lit(NO_COMMITTED_OFFSET)
    )
    return (
        log_df.join(committed_df, "partition_id", "left")
        .where(is_unread)
        .select(*log_df.columns)
    )


def advance(committed_df: DataFrame, processed_df: DataFrame) -> DataFrame:
    """Advance the committed offsets to cover ``processed_df``. Offsets never decrease."""
    offsets_df = committed_df.unionByName(
        get_committed_offsets(processed_df, lit(True))
    )
    return offsets_df.groupBy("partition_id").agg(
        F.max("committed_offset").alias("committed_offset")
    )


def backpressure_signal(backlog: int, batch_limit: int) -> str:
    """Return 'PAUSE' while the backlog exceeds twice the batch limit, else 'CONTINUE'."""
    return "PAUSE" if backlog > MAX_BACKLOG_BATCHES * batch_limit else "CONTINUE"
