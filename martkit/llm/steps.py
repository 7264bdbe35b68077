"""Checkpoint the steps of a long job to truncate lineage and free shuffle disk space."""

from pyspark.sql import DataFrame

from martkit.plans.lineage import materialise
from martkit.session import session_settings

_CHECKPOINT_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and let Spark clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _CHECKPOINT_CONF):
        return materialise(df)
