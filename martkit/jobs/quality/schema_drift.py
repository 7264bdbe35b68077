"""Schema drift detection for the job boards' JSON payloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_entries,
    map_filter,
    to_date,
    transform_values,
    zeroifnull,
)

from martkit.functions.columns import first_matching_label, all_not_null
from martkit.functions.documents import json_type, with_parsed_json
from martkit.jobs.common import read_payloads
from martkit.operators.joins import union_all
from martkit.plans.lineage import materialise

_SOURCE_DAY_KEY = ["source_name", "extract_date"]
_FIELD_KEY = ["field_name", "json_type"]
_MAP_ENTRY_SCHEMA = "struct<key: string, value: string>"


def count_fields(payloads: DataFrame) -> DataFrame:
    """Count the JSON objects that contain each field, per source and day.

    The row with a null field name holds the total object count.
    """
    parsed_payloads = with_parsed_json(payloads, "raw_payload", "payload").where(
        all_not_null("payload")
    )
    field_types = transform_values("payload", lambda _, value: json_type(value))
    fields = map_entries(
        map_filter(field_types, lambda _, field_type: isnotnull(field_type))
    )
    return (
        parsed_payloads.withColumn("extract_date", to_date("extracted_at"))
        .select(
            *_SOURCE_DAY_KEY,
            inline(array_append(fields, lit(None).cast(_MAP_ENTRY_SCHEMA))).alias(
                *_FIELD_KEY
            ),
        )
        .groupBy(*_SOURCE_DAY_KEY, *_FIELD_KEY)
        .count()
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each job board's JSON fields and types by day, flagging added and dropped fields.

    Each day is compared with the board's most recent earlier day that had valid objects. A null
    value counts as absent, and a type change is reported as one dropped and one added field.
    """
    field_counts = materialise(count_fields(read_payloads(spark, data_dir, "json")))
    # Each window partition holds only one row per day.
    source_window = Window.partitionBy("source_name").orderBy("extract_date")
    daily_totals = field_counts.where("field_name IS NULL").select(
        *_SOURCE_DAY_KEY,
        col("count").alias("object_count"),
        isnull(lag("extract_date").over(source_window)).alias("is_first"),
        lead("extract_date").over(source_window).alias("next_date"),
    )
    observed_fields = field_counts.where(all_not_null("field_name"))
    expected_fields = observed_fields.join(daily_totals, _SOURCE_DAY_KEY).selectExpr(
        "source_name", "next_date AS extract_date", *_FIELD_KEY, "true AS known"
    )
    drift_rules = {
        "baseline": col("is_first"),
        "added": isnull("known"),
        "dropped": col("field_count") == 0,
    }
    return (
        union_all([observed_fields, expected_fields])
        .groupBy(*_SOURCE_DAY_KEY, *_FIELD_KEY)
        .agg(
            F.max(zeroifnull("count")).alias("field_count"),
            F.max("known").alias("known"),
        )
        .join(daily_totals, _SOURCE_DAY_KEY)
        .withColumn("drift", first_matching_label(drift_rules, "unchanged"))
        .select(*_SOURCE_DAY_KEY, *_FIELD_KEY, "object_count", "field_count", "drift")
    )
