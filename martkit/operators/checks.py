"""Data quality checks. Each check counts its failing rows and passes when the count is zero."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)

from martkit.errors import DataQualityError
from martkit.functions.columns import first_matching_label, all_not_null
from martkit.functions.documents import to_json_object
from martkit.operators.dedup import find_duplicates
from martkit.operators.joins import lookup_join, union_all
from martkit.sources.tables import Table


@dataclass(frozen=True)
class ConditionCheck:
    """Check that every row satisfies ``condition``. As in a SQL check constraint, null passes."""

    condition: Column

    def failing_rows(self, df: DataFrame) -> DataFrame:
        return df.where(~self.condition)


@dataclass(frozen=True)
class UniqueCheck:
    """Check that ``columns`` form a unique key. Each extra row for a key counts as one failure."""

    columns: Sequence[str]

    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return all rows with a duplicate key, since there is no way to tell which is correct."""
        return lookup_join(
            df, find_duplicates(df, self.columns), self.columns, "left_semi"
        )

    def failures(self, df: DataFrame) -> DataFrame:
        duplicate_count = zeroifnull(F.sum(col("record_count") - 1))
        return find_duplicates(df, self.columns).agg(
            duplicate_count.alias("failing_rows")
        )


@dataclass(frozen=True)
class ForeignKeyCheck:
    """Check that every non-null value of ``column`` exists in the same column of ``parent``."""

    column: str
    parent: DataFrame

    def failing_rows(self, df: DataFrame) -> DataFrame:
        parent_keys = self.parent.select(self.column)
        orphans = df.where(all_not_null(self.column)).join(
            parent_keys, self.column, "left_anti"
        )
        return orphans.select(*df.columns)

    def failures(self, df: DataFrame) -> DataFrame:
        orphans = self.failing_rows(df.groupBy(self.column).count())
        return orphans.agg(zeroifnull(F.sum("count")).alias("failing_rows"))


Check = ConditionCheck | UniqueCheck | ForeignKeyCheck


def not_null(column: str) -> ConditionCheck:
    """Require a non-null value in every row."""
    return ConditionCheck(isnotnull(column))


def accepted_values(column: str, values: Sequence) -> ConditionCheck:
    """Allow only the listed values."""
    return ConditionCheck(col(column).isin(*values))


def in_range(column: str, min_value: float, max_value: float) -> ConditionCheck:
    """Allow only values from ``min_value`` to ``max_value`` inclusive."""
    return ConditionCheck(col(column).between(min_value, max_value))


def exactly_one_of(columns: Sequence[str]) -> ConditionCheck:
    """Require exactly one of ``columns`` to be non-null."""
    return ConditionCheck(sum(isnotnull(column).cast("int") for column in columns) == 1)


def run_checks(df: DataFrame, checks: Mapping[str, Check]) -> DataFrame:
    """Return ``check_name``, ``failing_rows`` and ``passed`` for every check.

    All row-level conditions are evaluated in a single scan.
    """
    conditions = {
        name: check
        for name, check in checks.items()
        if isinstance(check, ConditionCheck)
    }
    results = [
        check.failures(df).select(lit(name).alias("check_name"), "failing_rows")
        for name, check in checks.items()
        if name not in conditions
    ]
    if conditions:
        counts = array(*(count_if(~check.condition) for check in conditions.values()))
        counts_df = df.agg(
            map_from_arrays(lit(list(conditions)), counts).alias("counts")
        )
        results.append(
            counts_df.select(explode("counts").alias("check_name", "failing_rows"))
        )
    return union_all(results).withColumn("passed", col("failing_rows") == 0)


def enforce_checks(df: DataFrame, checks: Mapping[str, Check]) -> None:
    """Run all checks and raise ``DataQualityError`` if any of them fails."""
    failed_checks = run_checks(df, checks).where("NOT passed").collect()
    if failed_checks:
        summary = ", ".join(
            f"{row.check_name} ({row.failing_rows} rows)" for row in failed_checks
        )
        raise DataQualityError(f"failed checks: {summary}")


def validate_and_publish(
    table: Table, df: DataFrame, checks: Mapping[str, Check]
) -> DataFrame:
    """Replace ``table`` with ``df`` only if the staged files pass all checks (write-audit-publish)."""
    staged = table.stage(df)
    staged_df = table.read(staged)
    enforce_checks(staged_df, checks)
    table.publish(staged)
    return staged_df


def violations(
    df: DataFrame, rules: Sequence[tuple[Column, ConditionCheck]], label_column: str
) -> DataFrame:
    """Return each row once per rule it violates, with the rule's label in ``label_column``."""
    labels = [when(~check.condition, label) for label, check in rules]
    return df.withColumn(label_column, explode(array(*labels))).where(
        isnotnull(label_column)
    )


def with_error_reason(
    df: DataFrame, error_conditions: Mapping[str, Column]
) -> DataFrame:
    """Add ``error_reason``: the name of the first true condition in ``error_conditions``, or null."""
    return df.withColumn("error_reason", first_matching_label(error_conditions))


def quarantine(
    validated_df: DataFrame,
    stage: str,
    id_columns: Sequence[str],
    record_columns: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``error_reason`` into accepted and rejected; each row goes to exactly one.

    Rejected rows contain ``id_columns``, the stage, the reason, and ``record_columns`` as JSON.
    """
    accepted_df = validated_df.where("error_reason IS NULL").drop("error_reason")
    rejected_df = validated_df.where("error_reason IS NOT NULL").select(
        *id_columns,
        lit(stage).alias("stage"),
        "error_reason",
        to_json_object(*record_columns).alias("rejected_json"),
    )
    return accepted_df, rejected_df
