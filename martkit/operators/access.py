"""Row-level filtering and column masking driven by a grants table.

This controls what is served to a principal. It offers no protection against direct file access.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    inline,
    struct,
    when,
)

from martkit.operators.joins import lookup_join, overall

# A grant gives access to either all rows or those of one scope, such as a region or a tenant.
GRANT_SCHEMA = (
    "principal string, all_rows boolean, scope string, hidden_columns array<string>"
)


def apply_access_grants(
    df: DataFrame, grants: DataFrame, scope_column: str
) -> DataFrame:
    """Return each row once per ``principal`` with access to it; access is denied by default.

    A column hidden by any of a principal's grants is null in all of that principal's rows.
    """
    permissions = grants.groupBy("principal").agg(
        bool_or(col("all_rows").eqNullSafe(True)).alias("all_rows"),
        collect_set("scope").alias("scopes"),
        flatten(collect_set("hidden_columns")).alias("_hidden"),
    )
    reader = struct("principal", "_hidden")
    readers_by_scope = (
        permissions.where("NOT all_rows")
        .withColumn(scope_column, explode("scopes"))
        .groupBy(scope_column)
        .agg(collect_list(reader).alias("_readers"))
    )
    unrestricted_readers = overall(permissions.where("all_rows"), collect_list(reader))
    visible_df = (
        lookup_join(df, readers_by_scope, [scope_column])
        .withColumn(
            "_readers", concat(coalesce("_readers", array()), unrestricted_readers)
        )
        .select(*df.columns, inline("_readers"))
    )
    return visible_df.select(
        "principal",
        *(
            when(~array_contains("_hidden", name), col(name)).alias(name)
            for name in df.columns
        ),
    )
