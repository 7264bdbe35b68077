"""Equi-joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    equal_null,
    explode,
    isnotnull,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
)

from martkit.functions.columns import all_of, is_true
from martkit.plans.skew import HotKeys, find_hot_keys
from martkit.session import get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
SALT_COLUMN = "_salt"

_MAX_SALTS = 1024
# Join types that never return unmatched rows from the right side.
_LEFT_DRIVEN_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread_by: str | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table using null-safe equality on ``keys``.

    Use this to join an aggregate back to its source rows. A plain join would reuse the aggregate's
    partitioning, and adaptive query execution can only split a skewed partition if both sides are
    shuffled for the join itself. Null-safe keys force that shuffle. A small lookup is still broadcast.

    For data known to be skewed, pass a row id column as ``spread_by``. Hot keys are then detected
    and salted, which replicates only their lookup rows instead of a whole partition. Pass ``hot``
    to reuse hot keys that have already been detected.
    """
    if not keys:
        raise ValueError("a lookup needs at least one key")
    if how not in _LEFT_DRIVEN_JOIN_TYPES:
        raise ValueError(f"a lookup cannot be a {how} join")
    if spread_by and (hot := hot or find_hot_keys(df, keys)):
        return lookup_join(
            *add_salt(df, lookup_df, hot, spread_by), [*keys, SALT_COLUMN], how
        ).drop(SALT_COLUMN)
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = all_of(equal_null(key, alias) for key, alias in aliases.items())
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its estimated size is at most ``max_bytes``.

    Use this for derived tables, whose size Spark only learns after shuffling the other side.
    """
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df`` so that neither side of the join is broadcast.

    Use this in iterative algorithms. Spark collects a broadcast table to the driver for every
    join, so individually small tables can add up to many times the input size in driver memory.
    """
    return df.hint("merge")


def get_salt_count(spark: SparkSession) -> int:
    """Return the number of salts needed to spread a hot key evenly across shuffle partitions."""
    return min(_MAX_SALTS, 4 * get_shuffle_partitions(spark))


def add_salt(
    left: DataFrame, right: DataFrame, hot: HotKeys | None, spread_by: str
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT_COLUMN`` to both sides of a join, for use as an extra join key.

    For hot keys, ``left`` rows are salted by the hash of ``spread_by``, and ``right`` rows are
    replicated once per salt. All other keys get a salt of 0.
    """
    if hot is None:
        return left.withColumn(SALT_COLUMN, lit(0)), right.withColumn(
            SALT_COLUMN, lit(0)
        )
    salt_count = when(hot.is_hot, get_salt_count(left.sparkSession)).otherwise(1)
    return (
        left.withColumn(SALT_COLUMN, pmod(F.hash(spread_by), salt_count)),
        right.withColumn(SALT_COLUMN, explode(sequence(lit(0), salt_count - 1))),
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot: HotKeys | None,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, salting hot keys to spread them across tasks.

    Use this when ``hot`` can be computed from a table that is cheaper to scan than ``left``.
    """
    if how not in _LEFT_DRIVEN_JOIN_TYPES:
        raise ValueError(f"a salted {how} join would repeat unmatched rows")
    left, right = add_salt(left, right, hot, spread_by)
    return left.join(right, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def relational_divide(
    links: DataFrame, entity: str, item: str, required_items: Sequence
) -> DataFrame:
    """Return the entities linked to all ``required_items`` (relational division)."""
    has_all_items = all_of(bool_or(col(item) == value) for value in required_items)
    return (
        links.where(col(item).isin(*required_items))
        .groupBy(entity)
        .agg(has_all_items.alias("_complete"))
        .where("_complete")
        .select(entity)
    )


def polymorphic_join(
    df: DataFrame,
    type_column: str,
    id_column: str,
    targets: Mapping[str, DataFrame],
    spread_by: str,
) -> DataFrame:
    """Join on a polymorphic foreign key, where ``type_column`` names the table ``id_column`` references.

    Every target must be keyed by ``id_column``. The result adds the targets' other columns and a
    ``resolved`` flag indicating whether the id exists in the referenced table. Rows that cannot
    match bypass the join, and hot keys are salted using the row id column ``spread_by``.
    """
    lookup_df = union_all(
        [
            target.withColumns({type_column: lit(target_type), "resolved": lit(True)})
            for target_type, target in targets.items()
        ]
    )
    join_keys = [type_column, id_column]
    can_match = is_true(col(type_column).isin(*targets)) & isnotnull(id_column)
    joined = lookup_join(df.where(can_match), lookup_df, join_keys, spread_by=spread_by)
    return union_all([joined, df.where(~can_match)]).fillna({"resolved": False})


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    result, *remaining_dfs = dfs
    for df in remaining_dfs:
        result = result.unionByName(df, allowMissingColumns=True)
    return result


def union_with_label(label_column: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` that identifies each row's source."""
    return union_all(
        [df.select(lit(label).alias(label_column), "*") for label, df in dfs.items()]
    )


def overall(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery for use in other expressions."""
    return df.agg(aggregate.alias("_overall")).scalar()
