"""Measure the re-identification risk of postings using k-anonymity over quasi-identifiers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, when

from martkit.jobs.common import SALARY_COLUMN
from martkit.operators.joins import lookup_join, union_all
from martkit.operators.metrics import Grain, cube
from martkit.plans.lineage import materialise
from martkit.plans.skew import find_hot_keys
from martkit.session import get_shuffle_partitions
from martkit.sources.schemas import create_literal_df
from martkit.sources.tables import TableStore
from martkit.sources.warehouse import read_table

QUASI_IDENTIFIERS = (
    "job_title_short",
    SALARY_COLUMN,
    "job_location",
    "job_posted_date",
)


def _aggregate_subsets(groups: DataFrame, subsets: Mapping[int, Grain]) -> DataFrame:
    """Return the ``group_size`` of every group for each column subset, labelled by subset ID.

    Unlike grouping sets, this leaves columns shared by all subsets unchanged, so ``groups`` is
    not shuffled again if it is already partitioned by such a column.
    """

    def grouping_key(column: str) -> Column:
        subset_ids = [
            subset_id for subset_id, subset in subsets.items() if column in subset
        ]
        if len(subset_ids) == len(subsets):
            return col(column)
        return when(col("subset").isin(subset_ids), col(column))

    columns = dict.fromkeys(column for subset in subsets.values() for column in subset)
    return (
        groups.withColumn("subset", explode(lit(list(subsets))))
        .groupBy("subset", *map(grouping_key, columns))
        .agg(F.sum("group_size").alias("group_size"))
        .select("subset", "group_size")
    )


def _aggregate_subsets_by_shared_column(
    groups: DataFrame, subsets: Mapping[int, Grain], column: str, row_count: int
) -> DataFrame:
    """Aggregate ``subsets`` that share ``column``, shuffling ``groups`` once by that column.

    A hot key would overload one task, so its rows are partitioned by each subset's full key.
    """
    # A task holds both a partial and a final aggregate per group, so halve the rows per task.
    num_partitions = 2 * get_shuffle_partitions(groups.sparkSession)
    hot_keys = find_hot_keys(groups, [column], row_count=row_count)
    if hot_keys is None:
        return _aggregate_subsets(groups.repartition(num_partitions, column), subsets)
    non_skewed = groups.where(~hot_keys.is_hot).repartition(num_partitions, column)
    return _aggregate_subsets(non_skewed, subsets).union(
        _aggregate_subsets(groups.where(hot_keys.is_hot), subsets)
    )


def measure_k_anonymity_by_subset(
    groups: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Measure k-anonymity for every non-empty subset of ``columns``.

    ``groups`` must be materialised, with one row and its ``group_size`` per combination of values
    across all columns. Coarser groups are rolled up from these rows. Subsets that end in the same
    column share a shuffle, so high-cardinality columns should come last.
    """
    subsets = cube(columns)[:-1]
    group_size = col("group_size")
    row_count = groups.count()

    def subsets_ending_in(*last_columns: str) -> dict[int, Grain]:
        coarser_subsets = enumerate(subsets[1:], 1)
        return {
            subset_id: subset
            for subset_id, subset in coarser_subsets
            if subset[-1] in last_columns
        }

    size_dfs = [groups.select(lit(0).alias("subset"), group_size)]
    size_dfs += [
        _aggregate_subsets_by_shared_column(
            groups, subsets_ending_in(column), column, row_count
        )
        for column in columns[2:]
    ]
    # Subsets of the first two columns are too few and too coarse to benefit from a shared shuffle.
    if remaining_subsets := subsets_ending_in(*columns[:2]):
        size_dfs.append(_aggregate_subsets(groups, remaining_subsets))
    # Placeholder rows with a null size keep every subset in the report even if there are no groups.
    placeholders = create_literal_df(
        groups.sparkSession, [(n,) for n in range(len(subsets))], "subset int"
    )
    subset_names = lit([",".join(subset) for subset in subsets])
    return (
        union_all([*size_dfs, placeholders])
        .groupBy("subset")
        .agg(
            subset_names[col("subset")].alias("column_set"),
            count(group_size).alias("group_count"),
            F.min(group_size).alias("smallest_group"),
            count_if(group_size == 1).alias("unique_rows"),
            F.sum(when(group_size < k, group_size).otherwise(0)).alias("exposed_rows"),
        )
        .drop("subset")
    )


def reidentification_risk(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, k: int = 5
) -> DataFrame:
    """Measure re-identification risk for each combination of title, salary, location and date.

    A posting is exposed if fewer than ``k`` postings share its values. Postings exposed by the
    combination of all four columns are written to a table with their group size.
    """
    postings = read_table(spark, data_dir, "job_postings_fact")
    groups = materialise(
        postings.groupBy(*QUASI_IDENTIFIERS).agg(count("*").alias("group_size"))
    )
    small_groups = groups.where(col("group_size") < k)
    exposed = lookup_join(
        postings, small_groups, QUASI_IDENTIFIERS, "inner", spread_by="job_id"
    )
    TableStore(spark, out_dir).table("exposed_postings").overwrite(
        exposed["job_id", "group_size"]
    )
    return measure_k_anonymity_by_subset(groups, QUASI_IDENTIFIERS, k)
