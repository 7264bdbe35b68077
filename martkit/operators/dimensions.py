"""Key generation and table builders for dimensional models, data vaults and graphs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    concat,
    isnull,
    lead,
    lit,
    sha2,
    to_json,
    xxhash64,
)

from martkit.functions.columns import ColumnOrName, to_column
from martkit.operators.history import drop_consecutive_duplicates
from martkit.operators.merge import upsert
from martkit.operators.ordered import OrderedGroups


def _serialize_natural_key(columns: Sequence[str]) -> Column:
    """Serialize a key as JSON so that nulls, empty strings and embedded delimiters are unambiguous."""
    return to_json(array(*(col(name).cast("string") for name in columns)))


def surrogate_key(columns: Sequence[str]) -> Column:
    """Return a deterministic bigint hash of the natural key.

    Fact tables can derive their keys without a join, and keys stay stable across loads. Hash
    collisions are very rare but possible, so check a dimension for uniqueness before publishing it.
    """
    return xxhash64(_serialize_natural_key(columns))


def hash_key(columns: Sequence[str]) -> Column:
    """Return a SHA-256 key, for tables so large that 64-bit keys would collide."""
    return sha2(_serialize_natural_key(columns), 256)


@dataclass(frozen=True)
class Dimension:
    """A dimension with one row and surrogate ``key`` per distinct combination of ``attributes``.

    With a few flags as attributes this is a junk dimension.
    """

    key: str
    attributes: Sequence[str]

    def key_column(self) -> Column:
        """Return the surrogate key expression for rows of the denormalised table."""
        return surrogate_key(self.attributes).alias(self.key)

    def members(self, df: DataFrame) -> DataFrame:
        """Return the distinct dimension rows referenced by ``df``."""
        return df.select(*self.attributes).distinct().select(self.key_column(), "*")


def build_satellite(
    incoming_df: DataFrame,
    existing_df: DataFrame | None,
    key: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Build a satellite by merging ``incoming_df``, one row per key and ``load_date``, into ``existing_df``.

    Each change in ``attributes`` starts a new version, with ``load_end_date`` and ``is_current``.
    """
    columns = [key, "load_date", *attributes]
    states = incoming_df.select(*columns)
    if existing_df is not None:
        states = upsert(existing_df.select(*columns), states, [key, "load_date"])
    # With one row per key and day, no group is large enough to need splitting.
    versions = drop_consecutive_duplicates(
        states, OrderedGroups([key], ["load_date"]), attributes
    )
    end_date = lead("load_date").over(Window.partitionBy(key).orderBy("load_date"))
    return versions.withColumns(
        {"load_end_date": end_date, "is_current": isnull(end_date)}
    )


def node_name(node_type: str, identifier: ColumnOrName) -> Column:
    """Return a graph node name such as ``job:17``, or null if ``identifier`` is null."""
    return concat(lit(f"{node_type}:"), to_column(identifier).cast("string"))


def to_triples(
    df: DataFrame, subject: Column, properties: Sequence[ColumnOrName]
) -> DataFrame:
    """Unpivot to ``subject``, ``predicate`` (the property name) and non-null ``object_value``."""
    wide_df = df.select(subject.alias("subject"), *properties)
    string_df = wide_df.select(*(col(name).cast("string") for name in wide_df.columns))
    return string_df.unpivot("subject", None, "predicate", "object_value").dropna()
