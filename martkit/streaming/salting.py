"""Salt the hot keys of a stream to spread them across tasks.

State cannot move between partitions, so a key cannot be salted once the stream has started. Hot
keys are determined before the first run and stay fixed for the lifetime of the checkpoint.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, sequence, when, xxhash64

from martkit.functions.columns import ColumnOrName
from martkit.operators.joins import get_salt_count
from martkit.plans.skew import find_hot_key_hashes
from martkit.sources import files


@dataclass(frozen=True)
class SaltingConfig:
    """Use ``salts`` salt values for ``keys`` whose hash is in ``hot``, and one for all others."""

    keys: Sequence[str] = ()
    hot: Sequence[int] = ()
    salts: int = 1

    @classmethod
    def declared(cls, folder: str, df: DataFrame, keys: Sequence[str]) -> Self:
        """Load the config from ``folder``, creating it from the hot keys in ``df`` on the first run."""
        spark = df.sparkSession
        path = f"{folder}/hot_keys.json"
        if not files.exists(spark, path):
            config = cls(keys, find_hot_key_hashes(df, keys), get_salt_count(spark))
            files.make_folder(spark, folder)
            files.write_text_atomic(spark, path, json.dumps(asdict(config)))
        return cls(**json.loads(files.read_text(spark, path)))

    def is_hot(self) -> Column:
        """Return whether a row's key is one of the configured hot keys."""
        return xxhash64(*self.keys).isin(*self.hot) if self.hot else lit(False)

    def one_salt(self, hash_column: ColumnOrName) -> Column:
        """Return one of the key's salts, chosen by hashing ``hash_column``."""
        return pmod(F.hash(hash_column), self._count())

    def all_salts(self) -> Column:
        """Return an array of the key's salts, for rows that must be replicated to each of them."""
        return sequence(lit(0), self._count() - 1)

    def _count(self) -> Column:
        return when(self.is_hot(), self.salts).otherwise(1)


NO_SALTING = SaltingConfig()
