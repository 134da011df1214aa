"""Persistent running totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tabmill.sources.stores import Outputs, UpsertTable


class RunningTotals:
    """A persistent table of per-key sums, updated exactly once per batch."""

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        schema: str,
        keys: Sequence[str],
        num_buckets: int = 4,
    ):
        self.keys = list(keys)
        bucket = pmod(xxhash64(*keys), lit(num_buckets))
        self.table = UpsertTable(
            outputs.spark, outputs.path(name), StructType.fromDDL(schema), bucket
        )

    def add(self, df: DataFrame, tag: str) -> None:
        """Sum ``df`` by key and merge the result into the stored totals. ``df`` must contain the table's columns."""
        self.table.merge(
            self._summed(df),
            lambda existing, updates: self._summed(existing.unionByName(updates)),
            tag,
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.table.read()

    def _summed(self, df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name)
            for name in self.table.schema.names
            if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*sums)
