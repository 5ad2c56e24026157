"""A merge-on-read table whose update cost scales with the number of changed rows."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.operators.lookup import LookupTable
from groundstop.operators.ordering import last_per_key
from groundstop.sources.versioned import VersionedTable

MOST_DELTAS = 16
# Compaction upserts deltas into the base once they reach this fraction of its row count. Below that, it only
# merges them into a single delta.
FOLD_AT_SHARE = 0.1


class MergeOnReadTable:
    """A base table with one row per key, plus numbered deltas of newer row versions that are merged on read.

    ``partition`` partitions the base and must be non-negative, because deltas are stored as negative partitions of the
    same table. For each key, the row with the highest values in the ``version`` columns takes precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        version: Sequence[str],
        partition: Column,
    ):
        self.table = VersionedTable(spark, path, partition)
        self.keys, self.version = [key], version

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        base_df = self.table.read(self._base())
        delta_partitions = self._deltas()
        if not delta_partitions:
            return base_df
        updates = LookupTable(
            self._newest(self.table.read(delta_partitions)), self.keys
        )
        return updates.not_matching(base_df).unionByName(updates.table)

    def current(
        self,
        key_lookup: LookupTable,
        columns: Sequence[str],
        partitions: Collection[int] | None = None,
        before: float = math.inf,
    ) -> DataFrame:
        """Return the key, version and additional ``columns`` of the latest row for each key in ``key_lookup``.

        The scan can be restricted to the given base ``partitions`` and to deltas numbered below ``before``.
        """
        rows = self.table.read(
            {
                *(self._base() if partitions is None else partitions),
                *self._deltas(before),
            }
        )
        return self._newest(
            key_lookup.matching(rows.select(*self.keys, *self.version, *columns))
        )

    def amend(self, rows: DataFrame, delta_no: int) -> None:
        """Write or overwrite delta ``delta_no``, first compacting earlier deltas if they reach ``MOST_DELTAS``."""
        if len(delta_partitions := self._deltas(delta_no)) >= MOST_DELTAS:
            self._compact(delta_partitions)
        self.table.append(rows, -1 - delta_no)

    def _compact(self, delta_partitions: set[int]) -> None:
        updates = LookupTable(
            self._newest(self.table.read(delta_partitions)), self.keys
        )
        base_df = self.table.read(self._base())
        if updates.row_count and updates.row_count >= FOLD_AT_SHARE * base_df.count():
            self.table.upsert(
                updates.table,
                self.keys,
                moved_from=updates.matching(base_df),
                dropping=delta_partitions,
            )
        else:
            VersionedTable(
                self.table.spark, self.table.path, F.lit(min(delta_partitions))
            ).commit(updates.table, delta_partitions)

    def _base(self) -> set[int]:
        return {partition for partition in self.table.partitions() if partition >= 0}

    def _deltas(self, before: float = math.inf) -> set[int]:
        return {
            partition
            for partition in self.table.partitions()
            if 0 <= -1 - partition < before
        }

    def _newest(self, rows: DataFrame) -> DataFrame:
        return last_per_key(rows, self.keys, self.version)
