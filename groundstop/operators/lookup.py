"""Joins from a large fact table to a lookup table with unique keys, robust to table size and key skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from groundstop.functions.columns import column, quote_identifier
from groundstop.runtime import checkpoint

BROADCAST_LIMIT_SETTING = "spark.groundstop.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Keys with at least this share of the rows are salted across tasks. There are at most 1,000 such keys.
HOT_KEY_SHARE = 0.001

# Salts are hash-partitioned, so several are needed per task to balance the load.
_SALTS_PER_TASK = 8
# Hot keys cannot be detected up front in a stream, so every key is spread over this many salts.
_STREAM_SALTS = 16
_WORD_BYTES = 8
# Per-row overhead of a broadcast hash table, excluding the row's values.
_ENTRY_BYTES = 64
_BITS_PER_HASH = 3


class BloomFilter:
    """A Bloom filter over a column of 64-bit hashes, stored as a DataFrame that fits within the broadcast limit.

    It identifies definite non-matches without a shuffle. The remaining rows may be false positives and need
    an exact check.
    """

    def __init__(self, hashes: DataFrame):
        self.words = max(
            _get_broadcast_limit(hashes) // (_ENTRY_BYTES + 2 * _WORD_BYTES), 1
        )
        word_index, bitmask = self._place(column(*hashes.columns))
        self.table = checkpoint(
            hashes.groupBy(word_index.alias("_word_no")).agg(
                F.bit_or(bitmask).alias("_word")
            )
        )

    def split(self, df: DataFrame, row_hash: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` by ``row_hash`` into possible matches and definite non-matches."""
        word_index, bitmask = self._place(F.col("_hash"))
        joined_df = df.withColumn("_hash", row_hash).join(
            F.broadcast(self.table), word_index == F.col("_word_no"), "left"
        )
        might_match = F.coalesce("_word", F.lit(0)).bitwiseAND(bitmask) == bitmask
        candidates_df, unmatched_df = (
            joined_df.where(cond).drop("_hash", *self.table.columns)
            for cond in (might_match, ~might_match)
        )
        return candidates_df, unmatched_df

    def _place(self, row_hash: Column) -> tuple[Column, Column]:
        shifts = (
            F.shiftright(row_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_HASH)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), shift)
            for shift in shifts
        )
        return F.shiftrightunsigned(row_hash, 6 * _BITS_PER_HASH) % self.words, reduce(
            lambda a, b: a.bitwiseOR(b), bits
        )


def hashes_alike(data_type: DataType) -> bool:
    """Return whether equal values of this type always have equal hashes.

    Maps are not hashable, and a collation may treat different strings as equal.
    """
    return not any(
        marker in data_type.simpleString() for marker in ("map<", " collate ")
    )


class LookupTable:
    """A checkpointed table with one row per key, whose size is estimated once and reused across joins.

    It is broadcast only if its estimated size is within the limit. Otherwise it uses a shuffle join that
    salts the fact table's hot keys. The salt is derived from the first non-key fact column, usually the id.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], match_nulls: bool = False
    ):
        self.table = checkpoint(table)
        self.keys = list(keys)
        self.match_nulls = match_nulls
        row_bytes_sql = " + ".join(
            _estimate_bytes_sql(quote_identifier(field.name), field.dataType)
            for field in table.schema
        )
        self.row_count, size_bytes = self.table.selectExpr(
            "count(*)", f"sum({_ENTRY_BYTES} + {row_bytes_sql})"
        ).first()
        self.is_small = (size_bytes or 0) <= _get_broadcast_limit(table)

    def attach(
        self,
        facts: DataFrame,
        on: Sequence[str] | None = None,
        columns: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Left join lookup columns onto ``facts``, with nulls for unmatched keys. No rows are dropped or duplicated.

        ``on`` names the join keys in ``facts`` if they differ from this table's. ``columns`` maps the columns
        to add to their output names. By default, all non-key columns are added under their original names.
        """
        on = list(on or self.keys)
        if columns is None:
            columns = {
                name: name for name in self.table.columns if name not in self.keys
            }
        lookup_df = self._entries(columns)
        if self.is_small:
            joined_df = facts.join(F.broadcast(lookup_df), self._matches(on), "left")
        else:
            joined_df = self._salted_join(facts, lookup_df, on)
        return joined_df.drop(*self._key_aliases)

    def matching(self, facts: DataFrame) -> DataFrame:
        """Return the rows of ``facts`` whose key is in this table (semi join). Intended for unique keys."""
        return self._filter(facts, "left_semi")

    def not_matching(self, facts: DataFrame) -> DataFrame:
        """Return the rows of ``facts`` whose key is not in this table (anti join). Intended for unique keys."""
        return self._filter(facts, "left_anti")

    @property
    def _key_aliases(self) -> list[str]:
        return [f"_key_{index}" for index in range(len(self.keys))]

    def _entries(self, columns: Mapping[str, str]) -> DataFrame:
        renames = [*zip(self.keys, self._key_aliases), *columns.items()]
        return self.table.select(*(column(old).alias(new) for old, new in renames))

    def _matches(self, on: Sequence[str]) -> list[Column]:
        key_pairs = zip(map(column, on), map(column, self._key_aliases), strict=True)
        return [
            left.eqNullSafe(right) if self.match_nulls else left == right
            for left, right in key_pairs
        ]

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(
            self.table.select(F.xxhash64(*map(column, self.keys)).alias("hash"))
        )

    def _filter(self, facts: DataFrame, how: str) -> DataFrame:
        """Run a semi or anti join.

        If the table is too large to broadcast, use a Bloom filter where possible to shuffle only candidate rows.
        """
        keys_df = self._entries({})
        conditions = self._matches(self.keys)
        if self.is_small:
            return facts.join(F.broadcast(keys_df), conditions, how)
        lookup_types, fact_types = (
            [table.schema[key].dataType for key in self.keys]
            for table in (self.table, facts)
        )
        if (
            facts.isStreaming
            or lookup_types != fact_types
            or not all(map(hashes_alike, lookup_types))
        ):
            return facts.join(keys_df, conditions, how)
        candidates_df, unmatched_df = self._sieve.split(
            facts, F.xxhash64(*map(column, self.keys))
        )
        filtered_df = candidates_df.join(keys_df, conditions, how)
        return filtered_df.union(unmatched_df) if how == "left_anti" else filtered_df

    def _salted_join(
        self, facts: DataFrame, lookup_df: DataFrame, on: Sequence[str]
    ) -> DataFrame:
        if facts.isStreaming:
            num_salts = _STREAM_SALTS
            fact_is_hot = F.lit(True)
            lookup_is_hot = F.lit(True)
        else:
            key_types = [self.table.schema[key].dataType for key in self.keys]
            fact_key_hash = F.xxhash64(
                *(column(name).cast(key_type) for name, key_type in zip(on, key_types))
            )
            hot_keys = (
                facts.select(fact_key_hash.alias("key"))
                .freqItems(["key"], HOT_KEY_SHARE)
                .first()[0]
            )
            num_salts = _SALTS_PER_TASK * int(
                facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            fact_is_hot = fact_key_hash.isin(hot_keys)
            lookup_is_hot = F.xxhash64(*self._key_aliases).isin(hot_keys)

        salt_source_column = next(
            (name for name in facts.columns if name not in on), on[0]
        )
        row_salt = F.pmod(F.hash(column(salt_source_column)), F.lit(num_salts))
        salted_df = facts.withColumn(
            "_salt", F.when(fact_is_hot, row_salt).otherwise(0)
        )
        max_salt = F.when(lookup_is_hot, num_salts - 1).otherwise(0)
        replicated_df = lookup_df.withColumn(
            "_entry_salt", F.explode(F.sequence(F.lit(0), max_salt))
        )
        conditions = [*self._matches(on), F.col("_salt") == F.col("_entry_salt")]
        return salted_df.join(replicated_df.hint("merge"), conditions, "left").drop(
            "_salt", "_entry_salt"
        )


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def _estimate_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of ``expr`` in bytes within a Spark row."""
    if isinstance(data_type, (StringType, BinaryType)):
        size_sql = f"octet_length({expr})"
    elif isinstance(data_type, ArrayType):
        size_sql = f"aggregate({expr}, 0, (size, item) -> size + {_estimate_bytes_sql('item', data_type.elementType)})"
    elif isinstance(data_type, StructType):
        size_sql = " + ".join(
            _estimate_bytes_sql(
                f"{expr}.{quote_identifier(field.name)}", field.dataType
            )
            for field in data_type
        )
    else:
        return str(_WORD_BYTES)
    return f"coalesce({size_sql}, 0) + {2 * _WORD_BYTES}"
