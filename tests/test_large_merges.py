"""Tests for finding the rows affected by a large change set without shuffling unaffected rows."""

from pyspark.sql import functions as F

from groundstop.operators.lookup import BROADCAST_LIMIT_SETTING, LookupTable
from tests.support import get_physical_plan


def test_rows_are_prefiltered_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, as_if_large
):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "8000")
    facts_df = spark.range(20_000).select(
        "id", F.nullif(F.col("id") % 10_000, F.lit(1)).alias("key")
    )
    lookup = LookupTable(spark.range(0, 12_000, 20).toDF("key"), ["key"])
    assert not lookup.is_small
    for df, join_type, should_match in (
        (lookup.matching(facts_df), "LeftSemi", 1),
        (lookup.not_matching(facts_df), "LeftAnti", 0),
    ):
        plan = get_physical_plan(df)
        assert (
            plan.index(join_type)
            < plan.index("Exchange hashpartitioning")
            < plan.index("BroadcastHashJoin")
        )
        assert df.columns == facts_df.columns
        assert sorted(row.id for row in df.collect()) == [
            n for n in range(20_000) if (n % 20 == 0) == should_match
        ]
