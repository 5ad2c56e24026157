"""Tests for the column pruning that limits disk usage when auditing wide train/test splits."""

from pyspark.sql import functions as F

from groundstop.plans import diagnostics
from groundstop.sources.outputs import OutputFolder


def test_split_audit_joins_only_potentially_suspect_features(
    spark, tmp_path, monkeypatch
):
    joined_columns = []
    original_audit = diagnostics.SplitAudit

    def audit_spy(df, *args, **kwargs):
        joined_columns.extend(df.columns)
        return original_audit(df, *args, **kwargs)

    monkeypatch.setattr(diagnostics, "SplitAudit", audit_spy)
    splits_df = spark.range(20, numPartitions=1).selectExpr(
        "id AS row_id",
        "int(id % 4 = 3) AS flight_status",
        "int(id % 12 + 1) AS flight_month",
        "int(id + 1) AS flight_day",
        "id * 1.5D AS varying",
        "int(id >= 16) AS zero_in_train",
        "if(id = 5, NULL, 0) AS zero_with_gap",
        "7 AS seven",
        "if(id < 16, 'train', 'test') AS split_name",
    )
    overlap_df = splits_df.where("row_id = 1").withColumn("split_name", F.lit("test"))
    metrics = diagnostics._compute_split_metrics(
        splits_df, splits_df.union(overlap_df), OutputFolder(spark, tmp_path)
    )
    assert metrics["suspect_columns"] == ["zero_in_train", "zero_with_gap"]
    assert [
        metrics[name]
        for name in ("train_rows", "test_rows", "overlap_count", "temporal_leak")
    ] == [16, 5, 1, True]
    assert joined_columns == [
        "row_id",
        "flight_status",
        "flight_month",
        "zero_in_train",
        "zero_with_gap",
        "seven",
        "date",
    ]
