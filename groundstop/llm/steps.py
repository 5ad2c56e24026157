"""Materialize the output of an expensive pipeline step that has large rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from groundstop.runtime import stage

_STAGING_CONF = {
    # Delete shuffle files as soon as the step is staged, so that disk usage does not accumulate across steps.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark's default batch sizes assume rows far smaller than documents.
    "spark.sql.execution.arrow.maxBytesPerBatch": "6m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def stage_step(df: DataFrame) -> DataFrame:
    """Stage a DataFrame with small batches and shuffle file cleanup enabled, then restore the session config."""
    conf = df.sparkSession.conf
    original_conf = {key: conf.get(key) for key in _STAGING_CONF}
    try:
        for key, value in _STAGING_CONF.items():
            conf.set(key, value)
        return stage(df)
    finally:
        for key, value in original_conf.items():
            conf.set(key, value)
