"""Test that operators that number rows or write files give the same results when tasks fail midway and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from groundstop.llm import katz, packing, task_files, warc, winnowing
from groundstop.runtime import create_local_df
from tests.llm.test_katz import expected_scores
from tests.llm.texts import generate_prose
from tests.support import assert_same_rows

ROWS = [
    (doc_id, generate_prose(doc_id % 25, 30 + 20 * (doc_id % 25)))
    for doc_id in range(40)
]


@pytest.fixture
def steady(spark):
    return create_local_df(spark, ROWS, "doc_id bigint, text string").repartition(2)


@pytest.fixture
def failing(spark, steady, tmp_path_factory):
    """Yield the same rows as ``steady`` from tasks that fail on their first attempt.

    The failed attempt first emits some rows in a different order, as can happen after a shuffle.
    """
    marker_dir = tmp_path_factory.mktemp("losses")
    batch_size_key = "spark.sql.execution.arrow.maxRecordsPerBatch"

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber():
            yield from batches
            return
        for batch in batches:
            yield batch[::-2]
        (marker_dir / str(TaskContext.get().taskAttemptId())).touch()
        raise RuntimeError("This task is lost on purpose")

    spark.conf.set(batch_size_key, "4")
    yield steady.mapInArrow(fail_first_attempt, steady.schema)
    spark.conf.unset(batch_size_key)
    assert any(marker_dir.iterdir())


def test_packing(steady, failing):
    assert_same_rows(
        *(
            packing.pack_chunks(packing.chunk_documents(docs, 128), 128)
            for docs in (failing, steady)
        )
    )


def test_decontamination(spark, steady, failing):
    benchmark = create_local_df(spark, ROWS[3:20:4], "item_id bigint, text string")
    assert_same_rows(
        *(winnowing.find_contamination(docs, benchmark) for docs in (failing, steady))
    )


def test_language_model_scoring(failing):
    scores = katz.score_documents(failing, F.col("doc_id") > 20, order=2)
    assert_same_rows(scores, expected_scores(ROWS, lambda doc_id: doc_id > 20, 2))


def test_archiving(failing, tmp_path):
    pages = failing.selectExpr(
        "doc_id AS page_id", "string(NULL) AS url", "text AS html"
    )
    archives = warc.normalise_archives(
        warc.write_archives(pages, str(tmp_path / "whole")), str(tmp_path / "members")
    )
    actual = warc.resolve_revisits(warc.read_records(warc.read_index(archives)))
    expected = [
        (doc_id, len(text.encode()), doc_id - 25 if doc_id >= 25 else None)
        for doc_id, text in ROWS
    ]
    assert (
        sorted(actual.select("page_id", "payload_bytes", "refers_to").collect())
        == expected
    )


def test_failed_write_preserves_existing_file_and_leaves_no_temp_file(tmp_path):
    (tmp_path / "tokens.bin").write_bytes(b"whole")
    with pytest.raises(InterruptedError), task_files.publishing(
        f"file://{tmp_path}/tokens.bin"
    ) as stream:
        stream.write(b"ha")
        raise InterruptedError
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"whole"]
