"""Test the blockwise separator scan against a reference that splits each file in a single pass."""

import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from groundstop.llm import jobs
from groundstop.llm.task_files import list_files
from groundstop.llm.token_counts import compute_document_lengths
from groundstop.runtime import create_local_df

# The same two bytes also span the adjacent token IDs 256 and 1, where they must not match as a separator.
SEPARATOR_TOKEN_ID = 257


def reference_documents(token_ids):
    docs, start = [], 0
    for i, token_id in enumerate(token_ids):
        if token_id == SEPARATOR_TOKEN_ID:
            docs.append((len(docs), start, i - start, True))
            start = i + 1
    return docs + [(len(docs), start, len(token_ids) - start, False)] * (
        start < len(token_ids)
    )


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 16), ("<u4", 7), (">u2", 10_000)]
)
def test_document_lengths_match_reference_across_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    tokens_by_file = {
        "mixed": random.Random(1).choices(
            [SEPARATOR_TOKEN_ID, 256, 1, 9], [1, 4, 4, 4], k=400
        ),
        "long": [3] * 150 + [SEPARATOR_TOKEN_ID] + [3] * 8 + [SEPARATOR_TOKEN_ID],
        "unended": [4] * 40,
        "separators": [SEPARATOR_TOKEN_ID] * 33,
        "empty": [],
    }
    for name, token_ids in tokens_by_file.items():
        np.array(token_ids, id_type).tofile(tmp_path / name)
    listing = list_files(spark, tmp_path)
    dirty_listing = listing.union(listing).union(
        create_local_df(
            spark, [(None, 2), ("file:/absent", None)], "path string, size long"
        )
    )
    actual = compute_document_lengths(
        dirty_listing.withColumn("offset", F.lit(5)),
        SEPARATOR_TOKEN_ID,
        id_type,
        block_tokens,
    ).collect()
    expected = [
        (name, *doc)
        for name, token_ids in tokens_by_file.items()
        for doc in reference_documents(token_ids)
    ]
    assert sorted((row.path.rpartition("/")[2], *row[1:]) for row in actual) == sorted(
        expected
    )


def test_rejects_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(b"\x01\x00\x02")
    with pytest.raises(PythonException, match="whole 2-byte ids"):
        jobs.count_tokens(spark, tmp_path)


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert jobs.count_tokens(spark, tmp_path).isEmpty()
