"""Test job output columns and digests on the sample tables against Python or SQL reference implementations."""

import hashlib
import json
import zlib
from importlib.resources import files
from itertools import starmap
from statistics import geometric_mean

import numpy as np
import pytest
from tokenizers import Tokenizer

from groundstop import cli
from groundstop.llm import jobs
from groundstop.llm.__main__ import COMMANDS
from groundstop.llm.tokenizing import read_tokenizer
from groundstop.runtime import create_local_df
from tests.llm import test_tool_calls as chats
from tests.llm.test_katz import expected_scores, extract_ngrams, fit_reference_model
from tests.llm.test_secret_scan import plain_secrets
from tests.llm.test_simhash import reference_simhash
from tests.llm.texts import documents, generate_prose
from tests.support import assert_same_rows, index_by_key, run_sql


def read_texts_by_id(data_dir):
    return {
        row["doc_id"]: row["text"]
        for row in run_sql(data_dir, "SELECT doc_id, text FROM documents")
    }


def run_command(spark, output_dir, name, *args):
    cli.run(
        cli.build_jobs_parser(COMMANDS, "text", ""),
        [name, *map(str, args), "--output-dir", str(output_dir)],
    )
    return spark.read.parquet(str(output_dir / "results" / name))


def test_benchmark_overlap_matches_reference_sql(spark, small_dir):
    expected = run_sql(
        small_dir,
        (files("groundstop.llm") / "sql" / "benchmark_overlap.sql").read_text(),
    )
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(jobs.benchmark_overlap(spark, small_dir), expected)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, small_dir):
    actual = {
        row.doc_id: row.fingerprint
        for row in jobs.near_duplicates(spark, small_dir).collect()
    }
    assert actual == {
        doc_id: f"{reference_simhash(text) % 2**64:016x}"
        for doc_id, text in read_texts_by_id(small_dir).items()
    }


def test_language_model_holds_out_one_fifth_of_documents(spark, small_dir):
    expected = expected_scores(
        read_texts_by_id(small_dir).items(),
        lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 != 1,
        3,
    )
    expected = [row | {"held_out": not row["trained_on"]} for row in expected]
    assert_same_rows(
        jobs.language_model_scores(spark, small_dir), expected, ignoring=["trained_on"]
    )


def test_secret_report_counts_and_hashes_spans(spark, medium_dir):
    report = index_by_key(jobs.secret_report(spark, medium_dir), "doc_id")
    texts = read_texts_by_id(medium_dir)
    assert report.keys() == texts.keys() and any(
        row["spans"] for row in report.values()
    )
    for doc_id, row in report.items():
        spans = ",".join(
            "{kind}:{start}:{end}".format(**span)
            for span in plain_secrets(texts[doc_id])
        )
        counts = {
            f"n_{kind}": spans.count(kind) for kind in ("assign", "access", "hex")
        }
        assert row == dict(
            doc_id=doc_id,
            **counts,
            base_sha256=hashlib.sha256(spans.encode()).hexdigest(),
            spans=spans,
        )


def test_packing_plan_has_correct_chunk_checksums_and_high_utilization(
    spark, small_dir
):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    chunks = jobs.packing_plan(spark, small_dir).collect()
    token_ids = {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for doc_id, text in read_texts_by_id(small_dir).items()
    }
    for row in chunks:
        assert (
            zlib.crc32(
                np.array(token_ids[row.doc_id], "<u4")[row.start :][: row.length]
            )
            == row.ids_crc32
        )
    capacity = 1024 * len({row.sequence_id for row in chunks})
    assert (
        sum(row.length for row in chunks)
        == sum(map(len, token_ids.values()))
        > 0.97 * capacity
    )


def test_archive_pages_runs_from_cli(spark, small_dir, tmp_path):
    manifest_df = run_command(spark, tmp_path, "archive_pages", small_dir).select(
        "page_id", "payload_bytes"
    )
    assert_same_rows(
        manifest_df,
        run_sql(small_dir, "SELECT page_id, strlen(html) AS payload_bytes FROM pages"),
    )
    assert {path.suffix for path in (tmp_path / "archives").iterdir()} == {
        ".gz",
        ".idx",
    }


def test_saved_model_computes_perplexities_on_another_corpus(spark, tmp_path):
    trusted = [generate_prose(seed, 40) for seed in range(20)]
    crawled = [generate_prose(3, 40), generate_prose(99, 40), "nothing known here", ""]
    for name, texts in (("trusted", trusted), ("crawled", crawled)):
        documents(spark, enumerate(texts)).write.parquet(
            str(tmp_path / name / "documents.parquet")
        )
    model_info = run_command(
        spark, tmp_path, "train_language_model", tmp_path / "trusted", "--order", 2
    ).first()
    assert model_info.train_tokens == 20 * 41
    actual = sorted(
        run_command(
            spark, tmp_path, "perplexities", tmp_path / "crawled", model_info.model_dir
        ).collect()
    )
    expected = [
        1
        / geometric_mean(
            starmap(fit_reference_model(trusted, 2), extract_ngrams(text, 2))
        )
        for text in crawled
    ]
    assert [row.perplexity for row in actual] == pytest.approx(expected)


def test_format_chats_validates_calls_against_tools_file(spark, tmp_path):
    # Synthetic conversation.
    rows = [
        chats.result(1, 0, "a"),
        chats.make_tool_call_message(
            1, 1, ("a", "search", '{"query": "b", "limit": 0}')
        ),
    ]
    create_local_df(spark, rows, chats.SCHEMA).write.parquet(
        str(tmp_path / "conversations.parquet")
    )
    (tmp_path / "tools.json").write_text(json.dumps(chats.TOOLS))
    result_df = run_command(
        spark,
        tmp_path,
        "format_chats",
        tmp_path,
        "--tools-path",
        tmp_path / "tools.json",
    )
    expected = [("assistant", ["invalid_arguments: $.limit minimum"]), ("tool", [])]
    assert [(row.role, row.problems) for row in sorted(result_df.collect())] == expected


def test_format_chats_preserves_turns_without_tool_columns(spark, small_dir):
    turns = run_sql(
        small_dir,
        "SELECT role, text AS content FROM conversations ORDER BY conv_id, turn",
    )
    assert [
        json.loads(row.message)
        for row in sorted(jobs.format_chats(spark, small_dir).collect())
    ] == turns


def test_training_sequences_contain_every_token_exactly_once(spark, small_dir):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    rows = jobs.training_sequences(spark, small_dir, 256).collect()
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for text in read_texts_by_id(small_dir).values()
    ]
    actual = [np.frombuffer(row.ids, "<u4") for row in rows]
    assert max(map(len, actual)) == 256
    assert np.array_equal(
        np.sort(np.concatenate(actual)), np.sort(np.concatenate(expected))
    )
