"""Test the pipeline from raw documents to packed sequences on a synthetic corpus with a test case for each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from groundstop.llm.tokenizing import read_tokenizer
from groundstop.runtime import create_local_df, stage
from tests.llm.texts import documents, make_edge_case_rows, generate_prose

QUESTION = generate_prose(50, 25)
TEXTS = {
    1: generate_prose(1, 200),
    2: generate_prose(2, 3000),
    # The access key is fake, and document 4 is deliberately corrupted.
    3: f"{generate_prose(3, 80)} AKIA{'X' * 16} end.",
    4: generate_prose(4, 200).replace(" ", "### "),
    5: "Too short.",
    6: generate_prose(1, 200),
    7: generate_prose(2, 3000) + " more",
    8: f"{generate_prose(8, 80)} {QUESTION}",
}


def with_all_columns(docs_df):
    return docs_df.selectExpr(
        "*", "'xx' AS lang", "string(NULL) AS source", "-1L AS n_chars"
    )


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    with_all_columns(documents(spark, TEXTS.items())).write.parquet(
        str(folder / "documents.parquet")
    )
    create_local_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        str(folder / "benchmark.parquet")
    )
    return str(folder)


def test_sequences_decode_to_cleaned_documents(spark, corpus_dir):
    token_ids = {}
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for row in sorted(corpus_pipeline.run(spark, corpus_dir).collect()):
        token_ids.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    texts = {doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()}
    assert texts == {
        1: TEXTS[1],
        2: TEXTS[2],
        3: f"{generate_prose(3, 80)} [REDACTED] end.",
    }


@pytest.mark.parametrize(
    ("stage_no", "dropped"),
    [
        (0, {4, 5, -1, -2, -3, -4, -7, -9, 2**62}),
        (1, {6, 7, -1, -2, -5}),
        (2, {8}),
        (3, set()),
    ],
)
def test_each_filter_affects_only_expected_rows_including_edge_cases(
    spark, corpus_dir, stage_no, dropped
):
    rows = [*TEXTS.items(), *make_edge_case_rows()]
    result_df = stage(
        corpus_pipeline.STAGES[stage_no][1](
            spark, with_all_columns(documents(spark, rows)), corpus_dir
        )
    )
    assert (
        result_df.schema.simpleString()
        == "struct<doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint>"
    )
    output_rows = result_df.collect()
    assert {row.doc_id for row in output_rows} == {
        doc_id for doc_id, _ in rows
    } - dropped
    changed = {
        row.doc_id: row.n_chars - len(row.text)
        for row in output_rows
        if row[:2] not in rows or row.n_chars != -1
    }
    assert changed == ({3: 0} if stage_no == 3 else {})


def test_every_stage_handles_empty_input(spark, corpus_dir):
    for _, transform in corpus_pipeline.STAGES:
        assert stage(
            transform(spark, with_all_columns(documents(spark, [])), corpus_dir)
        ).isEmpty()
