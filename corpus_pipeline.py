"""From raw documents to packed training sequences: ``python corpus_pipeline.py run <data> --output-dir <folder>``.

Each stage is a function of a session, the documents that the stage before it kept, and the data folder. Its result
is stored before the next one starts. Stages pass on the columns of a document and no others, and take empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop import cli
from groundstop.llm import jobs, packing, quality, secret_scan, simhash, winnowing
from groundstop.runtime import release_staged, stage
from groundstop.sources.tables import read_table_with_stored_schema

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or mostly boilerplate. Null and empty texts count as short.

    The filter depends only on a row's text, so duplicate rows are either all kept or all dropped.
    """
    return quality.drop_low_quality(
        _select_document_columns(docs), jobs.build_line_model(spark, sf_dir)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the smallest ID, per group of near-duplicates. Null and empty texts form one group."""
    return simhash.drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, max_distance=3
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept. Rows with the same ID, including a null ID, are kept or dropped together.
    """
    return winnowing.drop_contaminated(
        _select_document_columns(docs),
        read_table_with_stored_schema(spark, sf_dir, "benchmark"),
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` for redacted texts. Other rows are unchanged."""
    redacted_df = secret_scan.redact_secrets(
        _select_document_columns(docs).withColumn("original", F.xxhash64("text"))
    )
    if "n_chars" in redacted_df.columns:
        text_changed = F.xxhash64("text") != F.col("original")
        redacted_df = redacted_df.withColumn(
            "n_chars",
            F.when(text_changed, F.length("text")).otherwise(F.col("n_chars")),
        )
    return redacted_df.drop("original")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows and assign each chunk of token IDs a position in a sequence. Null text yields only the EOS ID.

    ``packing.assemble_sequences`` turns the result into one row per sequence.
    """
    chunks_df = packing.chunk_documents(docs)
    return packing.pack_chunks(chunks_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, decontaminate, redact and pack the documents in a data directory."""
    docs = read_table_with_stored_schema(spark, sf_dir, "documents")
    previous_outputs = []
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
        release_staged(*previous_outputs)
        previous_outputs = [docs]
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


if __name__ == "__main__":
    cli.run(
        cli.build_jobs_parser(
            [run],
            "corpus_pipeline.py",
            "Turn raw documents into packed training sequences.",
        )
    )
