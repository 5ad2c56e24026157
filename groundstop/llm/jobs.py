"""Jobs that run the text operators on ``documents``, ``labels``, ``benchmark``, ``pages`` and ``conversations``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundstop.llm import (
    katz,
    packing,
    quality,
    secret_scan,
    simhash,
    spans,
    task_files,
    warc,
    winnowing,
)
from groundstop.llm.language_id import SAMPLES_PER_LANGUAGE, LanguageIdModel
from groundstop.llm.line_crf import LineCrf
from groundstop.llm.token_counts import compute_document_lengths
from groundstop.llm.tool_calls import format_conversations
from groundstop.llm.vocabulary import encode_corpus
from groundstop.runtime import new_scratch_path, create_local_df
from groundstop.sources import files
from groundstop.sources.outputs import OutputFolder
from groundstop.sources.tables import has_table, read_table_with_stored_schema


def near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash in hex and the smallest document id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table_with_stored_schema(spark, data_dir, "documents"),
        shingle_words,
        max_distance,
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to ``archives`` as indexed WARC files and return the records read back from them."""
    raw_archives = warc.write_archives(
        read_table_with_stored_schema(spark, data_dir, "pages"),
        new_scratch_path(spark, "archives"),
    )
    archives = warc.normalise_archives(
        raw_archives, OutputFolder(spark, output_dir).path_of("archives")
    )
    if corrupt_archive := archives.where(F.col("problem").isNotNull()).first():
        raise OSError(
            f"{corrupt_archive.source} was damaged after it had been written: {corrupt_archive.problem}"
        )
    return warc.resolve_revisits(warc.read_records(warc.read_index(archives)))


def index_archives(
    spark: SparkSession,
    archive_dir: str,
    output_dir: str | None = None,
    pattern: str = "*.{warc,warc.gz}",
) -> DataFrame:
    """Rewrite a directory of WARC files to ``archives``, with one gzip member per record and one index per file."""
    archive_files = task_files.list_files(spark, archive_dir, pattern)
    return warc.normalise_archives(
        archive_files, OutputFolder(spark, output_dir).path_of("archives")
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = katz.DEFAULT_ORDER
) -> DataFrame:
    """Score every document with a Katz n-gram model trained with one fifth of the documents held out."""
    scores = katz.score_documents(
        read_table_with_stored_schema(spark, data_dir, "documents"),
        ~_in_fold(1, of=5),
        order,
    )
    held_out = (~F.col("trained_on")).alias("held_out")
    return scores.select(
        "doc_id", held_out, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def train_language_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    order: int = katz.DEFAULT_ORDER,
) -> DataFrame:
    """Train a Katz n-gram model on all documents, save it as ``language_model``, and return its size statistics."""
    model_folder = OutputFolder(spark, output_dir).subfolder("language_model")
    vocabulary, blocks = encode_corpus(
        read_table_with_stored_schema(spark, data_dir, "documents"), F.lit(True)
    )
    katz.KatzModel.fit(vocabulary, blocks, order).save(model_folder)
    summary_row = (
        model_folder.path,
        order,
        vocabulary.counts.tokens,
        int(vocabulary.counts.words.sum()),
    )
    return create_local_df(
        spark,
        [summary_row],
        "model_dir string, model_order int, train_tokens bigint, distinct_tokens bigint",
    )


def perplexities(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Compute each document's perplexity under a saved Katz model. Lower means more similar to the training text."""
    model = katz.KatzModel.load(OutputFolder(spark, model_dir))
    scores = model.score(
        model.vocabulary.encode(
            read_table_with_stored_schema(spark, data_dir, "documents")
        )
    )
    perplexity = F.pow(F.lit(10), -F.col("score") / F.col("n_tokens")).alias(
        "perplexity"
    )
    return scores.select("doc_id", "n_tokens", "n_known", "score", perplexity)


def format_chats(
    spark: SparkSession, data_dir: str, tools_path: str | None = None
) -> DataFrame:
    """Match each conversation's tool calls to their results and serialize every message as canonical JSON.

    ``tools_path`` is a JSON file that maps each tool's name to the JSON Schema of its arguments.
    """
    tool_schemas = files.read_json(spark, tools_path) if tools_path else {}
    return format_conversations(
        read_table_with_stored_schema(spark, data_dir, "conversations"), tool_schemas
    )


def count_tokens(
    spark: SparkSession,
    token_dir: str,
    separator: int = 50256,
    id_type: str = "<u2",
    pattern: str = "*.bin",
) -> DataFrame:
    """Return the start offset and token count of each document in a directory of flat token files."""
    return compute_document_lengths(
        task_files.list_files(spark, token_dir, pattern), separator, id_type
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    least_content_share: float = quality.MIN_CONTENT_RATIO,
) -> DataFrame:
    """Compute quality metrics, classify lines as content or boilerplate, and flag which documents to keep."""
    docs = read_table_with_stored_schema(spark, data_dir, "documents")
    return quality.assess_quality(
        docs, build_line_model(spark, data_dir), least_content_share
    ).drop("boilerplate_lines")


def benchmark_overlap(
    spark: SparkSession, data_dir: str, window_words: int = winnowing.WINDOW_WORDS
) -> DataFrame:
    """Count the words in each document that overlap benchmark passages, and hash the ids of the matched items."""
    tables = (
        read_table_with_stored_schema(spark, data_dir, name)
        for name in ("documents", "benchmark")
    )
    joined_item_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return winnowing.find_contamination(*tables, window_words).select(
        "doc_id",
        "n_words",
        spans.total_span_length(F.col("passages")).alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(joined_item_ids, 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"),
    )


def packing_plan(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Assign every document chunk to a training sequence. Token ids are replaced by their CRC-32 checksum."""
    chunks = packing.chunk_documents(
        read_table_with_stored_schema(spark, data_dir, "documents"),
        capacity,
        tokenizer_path,
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    capacity: int = packing.SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences and return each sequence's token ids and document start offsets."""
    chunks = packing.chunk_documents(
        read_table_with_stored_schema(spark, data_dir, "documents"),
        capacity,
        tokenizer_path,
    )
    return packing.assemble_sequences(packing.pack_chunks(chunks, capacity))


def identify_languages(
    spark: SparkSession, data_dir: str, sample_per_language: int = SAMPLES_PER_LANGUAGE
) -> DataFrame:
    """Predict each document's language from its text, using a model trained with a quarter of them held out."""
    docs = read_table_with_stored_schema(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageIdModel.fit(
        docs.where(~held_out), sample_per_language
    ).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret spans per document, with counts and a hash for the base kinds. Secret values are never output."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(secret_spans: Column) -> Column:
        return F.array_join(
            F.transform(
                secret_spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return secret_scan.find_secrets(
        read_table_with_stored_schema(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def build_line_model(spark: SparkSession, data_dir: str) -> LineCrf:
    """Train the line classifier on the labelled documents, or return the default model if there is no labels table."""
    if not has_table(spark, data_dir, "labels"):
        return quality.DEFAULT_LINE_MODEL
    return quality.fit_line_model(
        *(
            read_table_with_stored_schema(spark, data_dir, name)
            for name in ("documents", "labels")
        )
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
