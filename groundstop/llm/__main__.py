"""The command line for text: ``python -m groundstop.llm <job> <folder> [options]``."""

from groundstop import cli
from groundstop.llm import jobs

COMMANDS = (
    jobs.quality_verdicts,
    jobs.near_duplicates,
    jobs.benchmark_overlap,
    jobs.secret_report,
    jobs.identify_languages,
    jobs.language_model_scores,
    jobs.train_language_model,
    jobs.perplexities,
    jobs.format_chats,
    jobs.packing_plan,
    jobs.training_sequences,
    jobs.count_tokens,
    jobs.archive_pages,
    jobs.index_archives,
)

if __name__ == "__main__":
    cli.run(
        cli.build_jobs_parser(
            COMMANDS, "groundstop.llm", "Prepare text for language models."
        )
    )
