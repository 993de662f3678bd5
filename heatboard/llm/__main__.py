"""Run one corpus job: `python -m heatboard.llm source_mix --data TABLES --out OUTPUT`."""

from collections.abc import Sequence

from heatboard.command_line import run_job
from heatboard.llm import jobs

JOBS = (
    jobs.document_languages,
    jobs.document_quality,
    jobs.document_licenses,
    jobs.near_duplicate_groups,
    jobs.archived_pages,
    jobs.rule_verdicts,
    jobs.source_mix,
    jobs.personal_data_report,
    jobs.nearest_embeddings,
    jobs.sequence_layout,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of the corpus jobs."""
    description = "Prepare a text corpus for training language models."
    run_job("heatboard.llm", description, {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
