"""CLI entry point for the corpus jobs: ``python -m visitloom.llm JOB DATA_DIR [options]``."""

from visitloom.cli import main
from visitloom.llm import queries

main(jobs=queries)
