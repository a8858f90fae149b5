"""CLI entry point for the corpus jobs: ``python -m shelfready.llm JOB DATA_DIR [options]``."""

from shelfready.cli import discover_jobs, main
from shelfready.llm import jobs

if __name__ == "__main__":
    main(commands=discover_jobs(jobs))
