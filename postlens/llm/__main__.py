"""CLI entry point for running a single corpus job: ``python -m postlens.llm JOB --tables FOLDER``."""

from postlens.cli import main
from postlens.llm import jobs
from postlens.plans.catalog import discover_jobs

if __name__ == "__main__":
    main(jobs=discover_jobs(jobs))
