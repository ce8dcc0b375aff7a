"""Run a corpus job from the command line."""

from opstally.cli import main
from opstally.jobs import discover_jobs
from opstally.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
