"""Entry point for running corpus jobs with ``python -m riskward.llm`` or ``spark-submit``."""

from riskward.catalog import discover_jobs
from riskward.cli import main

if __name__ == "__main__":
    main(catalog=discover_jobs("riskward.llm.jobs"))
