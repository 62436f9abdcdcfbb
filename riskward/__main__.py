"""Entry point for running a job with ``python -m riskward`` or ``spark-submit``."""

from riskward.cli import main

if __name__ == "__main__":
    main()
