"""CLI entry point. Run ``python -m tickbell``, or pass this file to ``spark-submit``."""

from tickbell.cli import main

main()
