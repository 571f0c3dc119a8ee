"""CLI entry point. Run ``python -m minutetally``, or pass this file to ``spark-submit``."""

from minutetally.cli import main

main()
