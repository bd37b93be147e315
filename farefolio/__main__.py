"""CLI entry point for ``python -m farefolio`` and ``spark-submit``."""

from farefolio.cli import main

main()
