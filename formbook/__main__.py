"""Entry point for ``python -m formbook`` and ``spark-submit``."""

from formbook.cli import main

main()
