"""Entry point for ``python -m starmart.llm`` and ``spark-submit``."""

from starmart.llm.cli import main

main()
