"""CLI entry point for ``python -m tripmart.llm`` and ``spark-submit``."""

from tripmart.llm.cli import main

raise SystemExit(main())
