"""CLI entry point for ``python -m tripmart`` and ``spark-submit``."""

from tripmart.cli import main

raise SystemExit(main())
