"""CLI entry point for ``python -m martkit`` and ``spark-submit``."""

from martkit.cli import main

raise SystemExit(main())
