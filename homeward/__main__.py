"""CLI entry point for ``python -m homeward`` and ``spark-submit homeward/__main__.py``."""

from homeward.cli import main

raise SystemExit(main())
