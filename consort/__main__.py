"""CLI entry point for ``python -m consort`` and ``spark-submit consort/__main__.py``."""

from consort.cli import main

raise SystemExit(main())
