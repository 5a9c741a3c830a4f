"""CLI entry point for ``python -m spatewatch`` and spark-submit."""

from spatewatch.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
